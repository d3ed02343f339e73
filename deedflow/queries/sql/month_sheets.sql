-- The delivered sheets that hold declarations, with their number of non-blank rows.
SELECT *,
    (SELECT count(*) FROM sheet_rows AS r WHERE r.sheet_id = s.sheet_id AND list_count(cells) > 0)
        AS filled_rows
FROM delivered_sheets AS s
WHERE sheet_name SIMILAR TO '[A-Z]{3}-[0-9]{4}'
