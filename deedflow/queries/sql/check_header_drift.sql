SELECT * EXCLUDE (firsts), if(added || missing = [], 'pass', 'fail') AS status
FROM (
    SELECT sheet_id, sheet_name, first(sheet_id) OVER w AS reference_sheet_id,
        first(headers) OVER w AS firsts,
        list_sort([h FOR h IN list_distinct(headers) IF NOT list_contains(firsts, h)]) AS added,
        list_sort([h FOR h IN list_distinct(firsts) IF NOT list_contains(headers, h)]) AS missing
    FROM ${month_sheets}
    WINDOW w AS (PARTITION BY delivered_at ORDER BY sheet_id)
)
