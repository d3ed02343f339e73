-- The delivered rows that no later delivery of their sheet supersedes.
SELECT * EXCLUDE (sheet_id, row_no)
FROM ${bind_sheet_rows}
WHERE NOT EXISTS (
    FROM delivered_sheets WHERE sheet_name = source_sheet AND delivered_at > ingested_at
)
