WITH loads AS (
    SELECT delivered_at, sheet_name, sum(filled_rows) AS inserted,
        coalesce(
            lag(inserted) OVER (PARTITION BY sheet_name ORDER BY delivered_at),
            (SELECT count(*) FROM raw_transactions WHERE source_sheet = sheet_name)
        ) AS deleted
    FROM ${month_sheets}
    GROUP BY delivered_at, sheet_name
)
SELECT delivered_at, ifnull(sheet_name, 'TOTAL') AS sheet_name,
    sum(deleted)::BIGINT AS rows_deleted, sum(inserted)::BIGINT AS rows_inserted
FROM loads
GROUP BY delivered_at, ROLLUP (loads.sheet_name)
