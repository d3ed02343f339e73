WITH replaced AS MATERIALIZED ${replace_sheets},
layers (layer, source_sheet, ingested_at) AS (
    SELECT 'raw', source_sheet, ingested_at FROM replaced
    UNION ALL SELECT 'sales', source_sheet, ingested_at
        FROM (WITH raw_transactions AS (FROM replaced) FROM ${typed_sales})
    UNION ALL SELECT 'silver', source_sheet, ingested_at FROM ${typed_sales}
)
SELECT source_sheet, count(*) FILTER (layer = 'raw') AS raw_rows,
    count(*) FILTER (layer = 'sales') AS raw_sales,
    count(*) FILTER (layer = 'silver') AS silver_rows,
    if(
        raw_sales <> silver_rows
            OR max(ingested_at) FILTER (layer = 'sales')
                <> max(ingested_at) FILTER (layer = 'silver'),
        'stale',
        'current'
    ) AS status
FROM layers
GROUP BY source_sheet
