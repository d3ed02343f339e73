WITH sales AS MATERIALIZED (FROM ${filed_sales} WHERE filed_in IS NOT NULL),
sheets AS (
    SELECT source_sheet, lag(source_sheet) OVER (ORDER BY filed_in) AS previous_sheet,
        count(*) AS sale_count, lag(sale_count) OVER (ORDER BY filed_in) AS previous_count
    FROM sales
    GROUP BY source_sheet, filed_in
),
gaps AS (
    SELECT sheets.*,
        count(*) FILTER (sales.source_sheet = sheets.source_sheet) OVER w / sale_count
            - count(*) FILTER (sales.source_sheet = previous_sheet) OVER w / previous_count AS gap
    FROM sheets
    JOIN sales ON sales.source_sheet IN (sheets.source_sheet, previous_sheet)
    WINDOW w AS (PARTITION BY sheets.source_sheet ORDER BY valor_transacao)
)
SELECT source_sheet, previous_sheet, sale_count, max(abs(gap)) AS distance
FROM gaps
GROUP BY ALL
