WITH replaced AS MATERIALIZED ${replace_sheets}
SELECT grain, month_year, bairro_normalized, uso_desc, s.sales AS stored_count,
    f.sales AS fresh_count, s.price AS stored_median_price, f.price AS fresh_median_price,
    s.per_m2 AS stored_median_per_m2, f.per_m2 AS fresh_median_per_m2,
    CASE
        WHEN s.sales IS NULL THEN 'missing'
        WHEN f.sales IS NULL THEN 'orphan'
        WHEN s.sales <> f.sales OR s.price <> f.price OR abs(s.per_m2 - f.per_m2) >= 0.001
            OR (s.per_m2 IS NULL) <> (f.per_m2 IS NULL) THEN 'differs'
        ELSE 'match'
    END AS status
FROM ${gold_figures} AS s
FULL JOIN (WITH raw_transactions AS (FROM replaced) FROM ${gold_figures}) AS f
    USING (grain, month_year, bairro_normalized, uso_desc)
