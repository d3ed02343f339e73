WITH shown AS (FROM ${labelled_segments} WHERE transaction_count >= 3)
SELECT bairro_normalized, uso_desc, uso_display, month_year,
    (row_number() OVER (PARTITION BY bairro_normalized, uso_desc ORDER BY month_year))::INT
        AS point_no,
    transaction_count, kpi_median_price_per_m2, kpi_avg_price_per_m2
FROM shown
WHERE bairro_normalized IN (
    SELECT bairro_normalized FROM shown GROUP BY 1 ORDER BY sum(transaction_count) DESC, 1 LIMIT 3
)
