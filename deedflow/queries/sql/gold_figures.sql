-- The count and the medians of every group of the three gold tables.
SELECT 'monthly' AS grain, month_year, '' AS bairro_normalized, '' AS uso_desc,
    transaction_count AS sales, kpi_median_price AS price, kpi_median_price_per_m2 AS per_m2
FROM ${gold_monthly_summary}
UNION ALL
SELECT 'ranking', month_year, bairro_normalized, '', transaction_count, kpi_median_price,
    kpi_median_price_per_m2
FROM ${gold_neighborhood_ranking}
UNION ALL
SELECT 'segments', month_year, bairro_normalized, uso_desc, transaction_count, NULL,
    kpi_median_price_per_m2
FROM ${gold_price_per_m2}
