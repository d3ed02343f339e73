SELECT row_number() OVER (ORDER BY change_pct DESC, bairro_normalized) AS position, *
FROM (
    SELECT bairro_normalized, count(*) AS month_count,
        min(month_year) AS first_month, max(month_year) AS last_month,
        first(kpi_median_price ORDER BY month_year) AS first_median,
        last(kpi_median_price ORDER BY month_year) AS last_median,
        round((last_median - first_median)::DOUBLE / first_median::DOUBLE * 100 * 1e4) / 1e4 + 0
            AS change_pct
    FROM ${gold_neighborhood_ranking}
    WHERE transaction_count >= 3 AND month_year LIKE '2026-%'
    GROUP BY bairro_normalized
    HAVING count(*) >= 2
)
