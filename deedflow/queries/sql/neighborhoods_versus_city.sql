WITH city AS (
    SELECT month_year, lag(kpi_median_price) OVER (ORDER BY month_year) AS base,
        round((kpi_median_price - base)::DOUBLE / base::DOUBLE * 100 * 1e4) / 1e4 + 0
            AS city_change_pct
    FROM ${gold_monthly_summary}
)
SELECT bairro_normalized, month_year, transaction_count, kpi_mom_price_change_pct, city_change_pct,
    ['behind', 'level', 'ahead'][2 + sign(kpi_mom_price_change_pct - city_change_pct)] AS verdict
FROM ${consecutive_month_change}
JOIN city USING (month_year)
WHERE transaction_count >= 3 AND months_since_previous = 1
