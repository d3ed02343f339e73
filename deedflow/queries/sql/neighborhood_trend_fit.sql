SELECT bairro_normalized, count(*) AS month_count,
    min(month_year) AS first_month, max(month_year) AS last_month,
    if(min(y) = max(y), 0, 100 * (exp(covar_pop(x, y) / var_pop(x)) - 1)) AS monthly_growth_pct,
    if(min(y) = max(y), NULL, corr(x, y) ** 2) AS r_squared
FROM (
    SELECT *, 12 * month_year[:4]::INT + month_year[6:]::INT AS x, ln(kpi_median_price_per_m2) AS y
    FROM ${gold_neighborhood_ranking}
    WHERE transaction_count >= 3 AND kpi_median_price_per_m2 > 0
)
GROUP BY bairro_normalized
HAVING count(*) >= 6
