SELECT * EXCLUDE (neighborhood_month_id, created_at) REPLACE (
    if(months_since_previous = 1, kpi_mom_price_change_pct, NULL) AS kpi_mom_price_change_pct,
    if(months_since_previous = 1, kpi_mom_price_per_m2_change_pct, NULL)
        AS kpi_mom_price_per_m2_change_pct
)
FROM (
    SELECT *,
        date_diff('month', strptime(lag(month_year) OVER w, '%Y-%m'), strptime(month_year, '%Y-%m'))
            ::INT AS months_since_previous
    FROM ${gold_neighborhood_ranking}
    WINDOW w AS (PARTITION BY bairro_normalized ORDER BY month_year)
)
