SELECT bairro_normalized, month_year,
    if(transaction_count < 3, '⚠ ', '') || bairro_normalized AS display_name,
    transaction_count, kpi_median_price, kpi_mom_price_change_pct,
    transaction_count < 3 AS low_support,
    lag(transaction_count) OVER (PARTITION BY bairro_normalized ORDER BY month_year) < 3
        AS thin_base
FROM ${gold_neighborhood_ranking}
