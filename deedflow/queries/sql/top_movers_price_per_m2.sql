SELECT month_year,
    (row_number() OVER (
        PARTITION BY month_year
        ORDER BY kpi_mom_price_per_m2_change_pct DESC NULLS LAST, bairro_normalized
    ))::INT AS position,
    bairro_normalized, transaction_count, kpi_median_price, kpi_median_price_per_m2,
    kpi_mom_price_per_m2_change_pct
FROM ${gold_neighborhood_ranking}
WHERE transaction_count >= 3
QUALIFY position <= 20 AND kpi_mom_price_per_m2_change_pct IS NOT NULL
    AND count(kpi_mom_price_change_pct) OVER (PARTITION BY month_year) > 0
