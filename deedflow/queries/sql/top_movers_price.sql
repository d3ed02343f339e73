SELECT (row_number() OVER (ORDER BY kpi_mom_price_change_pct DESC, bairro_normalized))::INT
        AS position,
    bairro_normalized, month_year, transaction_count, kpi_median_price, kpi_mom_price_change_pct
FROM (
    FROM ${gold_neighborhood_ranking}
    WHERE transaction_count >= 3 AND kpi_mom_price_change_pct IS NOT NULL
    QUALIFY month_year = max(month_year) OVER ()
)
QUALIFY position <= 20
