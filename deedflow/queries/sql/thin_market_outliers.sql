SELECT bairro_normalized, month_year, transaction_count, kpi_median_price, kpi_mom_price_change_pct,
    transaction_id, price AS valor_transacao, price_per_m2, source_sheet
FROM ${located_sales}
JOIN ${gold_neighborhood_ranking} USING (bairro_normalized, month_year)
WHERE kpi_mom_price_change_pct > 15 AND transaction_count < 10
