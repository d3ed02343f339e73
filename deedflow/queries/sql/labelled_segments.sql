-- The segments with the label that readers see for their use.
SELECT bairro_normalized, uso_desc,
    if(uso_desc = 'UNKNOWN', 'Tipo não identificado', uso_desc) AS uso_display,
    month_year, transaction_count, kpi_median_price_per_m2, kpi_avg_price_per_m2
FROM ${gold_price_per_m2}
