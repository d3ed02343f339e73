SELECT (row_number() OVER (ORDER BY month_year, uso_desc))::INT AS position, month_year,
    ${month_names}[month_year[6:]::INT] || '/' || month_year[:4] AS month_label,
    uso_desc, (dense_rank() OVER (ORDER BY uso_desc))::INT AS use_no,
    transaction_count, kpi_median_price_per_m2, kpi_avg_price_per_m2
FROM ${gold_price_per_m2}
WHERE bairro_normalized = 'JARDIM TAVIMORA'
