SELECT row_number() OVER (ORDER BY bairro_normalized, month_year) AS position,
    bairro_normalized, month_year,
    if(month_year LIKE '2026-%', ${month_names}[month_year[6:]::INT] || '/2026', month_year)
        AS month_label,
    format('{:,}', transaction_count) AS count_text,
    format('R$ {:,}', printf('%.0f', kpi_median_price::DOUBLE)::BIGINT) AS price_text,
    ifnull(format('R$ {:,}/m²', printf('%.0f', kpi_median_price_per_m2)::BIGINT), '—')
        AS price_per_m2_text,
    ifnull(printf('%+.2f%%', kpi_mom_price_change_pct), '—') AS price_change_text,
    ifnull(printf('%+.2f%%', kpi_mom_price_per_m2_change_pct), '—') AS m2_change_text,
    CASE kpi_mom_price_change_pct >= 0 WHEN true THEN 'up' WHEN false THEN 'down' ELSE 'none' END
        AS price_trend,
    CASE kpi_mom_price_per_m2_change_pct >= 0
        WHEN true THEN 'up' WHEN false THEN 'down' ELSE 'none'
    END AS m2_trend
FROM ${gold_neighborhood_ranking}
WHERE transaction_count >= 3
