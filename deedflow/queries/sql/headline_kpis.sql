SELECT month_year, kpi_median_price, kpi_median_price_per_m2, mom_price_pct, mom_m2_pct,
    (sum(transaction_count) OVER ())::BIGINT AS total_transactions,
    format('R$ {:,}', printf('%.0f', kpi_median_price::DOUBLE)::BIGINT) AS price_text,
    ifnull(format('R$ {:,}', printf('%.0f', kpi_median_price_per_m2)::BIGINT), '—') || '/m²'
        AS price_per_m2_text,
    printf('%+.1f%%', mom_price_pct) AS price_delta_text,
    printf('%+.1f%%', mom_m2_pct) AS m2_delta_text,
    format('{:,}', total_transactions) AS total_text
FROM ${city_trend}
QUALIFY month_year = max(month_year) OVER ()
