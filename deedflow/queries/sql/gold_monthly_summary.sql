SELECT md5(month_year) AS monthly_summary_id, month_year, count(*) AS transaction_count,
    sum(price) AS total_value_brl, median(price) AS kpi_median_price,
    (quantile_disc(price_per_m2, 0.5) - quantile_disc(-price_per_m2, 0.5)) / 2
        AS kpi_median_price_per_m2,
    sum(price_per_m2::DECIMAL(22, 2))::DOUBLE / count(price_per_m2) AS avg_price_per_m2,
    ${as_of} AS created_at
FROM ${typed_sales}
GROUP BY month_year
