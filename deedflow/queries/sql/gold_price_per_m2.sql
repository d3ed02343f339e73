SELECT md5(concat_ws('|', bairro_normalized, uso_desc, month_year)) AS price_m2_id, *,
    ${as_of} AS created_at
FROM (
    SELECT bairro_normalized, ifnull(uso_desc, 'UNKNOWN') AS uso_desc, month_year,
        count(*) AS transaction_count,
        (quantile_disc(price_per_m2, 0.5) - quantile_disc(-price_per_m2, 0.5)) / 2
            AS kpi_median_price_per_m2,
        sum(price_per_m2::DECIMAL(22, 2))::DOUBLE / count(*) AS kpi_avg_price_per_m2
    FROM ${silver_transactions}
    WHERE price_per_m2 IS NOT NULL
    GROUP BY ALL
)
