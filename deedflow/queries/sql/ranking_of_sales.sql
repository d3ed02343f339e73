-- The ranking over a relation `named_sales`, which the including statement defines.
WITH levels AS (
    SELECT bairro_normalized, month_year, count(*) AS sales, median(price) AS mid,
        (quantile_disc(price_per_m2, 0.5) - quantile_disc(-price_per_m2, 0.5)) / 2 AS mid_m2
    FROM named_sales
    GROUP BY ALL
)
SELECT md5(concat_ws('|', bairro_normalized, month_year)) AS neighborhood_month_id,
    bairro_normalized, month_year, sales AS transaction_count,
    mid AS kpi_median_price, mid_m2 AS kpi_median_price_per_m2,
    round((mid - lag(mid) OVER w)::DOUBLE / (lag(mid) OVER w)::DOUBLE * 100 * 1e4) / 1e4 + 0
        AS kpi_mom_price_change_pct,
    round((mid_m2 - lag(mid_m2) OVER w) / nullif(lag(mid_m2) OVER w, 0) * 100 * 1e4) / 1e4 + 0
        AS kpi_mom_price_per_m2_change_pct,
    ${as_of} AS created_at
FROM levels
WINDOW w AS (PARTITION BY bairro_normalized ORDER BY month_year)
