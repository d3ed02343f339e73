WITH monthly AS MATERIALIZED ${gold_monthly_summary},
ranking AS MATERIALIZED ${gold_neighborhood_ranking},
segments AS MATERIALIZED ${gold_price_per_m2},
figures AS (
    SELECT 'monthly' AS table_name,
        count(*) - count(COLUMNS('.*_id|month_year|transaction_count')) AS '\0_not_null',
        (
            SELECT count(*)
            FROM (SELECT 1 FROM monthly GROUP BY monthly_summary_id HAVING count(*) > 1)
        ) AS monthly_summary_id_unique,
        count(*) FILTER (transaction_count < 1) AS transaction_count_range,
        count(*) FILTER (kpi_median_price <= 0) AS kpi_median_price_range,
        count(*) FILTER (kpi_median_price_per_m2 <= 0) AS kpi_median_price_per_m2_range
    FROM monthly
    UNION ALL BY NAME
    SELECT 'ranking' AS table_name,
        count(*) - count(COLUMNS('.*_id|month_year|transaction_count|bairro_normalized'))
            AS '\0_not_null',
        (
            SELECT count(*)
            FROM (SELECT 1 FROM ranking GROUP BY neighborhood_month_id HAVING count(*) > 1)
        ) AS neighborhood_month_id_unique,
        count(*) FILTER (month_year NOT IN (SELECT month_year FROM monthly)) AS month_year_known,
        count(*) FILTER (transaction_count < 1) AS transaction_count_range,
        count(*) FILTER (kpi_mom_price_change_pct NOT BETWEEN -100 AND 500)
            AS kpi_mom_price_change_pct_range
    FROM ranking
    UNION ALL BY NAME
    SELECT 'segments' AS table_name,
        count(*) - count(COLUMNS('.*_id|month_year|transaction_count|bairro_normalized|uso_desc'))
            AS '\0_not_null',
        (SELECT count(*) FROM (SELECT 1 FROM segments GROUP BY price_m2_id HAVING count(*) > 1))
            AS price_m2_id_unique,
        count(*) FILTER (month_year NOT IN (SELECT month_year FROM monthly)) AS month_year_known,
        count(*) FILTER (kpi_median_price_per_m2 <= 0) AS kpi_median_price_per_m2_range
    FROM segments
)
SELECT table_name, check_name, observed,
    CASE
        WHEN observed = 0 THEN 'pass'
        WHEN check_name IN ('month_year_known', 'kpi_mom_price_change_pct_range') THEN 'warn'
        WHEN table_name = 'segments' AND check_name LIKE '%range' THEN 'warn'
        ELSE 'fail'
    END AS status
FROM figures UNPIVOT (observed FOR check_name IN (COLUMNS(* EXCLUDE (table_name))))
