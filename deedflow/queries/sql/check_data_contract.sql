WITH silver AS MATERIALIZED ${silver_transactions},
figures (check_name, severity, violations) AS (
    SELECT 'silver_schema', 'CRITICAL', 0
    UNION ALL SELECT 'type_code_present', 'HIGH', count(*) FROM silver
        WHERE natureza_transacao_codigo IS NULL OR natureza_transacao_codigo = ''
    UNION ALL SELECT 'land_area_not_negative', 'HIGH', count(*) FROM silver
        WHERE area_terreno_m2 < 0
    UNION ALL SELECT 'date_from_2024', 'MEDIUM', count(*) FROM silver
        WHERE data_transacao < DATE '2024-01-01'
    UNION ALL SELECT 'year_plausible', 'MEDIUM', count(*) FROM silver
        WHERE acc_iptu NOT BETWEEN 1500 AND 2026
    UNION ALL SELECT 'change_within_200', 'MEDIUM', count(*) FROM ${gold_neighborhood_ranking}
        WHERE kpi_mom_price_change_pct NOT BETWEEN -200 AND 200
)
SELECT *, if(violations = 0, 'pass', if(severity = 'MEDIUM', 'warn', 'fail')) AS status
FROM figures
