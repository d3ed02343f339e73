WITH silver AS MATERIALIZED ${silver_transactions},
figures AS (
    SELECT
        count(*) - count(COLUMNS([
            'transaction_id', 'sql_cadastro', 'bairro_raw', 'bairro_normalized', 'valor_transacao',
            'data_transacao', 'month_year', 'source_sheet', 'ingested_at'
        ])) AS '\0_not_null',
        (SELECT count(*) FROM (SELECT 1 FROM silver GROUP BY transaction_id HAVING count(*) > 1))
            AS transaction_id_unique,
        count(*) FILTER (valor_transacao <= 0) AS valor_transacao_range,
        count(*) FILTER (area_construida_m2 < 0) AS area_construida_m2_range,
        count(*) FILTER (price_per_m2 <= 0) AS price_per_m2_range,
        count(*) FILTER (proporcao_transmitida_pct NOT BETWEEN 0 AND 100)
            AS proporcao_transmitida_pct_range,
        count(*) FILTER (acc_iptu NOT BETWEEN 1500 AND 2030) AS acc_iptu_range,
        count(uso_codigo) FILTER (uso_codigo NOT IN (SELECT uso_codigo FROM use_codes))
            AS uso_codigo_known,
        count(padrao_codigo)
            FILTER (padrao_codigo NOT IN (SELECT padrao_codigo FROM standard_codes))
            AS padrao_codigo_known
    FROM silver
)
SELECT 'silver' AS table_name, check_name, observed,
    CASE
        WHEN observed = 0 THEN 'pass'
        WHEN check_name SIMILAR TO '(bairro_raw|price_per_m2|proporcao).*|.*(unique|known)'
            THEN 'warn'
        ELSE 'fail'
    END AS status
FROM figures UNPIVOT (observed FOR check_name IN (COLUMNS(*)))
