WITH figures AS (
    SELECT
        (
            SELECT count(*) FROM (DESCRIBE raw_transactions)
            WHERE column_name IN ('cartorio_de_registro', 'matricula_do_imovel')
        ) AS privacy_columns_absent,
        floor((epoch_us(${as_of}) - epoch_us(max(ingested_at))) / 1e6)::BIGINT
            AS monthly_load_freshness,
        count(*) AS non_empty_table,
        count(source_sheet) AS min_rows_per_sheet,
        count(*) - count(COLUMNS([
            'sql_cadastro', 'bairro', 'natureza_transacao', 'valor_transacao', 'data_transacao',
            'source_sheet', 'ingested_at'
        ])) AS '\0_not_null',
        (SELECT count(*) FROM ${duplicate_natural_keys}) AS bronze_composite_key_unique
    FROM raw_transactions
)
SELECT 'raw' AS table_name, check_name, observed,
    CASE check_name
        WHEN 'monthly_load_freshness' THEN
            if(observed <= 35 * 86400, if(observed > 30 * 86400, 'warn', 'pass'), 'fail')
        WHEN 'non_empty_table' THEN if(observed > 0, 'pass', 'fail')
        WHEN 'min_rows_per_sheet' THEN if(observed > 100, 'pass', 'fail')
        WHEN 'bairro_not_null' THEN if(observed > 0, 'warn', 'pass')
        WHEN 'bronze_composite_key_unique' THEN if(observed > 0, 'warn', 'pass')
        ELSE if(observed > 0, 'fail', 'pass')
    END AS status
FROM figures UNPIVOT INCLUDE NULLS (observed FOR check_name IN (COLUMNS(*)))
