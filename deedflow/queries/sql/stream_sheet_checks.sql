SELECT source_sheet, count(*) AS row_count,
    row_count - count(sql_cadastro || natureza_transacao || valor_transacao || data_transacao)
        AS missing_required,
    row_count - count(bairro) AS missing_bairro, max(ingested_at) AS last_ingested_at,
    CASE
        WHEN missing_required > 0 THEN 'fail'
        WHEN missing_bairro > 0 OR row_count < 100 THEN 'warn'
        ELSE 'pass'
    END AS status
FROM raw_transactions
GROUP BY source_sheet
