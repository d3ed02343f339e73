SELECT sql_cadastro, data_transacao, valor_transacao, source_sheet, count(*) AS row_count,
    count(DISTINCT compared) AS variant_count
FROM (SELECT * EXCLUDE (ingested_at) FROM raw_transactions) AS compared
WHERE sql_cadastro || data_transacao || valor_transacao || source_sheet IS NOT NULL
GROUP BY sql_cadastro, data_transacao, valor_transacao, source_sheet
HAVING count(*) > 1
