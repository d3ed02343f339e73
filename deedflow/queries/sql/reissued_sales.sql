SELECT sql_cadastro, data_transacao, valor_transacao, count(*) AS sale_count,
    list(DISTINCT source_sheet ORDER BY source_sheet) AS sheets
FROM ${valid_sales}
WHERE sql_cadastro IS NOT NULL
GROUP BY ALL
HAVING len(sheets) > 1
