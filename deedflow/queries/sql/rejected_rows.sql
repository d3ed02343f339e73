SELECT sql_cadastro, source_sheet, valor_transacao, data_transacao,
    CASE
        WHEN valor_transacao IS NULL THEN 'value_missing'
        WHEN price IS NULL THEN 'value_unreadable'
        WHEN price <= 0 THEN 'value_not_positive'
        WHEN data_transacao IS NULL THEN 'date_missing'
        ELSE 'date_unreadable'
    END AS reason
FROM ${typed_rows}
WHERE (price > 0 AND sold_on IS NOT NULL) IS NOT TRUE
