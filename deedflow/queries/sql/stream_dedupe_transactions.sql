SELECT DISTINCT transaction_id, data_transacao, month_year, valor_transacao, source_sheet
FROM ${valid_sales}
