SELECT transaction_id, sql_cadastro, sold_on AS data_transacao, month_year,
    price AS valor_transacao, built_area AS area_construida_m2, price_per_m2, source_sheet
FROM ${typed_sales}
