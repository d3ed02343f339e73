SELECT transaction_id, sold_on AS data_transacao, price AS valor_transacao, source_sheet,
    count(*) OVER (PARTITION BY transaction_id) AS copy_count,
    sql_cadastro, complemento, built_area AS area_construida_m2, price_per_m2
FROM ${typed_sales}
QUALIFY 1 = row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY sql_cadastro NULLS FIRST, complemento NULLS FIRST, built_area NULLS FIRST
)
