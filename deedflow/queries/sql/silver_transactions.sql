SELECT transaction_id, sql_cadastro, nome_logradouro, numero, complemento, bairro AS bairro_raw,
    bairro_from_cep, bairro_normalized, referencia, cep, natureza_transacao_codigo,
    natureza_transacao_descricao, price AS valor_transacao, sold_on AS data_transacao, month_year,
    assessed AS valor_venal_referencia, share_pct AS proporcao_transmitida_pct,
    assessed_share AS valor_venal_proporcional, tax_base AS base_calculo, tipo_financiamento,
    loan AS valor_financiado, situacao_sql, land_area AS area_terreno_m2, frontage AS testada_m,
    land_fraction AS fracao_ideal, built_area AS area_construida_m2,
    uso_iptu_codigo AS uso_codigo, ifnull(uso_descricao_canonical, uso_iptu_descricao) AS uso_desc,
    uso_categoria, padrao_iptu_codigo AS padrao_codigo,
    ifnull(padrao_descricao_canonical, padrao_iptu_descricao) AS padrao_desc, padrao_categoria,
    built_in AS acc_iptu, price_per_m2, source_sheet, ingested_at, ${as_of} AS created_at
FROM ${located_sales} AS s
LEFT JOIN ${split_transaction_type} USING (natureza_transacao)
LEFT JOIN use_codes ON uso_iptu_codigo = use_codes.uso_codigo
LEFT JOIN standard_codes ON padrao_iptu_codigo = standard_codes.padrao_codigo
