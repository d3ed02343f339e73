SELECT sql_cadastro, source_sheet,
    uso_iptu_codigo AS uso_codigo, ifnull(uso_descricao_canonical, uso_iptu_descricao) AS uso_desc,
    uso_categoria, padrao_iptu_codigo AS padrao_codigo,
    ifnull(padrao_descricao_canonical, padrao_iptu_descricao) AS padrao_desc, padrao_categoria
FROM raw_transactions
LEFT JOIN use_codes ON uso_iptu_codigo = use_codes.uso_codigo
LEFT JOIN standard_codes ON padrao_iptu_codigo = standard_codes.padrao_codigo
