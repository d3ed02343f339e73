SELECT natureza_transacao,
    regexp_extract(natureza_transacao, '^(\d+)[.]', 1) AS natureza_transacao_codigo,
    regexp_extract(natureza_transacao, '(?s)^(\d+[.][\s\v]*)?(.*)', 2)
        AS natureza_transacao_descricao,
    count(*) AS row_count
FROM raw_transactions
GROUP BY natureza_transacao
