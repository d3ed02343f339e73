WITH positions AS (
    SELECT sheet_id, sheet_name, delivered_at, field,
        list_max(list_transform(headers, lambda text, i: if(text = header, i, NULL))) AS position
    FROM ${month_sheets}, ${field_headers}
),
cleaned AS (
    SELECT sheet_id, row_no, sheet_name, delivered_at, field,
        nullif(
            regexp_replace(
                cells[position], '^[\s\v\x1c-\x1f\x85\pZ]+|[\s\v\x1c-\x1f\x85\pZ]+$', '', 'g'
            ),
            ''
        ) AS cell
    FROM sheet_rows
    JOIN positions USING (sheet_id)
    WHERE list_count(cells) > 0
)
SELECT * EXCLUDE (sheet_name, delivered_at), sheet_name AS source_sheet, delivered_at AS ingested_at
FROM cleaned PIVOT (
    first(cell) FOR field IN (
        sql_cadastro, nome_logradouro, numero, complemento, bairro, referencia, cep,
        natureza_transacao, valor_transacao, data_transacao, valor_venal_referencia,
        proporcao_transmitida_pct, valor_venal_proporcional, base_calculo, tipo_financiamento,
        valor_financiado, situacao_sql, area_terreno_m2, testada_m, fracao_ideal,
        area_construida_m2, uso_iptu_codigo, uso_iptu_descricao, padrao_iptu_codigo,
        padrao_iptu_descricao, acc_iptu
    )
)
