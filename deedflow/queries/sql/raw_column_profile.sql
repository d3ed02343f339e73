WITH sizes AS (
    SELECT source_sheet, column_name, count(*) AS row_count, count(*) - count(text) AS null_count,
        max(length(text))::INT AS max_length
    FROM raw_transactions UNPIVOT INCLUDE NULLS (
        text FOR column_name IN (COLUMNS(* EXCLUDE (source_sheet, ingested_at)))
    )
    GROUP BY ALL
),
typed AS (
    SELECT source_sheet, count(price) AS valor_transacao, count(sold_on) AS data_transacao,
        count(try(n_valor_venal_referencia::DECIMAL(18, 2))) AS valor_venal_referencia,
        count(try(n_valor_venal_proporcional::DECIMAL(18, 2))) AS valor_venal_proporcional,
        count(share_pct) AS proporcao_transmitida_pct, count(tax_base) AS base_calculo,
        count(loan) AS valor_financiado, count(land_area) AS area_terreno_m2,
        count(frontage) AS testada_m, count(land_fraction) AS fracao_ideal,
        count(built_area) AS area_construida_m2, count(built_in) AS acc_iptu
    FROM ${typed_rows}
    GROUP BY source_sheet
)
SELECT source_sheet, column_name, row_count, null_count,
    row_count - null_count - readable AS unreadable_count, max_length
FROM sizes
LEFT JOIN (FROM typed UNPIVOT (readable FOR column_name IN (COLUMNS(* EXCLUDE (source_sheet)))))
    USING (source_sheet, column_name)
