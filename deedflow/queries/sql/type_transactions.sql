SELECT sql_cadastro, source_sheet, price AS valor_transacao, sold_on AS data_transacao,
    assessed AS valor_venal_referencia, share_pct AS proporcao_transmitida_pct,
    assessed_share AS valor_venal_proporcional, tax_base AS base_calculo, loan AS valor_financiado,
    land_area AS area_terreno_m2, frontage AS testada_m, land_fraction AS fracao_ideal,
    built_area AS area_construida_m2, built_in AS acc_iptu
FROM ${typed_rows}
