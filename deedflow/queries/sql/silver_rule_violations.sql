SELECT rule_name, transaction_id, sql_cadastro, source_sheet, bad_value
FROM (
    SELECT transaction_id, sql_cadastro, source_sheet,
        if(built_area < 0, built_area, NULL)::DOUBLE AS area_construida_m2_range,
        if(price_per_m2 <= 0, price_per_m2, NULL) AS price_per_m2_range,
        if(share_pct BETWEEN 0 AND 100, NULL, share_pct)::DOUBLE AS proporcao_transmitida_pct_range,
        if(built_in BETWEEN 1500 AND 2030, NULL, built_in)::DOUBLE AS acc_iptu_range
    FROM ${typed_sales}
) UNPIVOT (bad_value FOR rule_name IN (COLUMNS('_range')))
