SELECT sql_cadastro, source_sheet, r.cep, cep_key, bairro AS bairro_raw, bairro_from_cep
FROM raw_transactions AS r
JOIN ${typed_postal_codes} AS codes ON r.cep IS NOT DISTINCT FROM codes.cep
