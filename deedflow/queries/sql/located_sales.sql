-- The typed sales with their postal key and neighborhood.
SELECT s.*, cep_key, bairro_from_cep, bairro_normalized
FROM ${typed_sales} AS s
JOIN ${typed_postal_codes} AS codes ON s.cep IS NOT DISTINCT FROM codes.cep
JOIN ${normalize_neighborhoods} ON source_name IS NOT DISTINCT FROM ifnull(bairro, bairro_from_cep)
