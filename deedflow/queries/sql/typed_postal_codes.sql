-- Each postal code as typed, with its lookup key and the directory's neighborhood.
SELECT typed.cep, cep_key, bairro_from_cep
FROM (
    SELECT DISTINCT cep, lpad(regexp_replace(ifnull(cep, ''), '\D', ''), 8, '0') AS cep_key
    FROM raw_transactions
) AS typed
LEFT JOIN ${postal_neighborhoods} AS listed ON listed.cep = cep_key
