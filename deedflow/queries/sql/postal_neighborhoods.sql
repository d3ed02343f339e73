SELECT cep, min(bairro) AS bairro_from_cep, count(*) AS row_count,
    count(DISTINCT bairro) AS name_count
FROM postal_lookup
WHERE regexp_matches(bairro, '\P{Zs}')
GROUP BY cep
