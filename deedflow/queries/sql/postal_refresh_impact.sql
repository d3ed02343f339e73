WITH edition AS MATERIALIZED ${load_postal_lookup},
renamed AS (
    WITH postal_lookup AS (FROM edition)
    SELECT DISTINCT cep_key, bairro_normalized AS new_neighborhood
    FROM ${located_sales}
    WHERE bairro IS NULL
)
SELECT bairro_normalized AS old_neighborhood, new_neighborhood, count(*) AS sale_count,
    sum(price) AS total_value_brl, count(DISTINCT month_year) AS month_count
FROM ${located_sales}
JOIN renamed USING (cep_key)
WHERE bairro IS NULL AND bairro_normalized <> new_neighborhood
GROUP BY ALL
