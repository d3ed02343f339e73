WITH RECURSIVE names AS MATERIALIZED (
    SELECT bairro_normalized AS name, count(*) AS sales FROM ${located_sales} GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT unnest([name_a, name_b]) AS name, unnest([name_b, name_a]) AS neighbor
    FROM ${neighborhood_spelling_pairs}
    WHERE shared_postal_codes > 0
),
reached (origin, origin_sales, name) AS (
    SELECT name, sales, name FROM names
    UNION
    SELECT origin, origin_sales, neighbor FROM reached JOIN links USING (name)
)
SELECT origin AS bairro_normalized, first(name ORDER BY sales DESC, name) AS canonical_name,
    origin_sales AS sale_count, count(*) AS group_size, sum(sales)::BIGINT AS group_sales
FROM reached
JOIN names USING (name)
GROUP BY origin, origin_sales
