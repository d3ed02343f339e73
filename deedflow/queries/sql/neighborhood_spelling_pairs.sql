-- Compares all pairs. DuckDB's edit distance counts bytes, so it only narrows them down.
WITH names AS MATERIALIZED (
    SELECT bairro_normalized AS name, count(*) AS sales, list(DISTINCT cep_key) AS codes
    FROM ${located_sales}
    GROUP BY ALL
),
near AS MATERIALIZED (
    SELECT a, b FROM names AS a
    JOIN names AS b ON a.name < b.name AND abs(length(a.name) - length(b.name)) <= 1
    WHERE levenshtein(a.name, b.name) <= 4
)
SELECT a.name AS name_a, b.name AS name_b, a.sales AS sales_a, b.sales AS sales_b,
    len([c FOR c IN list_intersect(a.codes, b.codes) IF c <> '00000000']) AS shared_postal_codes
FROM near
WHERE list_bool_or([
    a.name[:i] = b.name[:i] AND (
        a.name[i + 2:] IN (b.name[i + 1:], b.name[i + 2:]) OR a.name[i + 1:] = b.name[i + 2:]
    )
    FOR i IN range(length(a.name) + 1)
])
