"""DuckDB reference statements for cross-checking the queries that can be expressed in SQL."""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT true AS is_doc, doc_id AS id, text FROM documents
    UNION ALL SELECT false, item_id, text FROM benchmark
), split AS (
    SELECT is_doc, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), placed AS (
    SELECT is_doc, id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM split
), runs AS (
    SELECT *, list(word) OVER (
        PARTITION BY is_doc, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS run
    FROM placed
), occurrences AS (
    SELECT doc.id AS doc_id, item.id AS item_id, doc.place, 10 AS width
    FROM runs doc JOIN runs item USING (run)
    WHERE doc.is_doc AND NOT item.is_doc AND len(run) = 10
    UNION ALL
    SELECT doc.id, item.id, doc.place, item.n
    FROM runs doc JOIN runs item USING (word)
    WHERE doc.is_doc AND NOT item.is_doc AND item.n < 10 AND item.place = 0
        AND doc.run[:item.n] = item.run
), hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list(DISTINCT item_id::VARCHAR) AS items
    FROM (SELECT doc_id, item_id, unnest(range(place, place + width)) AS hit FROM occurrences)
    GROUP BY doc_id
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(list_sort(items), ','), '')) AS items_sha256,
    items IS NOT NULL AS contaminated
FROM split LEFT JOIN hits ON id = doc_id
WHERE is_doc
"""

URL_VERDICTS_SQL = """
WITH rules(zone, below, verdict) AS (
    VALUES
        ('com', '/', 'allow'),
        ('example.com', '/en/', 'block'),
        ('www.example.com', '/en/', 'allow'),
        ('net', '/es/', 'block'),
        ('net', '/fr/', 'block')
), parsed AS (
    SELECT
        page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM parsed LEFT JOIN LATERAL (
    SELECT zone || below AS rule, verdict
    FROM rules
    WHERE ends_with('.' || host, '.' || zone) AND starts_with(path, below)
    ORDER BY length(zone || below) DESC
    LIMIT 1
) ON true
"""

NEAREST_NEIGHBORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT
        asking.vec_id AS query_id,
        other.vec_id,
        list_inner_product(asking.vector, other.vector)::BIGINT AS score
    FROM vectors asking JOIN vectors other ON asking.vec_id != other.vec_id
    WHERE asking.vec_id % 50 = 0
)
SELECT
    query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id,
    score
FROM scored
QUALIFY rank <= 5
"""
