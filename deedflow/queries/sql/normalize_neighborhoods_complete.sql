WITH steps AS (
    SELECT *,
        strip_accents(source_name).upper()
            .regexp_replace('[\s\v\x85\pZ]+', ' ', 'g').trim() AS tidy,
        list_reduce(
            [tidy] || rules,
            lambda name, rule:
                regexp_replace(name, '\b' || split(rule, ' ')[1] || '\b', split(rule, ' ')[2], 'g')
        ) AS expanded
    FROM ${normalize_neighborhoods}, ${abbreviations}
)
SELECT source_name, bairro_normalized,
    if(expanded <> '', expanded, 'DESCONHECIDO') AS bairro_complete, row_count
FROM steps
