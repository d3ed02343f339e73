WITH names AS (
    SELECT coalesce(bairro_raw, bairro_from_cep) AS source_name, count(*) AS row_count
    FROM ${enrich_by_postal_code}
    GROUP BY ALL
),
steps AS (
    SELECT *,
        translate(source_name, 'ãâàáäêéèëíìïõôóòöúùüçÃÂÁÀÊÉÍÕÔÓ', 'aaaaaeeeeiiiooooouuucAAAAEEIOOO')
            .upper().regexp_replace('\s+', ' ')
            .regexp_replace('^\p{Zs}+|\p{Zs}+$', '', 'g') AS tidy,
        list_reduce(
            [tidy] || rules,
            lambda name, rule:
                regexp_replace(name, '\b' || split(rule, ' ')[1] || '\b', split(rule, ' ')[2])
        ) AS expanded
    FROM names, ${abbreviations}
)
SELECT source_name, if(expanded <> '', expanded, 'DESCONHECIDO') AS bairro_normalized, row_count
FROM steps
