WITH silver AS MATERIALIZED ${silver_transactions},
findings (rule_name, bad_value) AS (
    SELECT 'numeric_type_code', natureza_transacao_descricao FROM silver
        WHERE natureza_transacao_codigo NOT SIMILAR TO '[0-9]+'
    UNION ALL SELECT 'accepted_use', uso_desc FROM silver
        WHERE uso_desc IS NOT NULL
            AND uso_desc NOT IN (SELECT uso_descricao_canonical FROM use_codes)
    UNION ALL SELECT 'stray_characters', bairro_normalized FROM silver
        WHERE regexp_matches(bairro_normalized, '[^\x00-\x7F\xC0-\xFF]')
)
SELECT *, count(*) AS sale_count
FROM findings
GROUP BY ALL
