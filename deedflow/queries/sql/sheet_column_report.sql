WITH present AS (
    SELECT sheet_id, header, count(*) AS times
    FROM (SELECT sheet_id, unnest(headers) AS header FROM delivered_sheets)
    WHERE header IS NOT NULL
    GROUP BY ALL
),
expected AS (SELECT sheet_id, header, field FROM delivered_sheets, ${field_headers})
SELECT sheet_id, sheet_name, header,
    CASE
        WHEN times IS NULL THEN 'missing'
        WHEN field IS NOT NULL THEN 'repeated'
        WHEN header IN ('Cartório de Registro', 'Matrícula do Imóvel') THEN 'private'
        ELSE 'unknown'
    END AS finding,
    filled_rows AS rows_affected
FROM present
FULL JOIN expected USING (sheet_id, header)
JOIN ${month_sheets} USING (sheet_id)
WHERE field IS NULL OR times IS DISTINCT FROM 1
