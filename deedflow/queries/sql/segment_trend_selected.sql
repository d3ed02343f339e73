WITH shown AS (FROM ${labelled_segments} WHERE month_year BETWEEN '2026-01' AND '2026-06')
FROM shown
WHERE uso_display IN ('UNIDADE EM TORRE', 'MORADIA TERREA', 'Tipo não identificado')
    AND bairro_normalized IN (
        SELECT bairro_normalized FROM shown
        GROUP BY 1 ORDER BY sum(transaction_count) DESC, 1 LIMIT 3
    )
