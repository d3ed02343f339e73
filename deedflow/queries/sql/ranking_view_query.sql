SELECT * EXCLUDE (neighborhood_month_id, created_at)
FROM ${gold_neighborhood_ranking}
WHERE month_year BETWEEN '2026-02' AND '2026-07' AND transaction_count >= 3
    AND bairro_normalized IN (
        'JARDIM TAVIMORA', 'VILA BRENUCAL', 'PARQUE QUELIDORA', 'JARDIM ZORÚMBIA', 'VILA D''ORVANEL'
    )
