WITH shortlist AS (
    SELECT (row_number() OVER (
            ORDER BY month_year DESC, kpi_mom_price_change_pct DESC, bairro_normalized
        ))::INT AS position,
        bairro_normalized, month_year AS ranking_month, kpi_mom_price_change_pct
    FROM ${gold_neighborhood_ranking}
    WHERE transaction_count >= 10 AND kpi_mom_price_change_pct IS NOT NULL
    QUALIFY position <= 5 AND month_year = max(month_year) OVER ()
)
SELECT shortlist.*, uso_desc, month_year, transaction_count, kpi_median_price_per_m2
FROM shortlist
JOIN ${gold_price_per_m2} USING (bairro_normalized)
WHERE transaction_count >= 3
