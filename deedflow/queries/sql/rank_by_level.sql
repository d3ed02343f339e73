WITH ranking AS ${gold_neighborhood_ranking}
SELECT row_number() OVER (ORDER BY kpi_median_price_per_m2 DESC NULLS LAST, bairro_normalized)
        AS position_per_m2,
    row_number() OVER (ORDER BY kpi_median_price DESC, bairro_normalized) AS position_price,
    * EXCLUDE (neighborhood_month_id, created_at)
FROM ranking
WHERE transaction_count >= 3 AND month_year = (SELECT max(month_year) FROM ranking)
