WITH replaced AS MATERIALIZED ${replace_sheets}
SELECT bairro_normalized, month_year,
    CASE
        WHEN o.transaction_count IS NULL THEN 'added'
        WHEN n.transaction_count IS NULL THEN 'removed'
        WHEN o.transaction_count <> n.transaction_count OR o.kpi_median_price <> n.kpi_median_price
            THEN 'restated'
        WHEN o.kpi_mom_price_change_pct IS DISTINCT FROM n.kpi_mom_price_change_pct THEN 'rebased'
    END AS change_kind,
    o.transaction_count AS old_count, n.transaction_count AS new_count,
    o.kpi_median_price AS old_median_price, n.kpi_median_price AS new_median_price,
    o.kpi_mom_price_change_pct AS old_change_pct, n.kpi_mom_price_change_pct AS new_change_pct
FROM ${gold_neighborhood_ranking} AS o
FULL JOIN (WITH raw_transactions AS (FROM replaced) FROM ${gold_neighborhood_ranking}) AS n
    USING (bairro_normalized, month_year)
WHERE change_kind IS NOT NULL
