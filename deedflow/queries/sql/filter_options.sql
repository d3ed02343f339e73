WITH ranking AS (FROM ${gold_neighborhood_ranking} WHERE transaction_count >= 3),
segments AS (FROM ${labelled_segments} WHERE transaction_count >= 3),
changed AS (SELECT month_year FROM ranking WHERE kpi_mom_price_change_pct IS NOT NULL),
options (list_name, option_value) AS (
    SELECT 'month', month_year FROM ${gold_monthly_summary}
    UNION SELECT 'ranking_neighborhood', bairro_normalized FROM ranking
    UNION SELECT 'ranking_month', month_year FROM changed
    UNION SELECT 'ranking_month', month_year FROM ranking WHERE NOT EXISTS (FROM changed)
    UNION SELECT 'segment_neighborhood', bairro_normalized FROM segments
    UNION SELECT 'use', uso_display FROM segments
)
SELECT *, row_number() OVER (PARTITION BY list_name ORDER BY option_value) AS position,
    list_name = 'ranking_month' AND option_value = coalesce(
        (SELECT max(month_year) FROM changed), (SELECT min(month_year) FROM ranking)
    ) AS is_default
FROM options
