-- The city trend over a relation `months`, which the including statement defines.
SELECT (row_number() OVER w)::INT AS position,
    if(month_year LIKE '2026-%', ${month_names}[month_year[6:]::INT] || '/2026', month_year)
        AS month_label,
    * EXCLUDE (monthly_summary_id, created_at, carried),
    (kpi_median_price::DOUBLE / (lag(kpi_median_price) OVER w)::DOUBLE - 1) * 100 AS mom_price_pct,
    (carried / nullif(lag(carried) OVER w, 0) - 1) * 100 AS mom_m2_pct
FROM (
    SELECT *, last_value(kpi_median_price_per_m2 IGNORE NULLS) OVER (ORDER BY month_year) AS carried
    FROM months
)
WINDOW w AS (ORDER BY month_year)
