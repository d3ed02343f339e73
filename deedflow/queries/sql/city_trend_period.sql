WITH months AS (FROM ${gold_monthly_summary} WHERE month_year BETWEEN '2025-11' AND '2026-06')
FROM ${trend_of_months}
