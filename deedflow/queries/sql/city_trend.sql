WITH months AS ${gold_monthly_summary}
FROM ${trend_of_months}
