SELECT * EXCLUDE (monthly_summary_id, created_at)
FROM ${gold_monthly_summary}
