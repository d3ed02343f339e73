WITH replaced AS MATERIALIZED ${replace_sheets}
SELECT n.* EXCLUDE (monthly_summary_id, created_at), o.transaction_count AS previous_count,
    o.kpi_median_price AS previous_median_price
FROM (WITH raw_transactions AS (FROM replaced) FROM ${gold_monthly_summary}) AS n
LEFT JOIN ${gold_monthly_summary} AS o USING (month_year)
