WITH model_rows (table_name, sales, month_year) AS (
    SELECT 'silver', 1, month_year FROM ${silver_transactions}
    UNION ALL SELECT 'monthly', transaction_count, month_year FROM ${gold_monthly_summary}
    UNION ALL SELECT 'ranking', transaction_count, month_year FROM ${gold_neighborhood_ranking}
    UNION ALL SELECT 'segments', transaction_count, month_year FROM ${gold_price_per_m2}
)
SELECT table_name, count(sales) AS row_count, ifnull(sum(sales), 0)::BIGINT AS sales_covered,
    min(month_year) AS first_month, max(month_year) AS last_month
FROM (SELECT unnest(['silver', 'monthly', 'ranking', 'segments']) AS table_name)
LEFT JOIN model_rows USING (table_name)
GROUP BY table_name
