SELECT month_year, count(*) AS total_rows, count(DISTINCT transaction_id) AS distinct_transactions,
    count(price_per_m2) AS built_area_rows, total_rows - built_area_rows AS land_only_rows
FROM ${valid_sales}
GROUP BY month_year
