SELECT month_year,
    count(*) AS published_count, sum(price) AS published_total_value,
    median(price) AS published_median_price,
    count(*) FILTER (copy = 1) AS unique_count, sum(price) FILTER (copy = 1) AS unique_total_value,
    median(price) FILTER (copy = 1) AS unique_median_price
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id) AS copy FROM ${typed_sales})
GROUP BY month_year
