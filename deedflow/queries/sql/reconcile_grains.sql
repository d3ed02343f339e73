WITH segments AS (
    SELECT month_year, bairro_normalized, count(*) AS parts, sum(transaction_count) AS sales
    FROM ${gold_price_per_m2}
    GROUP BY ALL
)
SELECT month_year, city.transaction_count AS city_count, count(*) AS neighborhood_rows,
    sum(place.transaction_count)::BIGINT AS neighborhood_sum,
    ifnull(sum(parts), 0)::BIGINT AS segment_rows, ifnull(sum(sales), 0)::BIGINT AS segment_sum,
    count(*) FILTER (sales > place.transaction_count) AS neighborhoods_exceeded,
    neighborhood_sum = city_count AND neighborhoods_exceeded = 0 AS consistent
FROM ${gold_monthly_summary} AS city
JOIN ${gold_neighborhood_ranking} AS place USING (month_year)
LEFT JOIN segments USING (month_year, bairro_normalized)
GROUP BY month_year, city_count
