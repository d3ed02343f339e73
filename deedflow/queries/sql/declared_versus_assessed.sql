SELECT bairro_normalized, count(*) AS sale_count, count(ratio) AS assessed_count,
    count(ratio) FILTER (price < assessed_share) AS below_assessed_count,
    (quantile_disc(ratio, 0.5) - quantile_disc(-ratio, 0.5)) / 2 AS median_ratio
FROM (
    SELECT *, if(assessed_share > 0, price::DOUBLE / assessed_share::DOUBLE, NULL) AS ratio
    FROM ${located_sales}
)
GROUP BY bairro_normalized
