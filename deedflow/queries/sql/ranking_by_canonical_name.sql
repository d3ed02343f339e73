WITH named_sales AS (
    SELECT canonical_name AS bairro_normalized, month_year, price, price_per_m2
    FROM ${located_sales}
    JOIN ${neighborhood_alias_groups} USING (bairro_normalized)
)
FROM ${ranking_of_sales}
