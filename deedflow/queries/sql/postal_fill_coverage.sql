SELECT ifnull(month_year, 'ALL') AS month_year, count(*) AS sale_count,
    count(*) FILTER (bairro IS NULL) AS missing_name,
    count(s.bairro_from_cep) FILTER (bairro IS NULL) AS filled_by_postal_code,
    count(by_digits.cep) FILTER (bairro IS NULL) AS filled_if_digits_only,
    count(*) FILTER (bairro_normalized = 'DESCONHECIDO') AS unknown_count,
    count(DISTINCT bairro_normalized) AS neighborhood_count
FROM ${located_sales} AS s
LEFT JOIN ${postal_neighborhoods} AS by_digits
    ON by_digits.cep = lpad(regexp_replace(ifnull(s.cep, ''), '\D', '', 'g'), 8, '0')
GROUP BY ROLLUP (s.month_year)
HAVING count(*) > 0
