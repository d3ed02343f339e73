-- The typed rows that are sales.
SELECT *,
    md5(format('{}|{}|{}|{}', ifnull(sql_cadastro, ''), sold_on, price::TEXT, source_sheet))
        AS transaction_id,
    left(sold_on::TEXT, 7) AS month_year,
    round(price::DOUBLE / nullif(built_area, 0)::DOUBLE * 100) / 100 + 0 AS price_per_m2
FROM ${typed_rows}
WHERE price > 0 AND sold_on IS NOT NULL
