WITH carried (code_kind, code, printed, month_year) AS (
    SELECT 'use', uso_iptu_codigo, uso_iptu_descricao, month_year
    FROM ${typed_sales} ANTI JOIN use_codes ON uso_iptu_codigo = uso_codigo
    UNION ALL
    SELECT 'standard', padrao_iptu_codigo, padrao_iptu_descricao, month_year
    FROM ${typed_sales} ANTI JOIN standard_codes ON padrao_iptu_codigo = padrao_codigo
)
SELECT code_kind, code, count(*) AS sale_count,
    min(month_year) AS first_month, max(month_year) AS last_month,
    first(printed ORDER BY times DESC, printed) AS printed_description
FROM (SELECT *, count(printed) OVER (PARTITION BY code_kind, code, printed) AS times FROM carried)
WHERE code IS NOT NULL
GROUP BY code_kind, code
