WITH figures AS (
    SELECT 'use_codes' AS table_name,
        count(*) - count(COLUMNS('.*_codigo|.*_canonical')) AS '\0_not_null',
        count(DISTINCT uso_codigo) FILTER (times > 1) AS uso_codigo_unique
    FROM (SELECT *, count(*) OVER (PARTITION BY uso_codigo) AS times FROM use_codes)
    UNION ALL BY NAME
    SELECT 'standard_codes' AS table_name,
        count(*) - count(COLUMNS('.*_codigo|.*_canonical')) AS '\0_not_null',
        count(DISTINCT padrao_codigo) FILTER (times > 1) AS padrao_codigo_unique
    FROM (SELECT *, count(*) OVER (PARTITION BY padrao_codigo) AS times FROM standard_codes)
)
SELECT *, if(observed = 0, 'pass', 'fail') AS status
FROM figures UNPIVOT (observed FOR check_name IN (COLUMNS(* EXCLUDE (table_name))))
UNION ALL FROM ${silver_checks}
UNION ALL FROM ${gold_checks}
