WITH replaced AS MATERIALIZED ${replace_sheets}
FROM (WITH raw_transactions AS (FROM replaced) FROM ${rebuild_models})
