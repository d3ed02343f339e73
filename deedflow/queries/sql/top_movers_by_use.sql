WITH levels AS (
    SELECT ifnull(uso_desc, 'UNKNOWN') AS uso_desc, bairro_normalized, month_year,
        count(*) AS transaction_count, median(valor_transacao) AS mid
    FROM ${silver_transactions}
    GROUP BY ALL
),
changes AS (
    SELECT *, lag(mid) OVER (PARTITION BY uso_desc, bairro_normalized ORDER BY month_year) AS base,
        round((mid - base)::DOUBLE / base::DOUBLE * 100 * 1e4) / 1e4 + 0 AS change
    FROM levels
),
latest AS (
    FROM changes
    WHERE transaction_count >= 3 AND change IS NOT NULL
    QUALIFY month_year = max(month_year) OVER (PARTITION BY uso_desc)
)
SELECT uso_desc,
    (row_number() OVER (PARTITION BY uso_desc ORDER BY change DESC, bairro_normalized))::INT
        AS position,
    bairro_normalized, month_year, transaction_count, mid AS kpi_median_price,
    change AS kpi_mom_price_change_pct
FROM latest
QUALIFY position <= 20
