SELECT ingested_at, count(DISTINCT source_sheet) AS sheet_count, count(*) AS row_count,
    (epoch_us(ingested_at) - epoch_us(lag(ingested_at) OVER (ORDER BY ingested_at))) // 1000000
        AS gap_seconds,
    if(gap_seconds > 35 * 86400, 'warn', 'pass') AS status
FROM raw_transactions
GROUP BY ingested_at
