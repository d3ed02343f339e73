SELECT source_sheet, count(*) AS row_count, if(row_count >= 100, 'pass', 'warn') AS status
FROM raw_transactions
GROUP BY source_sheet
