FROM raw_transactions WHERE source_sheet NOT IN (SELECT sheet_name FROM ${month_sheets})
UNION ALL
FROM ${current_delivered_rows}
