SELECT source_sheet, date_diff('month', data_transacao, filed_in)::INT AS lag_months,
    count(*) AS sale_count, sum(valor_transacao) AS total_value_brl,
    sale_count / sum(sale_count) OVER (PARTITION BY source_sheet) AS share_of_sheet
FROM ${filed_sales}
GROUP BY source_sheet, lag_months
