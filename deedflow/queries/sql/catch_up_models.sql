WITH replaced AS MATERIALIZED ${replace_sheets},
edition AS MATERIALIZED ${load_postal_lookup}
SELECT table_name,
    coalesce(transaction_id, monthly_summary_id, neighborhood_month_id, price_m2_id) AS row_id,
    month_year, bairro_normalized, uso_desc, source_sheet, ingested_at, sql_cadastro,
    bairro_from_cep, padrao_desc, data_transacao, valor_transacao, area_construida_m2, price_per_m2,
    transaction_count, total_value_brl, kpi_median_price, kpi_median_price_per_m2, avg_price_per_m2,
    kpi_avg_price_per_m2, kpi_mom_price_change_pct, kpi_mom_price_per_m2_change_pct
FROM (
    WITH raw_transactions AS (FROM replaced), postal_lookup AS (FROM edition)
    SELECT 'silver' AS table_name, * FROM ${silver_transactions}
    UNION ALL BY NAME SELECT 'monthly' AS table_name, * FROM ${gold_monthly_summary}
    UNION ALL BY NAME SELECT 'ranking' AS table_name, * FROM ${gold_neighborhood_ranking}
    UNION ALL BY NAME SELECT 'segments' AS table_name, * FROM ${gold_price_per_m2}
)
