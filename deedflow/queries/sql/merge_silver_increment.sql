WITH delivered AS MATERIALIZED ${current_delivered_rows},
added AS MATERIALIZED (WITH raw_transactions AS (FROM delivered) FROM ${silver_transactions})
SELECT * EXCLUDE (created_at)
FROM (FROM ${silver_transactions} ANTI JOIN added USING (transaction_id) UNION ALL FROM added)
