SELECT * EXCLUDE (created_at)
FROM ${silver_transactions}
