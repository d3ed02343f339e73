SELECT * EXCLUDE (price_m2_id, created_at)
FROM ${gold_price_per_m2}
