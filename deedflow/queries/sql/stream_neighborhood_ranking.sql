SELECT * EXCLUDE (neighborhood_month_id, created_at)
FROM ${gold_neighborhood_ranking}
