SELECT count(*) AS rows_read, count(DISTINCT fields[1]) AS codes_read,
    count(nullif(trimmed[1], '')) AS rows_loaded,
    count(DISTINCT nullif(trimmed[1], '')) AS codes_loaded
FROM ${postal_records}
