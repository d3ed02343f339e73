SELECT max(ingested_at) AS last_ingested,
    strftime(make_timestamp(epoch_us(last_ingested)), '%d/%m/%Y %H:%M') AS label
FROM raw_transactions
