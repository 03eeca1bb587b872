{fx_quotes}
SELECT observed_at AS "timestamp", mid AS midrate, currency AS curr FROM c WHERE complete
