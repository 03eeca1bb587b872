{fx_quotes}
SELECT "partition", "offset", encoding, currency, units, sell, buy, mid, observed_at, complete FROM c
