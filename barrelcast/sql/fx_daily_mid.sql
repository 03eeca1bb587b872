{fx_quotes}
SELECT currency, CAST(observed_at AS DATE) AS day, arg_max(mid, (observed_at, mid)) AS close_mid,
  MAX(observed_at) AS last_observed_at, COUNT(DISTINCT observed_at) AS n_snapshots
FROM c WHERE complete GROUP BY currency, CAST(observed_at AS DATE)
