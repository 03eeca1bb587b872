{fx_quotes}
SELECT currency, arg_max(observed_at, (observed_at, mid)) AS observed_at, arg_max(mid, (observed_at, mid)) AS mid,
  COUNT(DISTINCT observed_at) AS n_snapshots
FROM c WHERE complete GROUP BY currency
