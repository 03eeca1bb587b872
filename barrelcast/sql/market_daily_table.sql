{valid_ticks}
, kept AS (
  SELECT regexp_replace(volume, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS vol,
    CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(TRY_STRPTIME(timestamp, '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(TRY_STRPTIME(timestamp, '%Y-%m-%d %H:%M:%S') AS DATE) END AS day
  FROM volume_rows WHERE file_name NOT IN (SELECT file_name FROM ({volume_resent_files}))
), volumes AS (
  SELECT day, SUM(TRY_CAST(CASE WHEN regexp_full_match(vol, '[+-]?[0-9]+(\.[0-9]+)?') THEN vol END AS DECIMAL(20,5))) AS total_volume FROM kept WHERE day IS NOT NULL GROUP BY day
), breaches AS (
  SELECT CAST("timestamp" AS DATE) AS day, COUNT(DISTINCT kri_id) AS n FROM ({indicator_breach_history}) GROUP BY 1
), days AS (
  SELECT day FROM volumes UNION SELECT day FROM breaches UNION SELECT CAST(event_time AS DATE) FROM v WHERE price IS NOT NULL AND event_time IS NOT NULL
)
SELECT d.day, total_volume,
  (SELECT arg_max(price, (event_time, price)) FROM v WHERE event_time < d.day + INTERVAL 1 DAY AND price IS NOT NULL) AS close_price,
  (SELECT arg_max(midrate, (timezone('UTC', "timestamp"), midrate)) FROM midrates
    WHERE timezone('UTC', "timestamp") < d.day + INTERVAL 1 DAY AND midrate IS NOT NULL AND NOT isnan(midrate)
      AND regexp_replace(curr, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = 'USD') AS usd_mid,
  (SELECT arg_max(rate, decision_date) FROM ({policy_rate_series}) WHERE decision_date <= d.day) AS policy_rate,
  COALESCE(n, 0) AS n_breaching
FROM days d LEFT JOIN volumes USING (day) LEFT JOIN breaches USING (day)
