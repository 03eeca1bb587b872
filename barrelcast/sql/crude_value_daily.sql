{valid_ticks}
, resent AS ({volume_resent_files}
), rows_kept AS (
  SELECT province, regexp_replace(volume, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS vol,
    CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(TRY_STRPTIME(timestamp, '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(TRY_STRPTIME(timestamp, '%Y-%m-%d %H:%M:%S') AS DATE) END AS day
  FROM volume_rows WHERE file_name NOT IN (SELECT file_name FROM resent)
), totals AS (
  SELECT day, province,
    CAST(SUM(CASE WHEN regexp_full_match(vol, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(vol AS DECIMAL(20,5)) END) AS DECIMAL(30,5)) AS total_volume
  FROM rows_kept WHERE day IS NOT NULL GROUP BY day, province
), days AS (
  SELECT day,
    (SELECT arg_max(price, (event_time, price)) FROM v
      WHERE event_time < d.day + INTERVAL 1 DAY AND price IS NOT NULL) AS price_usd,
    (SELECT arg_max(midrate, (timezone('UTC', "timestamp"), midrate)) FROM midrates
      WHERE timezone('UTC', "timestamp") < d.day + INTERVAL 1 DAY AND midrate IS NOT NULL AND NOT isnan(midrate)
        AND regexp_replace(curr, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = 'USD') AS usd_mid
  FROM (SELECT DISTINCT day FROM totals) d
)
SELECT day, province, total_volume, price_usd, usd_mid,
  CAST(total_volume AS DOUBLE) * CAST(price_usd AS DOUBLE) AS value_usd,
  CAST(total_volume AS DOUBLE) * CAST(price_usd AS DOUBLE) * usd_mid AS value_local
FROM totals JOIN days USING (day)
