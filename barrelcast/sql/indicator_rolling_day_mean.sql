WITH d AS (SELECT DISTINCT ON (reading_id) * FROM kri_readings),
c AS (SELECT reading_id, kri_id, "timestamp", volume, epoch_us("timestamp") AS t FROM d
      WHERE "timestamp" IS NOT NULL AND volume IS NOT NULL AND NOT isnan(volume))
SELECT reading_id, kri_id, timezone('UTC', "timestamp") AS "timestamp", volume,
  COUNT(*) OVER w AS n_window, AVG(volume) OVER w AS mean_24h
FROM c
WINDOW w AS (PARTITION BY kri_id ORDER BY t RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)
