WITH d AS (SELECT DISTINCT ON (reading_id) * FROM kri_readings WHERE "timestamp" IS NOT NULL),
l AS (SELECT kri_id, epoch_us(loaded_at) - epoch_us("timestamp") AS lag_us FROM d)
SELECT kri_id, COUNT(*) AS n_readings, COUNT(*) FILTER (WHERE lag_us > 86400000000) AS n_late,
  CAST(floor(MAX(lag_us) / 1000000.0) AS BIGINT) AS max_lag_seconds
FROM l GROUP BY kri_id HAVING COUNT(*) FILTER (WHERE lag_us > 86400000000) > 0
