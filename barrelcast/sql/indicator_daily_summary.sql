WITH d AS (SELECT DISTINCT ON (reading_id) * FROM kri_readings WHERE "timestamp" IS NOT NULL),
v AS (SELECT kri_id, CAST(timezone('UTC', "timestamp") AS DATE) AS day,
        CASE WHEN volume IS NOT NULL AND NOT isnan(volume) THEN volume END AS vol FROM d)
SELECT kri_id, day, COUNT(*) AS n_readings, COUNT(vol) AS n_valid, MIN(vol) AS min_volume, MAX(vol) AS max_volume, AVG(vol) AS avg_volume
FROM v GROUP BY kri_id, day
