WITH m AS (
  SELECT 'midrates' AS source_table, CAST(timezone('UTC', "timestamp") AS DATE) AS day, trim(curr) AS k, timezone('UTC', "timestamp") AS t
  FROM midrates WHERE "timestamp" IS NOT NULL
), r AS (
  SELECT 'kri_readings' AS source_table, CAST(timezone('UTC', loaded_at) AS DATE) AS day, kri_id AS k, timezone('UTC', loaded_at) AS t
  FROM (SELECT DISTINCT ON (reading_id) * FROM kri_readings)
)
SELECT source_table, day, COUNT(*) AS n_rows, COUNT(DISTINCT k) AS n_keys, MIN(t) AS first_time, MAX(t) AS last_time
FROM (SELECT * FROM m UNION ALL SELECT * FROM r) GROUP BY source_table, day
