WITH d AS (SELECT DISTINCT ON (reading_id) * FROM kri_readings),
c AS (
  SELECT d.kri_id, d.reading_id, timezone('UTC', d."timestamp") AS ts,
    CASE WHEN r.kri_type IS NOT DISTINCT FROM 'Higher Better' THEN d.volume <= r."trigger" ELSE d.volume >= r."trigger" END AS b
  FROM d JOIN kri_rules r ON r.kri_id = d.kri_id
  WHERE d."timestamp" IS NOT NULL AND d.volume IS NOT NULL AND NOT isnan(d.volume) AND r."trigger" IS NOT NULL
), g AS (
  SELECT *, row_number() OVER (PARTITION BY kri_id ORDER BY ts, reading_id)
          - row_number() OVER (PARTITION BY kri_id, b ORDER BY ts, reading_id) AS grp
  FROM c
)
SELECT kri_id, MIN(ts) AS streak_start, MAX(ts) AS streak_end, COUNT(*) AS n_readings,
  arg_min(reading_id, (ts, reading_id)) AS first_reading_id, arg_max(reading_id, (ts, reading_id)) AS last_reading_id
FROM g WHERE b GROUP BY kri_id, grp
