WITH d AS (SELECT DISTINCT ON (reading_id) * FROM kri_readings WHERE kri_id IN (SELECT kri_id FROM kri_rules)),
top AS (SELECT *, row_number() OVER (PARTITION BY kri_id ORDER BY "timestamp" DESC NULLS LAST, reading_id DESC) AS rk FROM d),
kept AS (SELECT * FROM top WHERE rk <= 10 AND "timestamp" IS NOT NULL AND city IS NOT NULL AND volume IS NOT NULL AND NOT isnan(volume)),
g AS (SELECT kri_id, arg_min(reading_id, rk) AS latest_reading_id, timezone('UTC', arg_min("timestamp", rk)) AS latest_timestamp,
        arg_min(volume, rk) AS latest_volume, CAST(COUNT(*) AS INTEGER) AS n_rows FROM kept GROUP BY kri_id),
j AS (
  SELECT g.*, r.kri_type, r."trigger",
    COALESCE(CASE WHEN r."trigger" IS NULL THEN FALSE
                  WHEN r.kri_type IS NOT DISTINCT FROM 'Higher Better' THEN g.latest_volume <= r."trigger"
                  ELSE g.latest_volume >= r."trigger" END, FALSE) AS breach
  FROM g JOIN kri_rules r ON r.kri_id = g.kri_id
)
