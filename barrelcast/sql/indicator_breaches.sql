WITH d AS (SELECT DISTINCT ON (reading_id) * FROM kri_readings),
c AS (SELECT * FROM d WHERE "timestamp" IS NOT NULL AND volume IS NOT NULL AND NOT isnan(volume)),
l AS (SELECT kri_id, reading_id, "timestamp", volume,
        row_number() OVER (PARTITION BY kri_id ORDER BY "timestamp" DESC, reading_id DESC) AS rn FROM c)
SELECT r.kri_id, r.kri_type, r."trigger", l.reading_id AS latest_reading_id, timezone('UTC', l."timestamp") AS latest_timestamp,
  l.volume AS latest_volume,
  COALESCE(CASE WHEN l.volume IS NULL OR r."trigger" IS NULL THEN FALSE
                WHEN r.kri_type IS NOT DISTINCT FROM 'Higher Better' THEN l.volume <= r."trigger"
                ELSE l.volume >= r."trigger" END, FALSE) AS breach
FROM kri_rules r LEFT JOIN l ON l.kri_id = r.kri_id AND l.rn = 1
