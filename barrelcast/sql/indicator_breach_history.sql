WITH d AS (SELECT DISTINCT ON (reading_id) * FROM kri_readings)
SELECT d.reading_id, d.kri_id, timezone('UTC', d."timestamp") AS "timestamp", d.volume, r."trigger", r.kri_type
FROM d JOIN kri_rules r ON r.kri_id = d.kri_id
WHERE d."timestamp" IS NOT NULL AND d.volume IS NOT NULL AND NOT isnan(d.volume) AND r."trigger" IS NOT NULL
  AND CASE WHEN r.kri_type IS NOT DISTINCT FROM 'Higher Better' THEN d.volume <= r."trigger" ELSE d.volume >= r."trigger" END
