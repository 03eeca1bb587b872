WITH d AS (SELECT DISTINCT ON (reading_id) * FROM kri_readings),
r AS (SELECT *, row_number() OVER (PARTITION BY kri_id ORDER BY "timestamp" DESC NULLS LAST, reading_id DESC) AS rk FROM d)
SELECT kri_id, CAST(rk AS INTEGER) AS rank, reading_id, timezone('UTC', "timestamp") AS "timestamp", volume, city FROM r WHERE rk <= 10
