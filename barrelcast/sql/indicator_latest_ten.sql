WITH d AS (SELECT DISTINCT ON (reading_id) * FROM kri_readings WHERE kri_id = 'KRI-OPS-00001'),
r AS (SELECT *, row_number() OVER (ORDER BY "timestamp" DESC NULLS LAST, reading_id DESC) AS rk FROM d)
SELECT CAST(rk AS INTEGER) AS rank, reading_id, timezone('UTC', "timestamp") AS "timestamp", volume, city FROM r WHERE rk <= 10
