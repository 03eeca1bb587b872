WITH b AS (
  SELECT city, date_trunc('day', MIN(timezone('UTC', "timestamp"))) AS lo, date_trunc('day', MAX(timezone('UTC', "timestamp"))) AS hi
  FROM kri_readings WHERE "timestamp" IS NOT NULL AND city IS NOT NULL GROUP BY city
)
SELECT city, CAST(h AS TIMESTAMP) AS hour FROM b, LATERAL (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS h) s
WHERE h < hi
