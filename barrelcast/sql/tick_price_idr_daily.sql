{valid_ticks}
, d AS (SELECT CAST(event_time AS DATE) AS day, CAST(SUM(price) AS DOUBLE) / COUNT(*) AS avg_price
        FROM (SELECT DISTINCT event_time, price FROM v WHERE event_time IS NOT NULL AND price IS NOT NULL) GROUP BY 1),
r AS (SELECT timezone('UTC', "timestamp") AS ts, midrate FROM midrates
      WHERE regexp_replace(curr, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = 'USD' AND midrate IS NOT NULL AND "timestamp" IS NOT NULL),
j AS (SELECT d.day, d.avg_price, (SELECT arg_max(midrate, (ts, midrate)) FROM r WHERE r.ts < CAST(d.day + INTERVAL 1 DAY AS TIMESTAMP)) AS usd_mid FROM d)
SELECT day, avg_price, usd_mid, avg_price * usd_mid AS avg_price_local FROM j
