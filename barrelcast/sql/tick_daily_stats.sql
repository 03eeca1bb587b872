{valid_ticks}
, d AS (SELECT DISTINCT event_time, price FROM v WHERE event_time IS NOT NULL AND price IS NOT NULL)
SELECT CAST(event_time AS DATE) AS day, COUNT(*) AS n_ticks, MIN(price) AS min_price, MAX(price) AS max_price,
  CAST(AVG(price) AS DOUBLE) AS avg_price,
  arg_min(price, (event_time, price)) AS open_price, arg_max(price, (event_time, price)) AS close_price
FROM d GROUP BY CAST(event_time AS DATE)
