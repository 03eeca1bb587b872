{valid_ticks}
, d AS (SELECT DISTINCT event_time, price FROM v WHERE event_time IS NOT NULL AND price IS NOT NULL)
SELECT date_trunc('hour', event_time) AS hour, arg_min(price, (event_time, price)) AS open, MAX(price) AS high,
  MIN(price) AS low, arg_max(price, (event_time, price)) AS close, COUNT(*) AS n_ticks
FROM d GROUP BY date_trunc('hour', event_time)
