{valid_ticks}
, d AS (SELECT DISTINCT event_time, price FROM v WHERE event_time IS NOT NULL AND price IS NOT NULL),
c AS (SELECT date_trunc('hour', event_time) AS hour, arg_max(price, (event_time, price)) AS close FROM d GROUP BY 1),
s AS (SELECT CAST(unnest(generate_series(MIN(hour), MAX(hour), INTERVAL 1 HOUR)) AS TIMESTAMP) AS hour FROM c)
SELECT s.hour, last_value(c.close IGNORE NULLS) OVER (ORDER BY s.hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS close_price,
  c.close IS NOT NULL AS has_ticks
FROM s LEFT JOIN c ON c.hour = s.hour
