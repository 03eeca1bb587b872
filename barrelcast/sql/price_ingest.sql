{valid_ticks}
SELECT event_time AS timestamp_value, price, CAST(year(event_time) AS INTEGER) AS year,
  CAST(month(event_time) AS INTEGER) AS month, CAST(day(event_time) AS INTEGER) AS day
FROM v WHERE event_time IS NOT NULL AND price IS NOT NULL
