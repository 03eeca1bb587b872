{valid_ticks}
SELECT event_time AS timestamp_value, price, CAST(day(event_time) AS INTEGER) AS day
FROM v WHERE event_time IS NOT NULL AND price IS NOT NULL AND year(event_time) = 2025 AND month(event_time) = 2
