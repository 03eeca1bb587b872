{valid_ticks}
SELECT event_time, price, COUNT(*) AS n_messages, timezone('UTC', MIN(bt)) AS first_delivery, timezone('UTC', MAX(bt)) AS last_delivery
FROM v WHERE event_time IS NOT NULL AND price IS NOT NULL GROUP BY event_time, price
