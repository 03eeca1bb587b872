{valid_ticks}
SELECT "partition", "offset", event_time, strftime(event_time, '%Y-%m-%d %H:%M:%S') AS message_text,
  strftime(event_time, '%d %B, %Y') AS report_text
FROM v WHERE event_time IS NOT NULL AND price IS NOT NULL
