{valid_ticks}
, l AS (SELECT CAST(event_time AS DATE) AS day, epoch_us(timezone('UTC', bt)) - epoch_us(event_time) AS d_us
        FROM v WHERE event_time IS NOT NULL AND price IS NOT NULL)
SELECT day, COUNT(*) AS n_messages, COUNT(*) FILTER (WHERE d_us > 3600000000) AS n_late,
  CAST(floor(MAX(d_us) FILTER (WHERE d_us > 3600000000) / 1000000.0) AS BIGINT) AS max_delay_seconds
FROM l GROUP BY day HAVING COUNT(*) FILTER (WHERE d_us > 3600000000) > 0
