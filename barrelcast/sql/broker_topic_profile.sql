SELECT topic, "partition", COUNT(*) AS n_messages, MIN("offset") AS min_offset, MAX("offset") AS max_offset,
  timezone('UTC', MIN("timestamp")) AS first_time, timezone('UTC', MAX("timestamp")) AS last_time,
  COUNT(*) FILTER (WHERE value IS NULL OR octet_length(value) = 0) AS n_empty,
  COUNT(DISTINCT value) AS n_distinct_values
FROM broker_messages GROUP BY topic, "partition"
