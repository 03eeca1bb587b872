WITH o AS (
  SELECT topic, "partition", "offset" AS b, LAG("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS a
  FROM broker_messages
)
SELECT topic, "partition", a + 1 AS gap_start, b - 1 AS gap_end, b - a - 1 AS n_missing
FROM o WHERE a IS NOT NULL AND b > a + 1
