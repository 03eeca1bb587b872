WITH k AS (
  SELECT regexp_replace(curr, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS curr, timezone('UTC', "timestamp") AS "timestamp", midrate
  FROM midrates WHERE curr IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT curr, "timestamp", COUNT(*) AS n_rows, COUNT(DISTINCT midrate) AS n_distinct_midrates,
  MIN(midrate) AS min_midrate, MAX(midrate) AS max_midrate
FROM k GROUP BY curr, "timestamp" HAVING COUNT(*) >= 2
