{fx_quotes}
, msg AS (SELECT currency AS curr, observed_at AS "timestamp", arg_max(mid, (bt, "partition", "offset")) AS message_midrate
          FROM c WHERE complete GROUP BY 1, 2),
tab AS (SELECT regexp_replace(curr, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS curr, timezone('UTC', "timestamp") AS "timestamp", midrate
        FROM midrates WHERE curr IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT t.curr, t."timestamp", m.message_midrate, COUNT(*) AS n_table_rows,
  COUNT(*) FILTER (WHERE t.midrate IS NULL OR t.midrate <> m.message_midrate) AS n_differing,
  MAX(abs(t.midrate - m.message_midrate)) AS max_abs_diff
FROM tab t JOIN msg m ON m.curr = t.curr AND m."timestamp" = t."timestamp"
GROUP BY t.curr, t."timestamp", m.message_midrate
HAVING COUNT(*) FILTER (WHERE t.midrate IS NULL OR t.midrate <> m.message_midrate) > 0
