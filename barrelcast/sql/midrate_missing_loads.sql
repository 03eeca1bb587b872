{fx_quotes}
, msg AS (SELECT currency AS curr, observed_at AS "timestamp", arg_max(mid, (bt, "partition", "offset")) AS midrate, COUNT(*) AS n_messages
          FROM c WHERE complete GROUP BY 1, 2),
tab AS (SELECT DISTINCT regexp_replace(curr, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS curr, timezone('UTC', "timestamp") AS "timestamp"
        FROM midrates WHERE curr IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT m.curr, m."timestamp", m.midrate, m.n_messages FROM msg m
WHERE NOT EXISTS (SELECT 1 FROM tab t WHERE t.curr = m.curr AND t."timestamp" = m."timestamp")
