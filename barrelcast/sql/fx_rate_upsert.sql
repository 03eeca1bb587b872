{fx_quotes}
, msg AS (SELECT currency AS curr, observed_at AS "timestamp", arg_max(mid, (bt, "partition", "offset")) AS midrate
          FROM c WHERE complete GROUP BY 1, 2),
tab AS (SELECT regexp_replace(curr, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS curr, timezone('UTC', "timestamp") AS "timestamp", MAX(midrate) AS midrate
        FROM midrates WHERE curr IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1, 2)
SELECT COALESCE(m.curr, t.curr) AS curr, COALESCE(m."timestamp", t."timestamp") AS "timestamp",
  CASE WHEN m.curr IS NOT NULL THEN m.midrate ELSE t.midrate END AS midrate
FROM msg m FULL OUTER JOIN tab t ON m.curr = t.curr AND m."timestamp" = t."timestamp"
