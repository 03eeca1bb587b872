WITH t AS (
  SELECT province, CASE WHEN regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(v AS DECIMAL(20,5)) END AS exact
  FROM (SELECT *, regexp_replace(volume, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS v FROM volume_rows)
), g AS (SELECT province, CAST(SUM(exact) AS DECIMAL(30,5)) AS total_volume FROM t GROUP BY province),
tot AS (SELECT SUM(exact) AS s FROM t)
SELECT province, total_volume, CASE WHEN tot.s <> 0 THEN CAST(total_volume AS DOUBLE) / CAST(tot.s AS DOUBLE) END AS share
FROM g, tot
