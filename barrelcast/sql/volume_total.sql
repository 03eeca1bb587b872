WITH t AS (
  SELECT CASE WHEN regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(v, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS n
  FROM (SELECT regexp_replace(volume, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS v FROM volume_rows)
)
SELECT CAST(SUM(n) AS BIGINT) AS total_volume, COUNT(*) AS n_rows, COUNT(n) AS n_counted FROM t
