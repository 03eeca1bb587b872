WITH t AS (
  SELECT city,
    CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(TRY_STRPTIME(timestamp, '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(TRY_STRPTIME(timestamp, '%Y-%m-%d %H:%M:%S') AS DATE) END AS day,
    CASE WHEN regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(v AS DECIMAL(20,5)) END AS exact
  FROM (SELECT *, regexp_replace(volume, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS v FROM volume_rows)
), g AS (SELECT day, city, CAST(SUM(exact) AS DECIMAL(30,5)) AS total FROM t WHERE day IS NOT NULL GROUP BY day, city),
r AS (SELECT *, row_number() OVER (PARTITION BY city ORDER BY total DESC, day ASC) AS rn, COUNT(*) OVER (PARTITION BY city) AS n_days
      FROM g WHERE total IS NOT NULL)
SELECT city, day AS peak_day, total AS peak_total, n_days FROM r WHERE rn = 1
