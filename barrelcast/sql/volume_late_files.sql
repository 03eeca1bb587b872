WITH t AS (
  SELECT file_name, timezone('UTC', file_time) AS ft,
    CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(TRY_STRPTIME(timestamp, '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(TRY_STRPTIME(timestamp, '%Y-%m-%d %H:%M:%S') AS DATE) END AS day
  FROM volume_rows
), l AS (SELECT *, ft >= CAST(day + INTERVAL 2 DAY AS TIMESTAMP) AS late FROM t WHERE day IS NOT NULL)
SELECT day, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE late) AS late_rows,
  COUNT(DISTINCT file_name) FILTER (WHERE late) AS n_late_files, MAX(ft) FILTER (WHERE late) AS last_arrival
FROM l GROUP BY day HAVING COUNT(*) FILTER (WHERE late) > 0
