WITH kept AS (
  SELECT lower(regexp_replace(regexp_replace(city, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[\s\p{Z}]+', ' ', 'g')) AS site,
    regexp_replace(volume, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS vol,
    CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(TRY_STRPTIME(timestamp, '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(TRY_STRPTIME(timestamp, '%Y-%m-%d %H:%M:%S') AS DATE) END AS day
  FROM volume_rows WHERE file_name NOT IN (SELECT file_name FROM ({volume_resent_files}))
), daily AS (
  SELECT site, day, SUM(TRY_CAST(CASE WHEN regexp_full_match(vol, '[+-]?[0-9]+(\.[0-9]+)?') THEN vol END AS DECIMAL(20,5))) AS v FROM kept WHERE site <> '' AND day IS NOT NULL GROUP BY site, day
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY site ORDER BY day DESC) AS k FROM daily WHERE v IS NOT NULL
), sites AS (
  SELECT site, MAX(day) AS latest_day, MAX(v) FILTER (WHERE k = 1) AS latest_volume, SUM(v) FILTER (WHERE k BETWEEN 2 AND 10) AS s,
    COUNT(*) FILTER (WHERE k BETWEEN 2 AND 10) AS n
  FROM ranked GROUP BY site
)
SELECT site, latest_day, latest_volume, CASE WHEN n > 0 THEN CAST(s AS DOUBLE) / n END AS usual_volume,
  date_diff('day', latest_day, MAX(latest_day) OVER ()) AS days_silent, COALESCE(latest_volume * 2 * n <= s, FALSE) AS alert
FROM sites
