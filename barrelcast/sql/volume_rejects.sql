WITH t AS (
  SELECT *, regexp_replace(volume, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS v,
    CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_STRPTIME(timestamp, '%Y-%m-%d')
         WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_STRPTIME(timestamp, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM volume_rows
)
SELECT file_name, line_no,
  CASE WHEN ts IS NULL THEN 'bad_timestamp'
       WHEN v IS NULL OR NOT regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?') THEN 'bad_volume'
       WHEN province IS NULL OR city IS NULL THEN 'missing_site' END AS reason,
  timestamp AS timestamp_text, volume AS volume_text
FROM t
WHERE ts IS NULL OR v IS NULL OR NOT regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?') OR province IS NULL OR city IS NULL
