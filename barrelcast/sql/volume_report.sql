WITH t AS (SELECT city, regexp_replace(volume, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS v FROM volume_rows)
SELECT city, MAX(CASE WHEN regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(v, '^([+-]?[0-9]+)', 1) AS INTEGER) END) AS max_volume
FROM t GROUP BY city
