WITH t AS (SELECT province, regexp_replace(volume, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS v FROM volume_rows)
SELECT province, CAST(SUM(CASE WHEN regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(v, '^([+-]?[0-9]+)', 1) AS INTEGER) END) AS BIGINT) AS sum_volume
FROM t GROUP BY province
