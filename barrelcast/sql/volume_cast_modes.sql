WITH t AS (
  SELECT file_name, line_no, volume, regexp_replace(volume, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS v FROM volume_rows
)
SELECT file_name, line_no, volume AS volume_text,
  CASE WHEN regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(v, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS truncated,
  CASE WHEN regexp_full_match(v, '[+-]?[0-9]+') THEN TRY_CAST(v AS INTEGER) END AS whole_only,
  CASE WHEN regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(v AS DECIMAL(20,5)) END AS exact
FROM t
