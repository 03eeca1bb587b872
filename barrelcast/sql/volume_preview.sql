WITH t AS (
  SELECT file_name, line_no, timestamp, province, city,
    CASE WHEN regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(v, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS volume
  FROM (SELECT *, regexp_replace(volume, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS v FROM volume_rows)
), r AS (
  SELECT row_number() OVER (ORDER BY volume ASC NULLS FIRST, file_name, line_no) AS sort_rank, * FROM t
)
SELECT sort_rank, file_name, line_no, timestamp, volume, province, city FROM r WHERE sort_rank <= 20
