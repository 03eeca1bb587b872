WITH f AS (
  SELECT file_name, MAX(timezone('UTC', file_time)) AS ft, COUNT(*) AS n_lines,
    list(struct_pack(l := line_no, t := timestamp, v := volume, p := province, c := city) ORDER BY line_no) AS content
  FROM volume_rows GROUP BY file_name
), o AS (
  SELECT *, arg_min(file_name, (ft, file_name)) OVER (PARTITION BY content) AS original_file,
    MIN(ft) OVER (PARTITION BY content) AS original_time
  FROM f
)
SELECT file_name, original_file, n_lines, CAST(floor((epoch_us(ft) - epoch_us(original_time)) / 1000000.0) AS BIGINT) AS delay_seconds
FROM o WHERE file_name <> original_file
