WITH d AS (
  SELECT row_number() OVER () AS position, column_name, column_type FROM (DESCRIBE volume_rows)
), n AS (SELECT COUNT(*) AS row_count FROM volume_rows)
SELECT CAST(position AS INTEGER) AS position, column_name,
  CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint'
       WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'DOUBLE' THEN 'double' ELSE lower(column_type) END AS data_type,
  row_count, CAST((SELECT COUNT(*) FROM d) AS INTEGER) AS column_count
FROM d, n
