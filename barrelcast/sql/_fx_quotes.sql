WITH m AS (
  SELECT "partition", "offset", "timestamp" AS bt, decode(value) AS txt FROM broker_messages WHERE topic = 'feed.fx.quotes'
), m2 AS (
  SELECT *, CASE WHEN json_valid(txt) THEN txt END AS jtxt FROM m
), m3 AS (
  SELECT *, COALESCE(json_type(jtxt) = 'VARCHAR', FALSE) AS quoted FROM m2
), m4 AS (
  SELECT *, CASE WHEN quoted THEN json_extract_string(jtxt, '$') ELSE txt END AS j0 FROM m3
), u AS (
  SELECT *, CASE WHEN json_valid(j0) THEN j0 END AS j,
    FROM m4
), o AS (
  SELECT *, COALESCE(json_type(j) = 'OBJECT', FALSE) AS is_object FROM u
), q AS (
  SELECT "partition", "offset", bt,
    CASE WHEN is_object AND quoted THEN 'double' WHEN is_object THEN 'plain' ELSE 'invalid' END AS encoding,
    regexp_replace(CASE WHEN is_object THEN json_extract_string(j, '$."Mata Uang"') END, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS currency,
    TRY_CAST(CASE WHEN is_object THEN json_extract_string(j, '$.Nilai') END AS DECIMAL(18,4)) AS units,
    TRY_CAST(CASE WHEN is_object THEN json_extract_string(j, '$."Kurs Jual"') END AS DOUBLE) AS sell,
    TRY_CAST(CASE WHEN is_object THEN json_extract_string(j, '$."Kurs Beli"') END AS DOUBLE) AS buy,
    TRY_CAST(CASE WHEN is_object THEN json_extract_string(j, '$."Middle Rate"') END AS DOUBLE) AS mid,
    TRY_STRPTIME(CASE WHEN is_object THEN json_extract_string(j, '$.Tanggal') END, '%Y-%m-%d %H:%M:%S') AS observed_at
  FROM o
), c AS (
  SELECT *, COALESCE(length(currency) > 0 AND mid IS NOT NULL AND observed_at IS NOT NULL, FALSE) AS complete FROM q
)
