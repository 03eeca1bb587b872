WITH m AS (
  SELECT "partition", "offset", "timestamp" AS bt, decode(value) AS txt FROM broker_messages WHERE topic = 'feed.crude.ticks'
), m2 AS (
  SELECT *, CASE WHEN json_valid(txt) THEN txt END AS jtxt FROM m
), m3 AS (
  SELECT *, COALESCE(json_type(jtxt) = 'VARCHAR', FALSE) AS quoted FROM m2
), m4 AS (
  SELECT *, CASE WHEN quoted THEN json_extract_string(jtxt, '$') ELSE txt END AS j0 FROM m3
), u AS (
  SELECT *, CASE WHEN json_valid(j0) THEN j0 END AS j FROM m4
), f AS (
  SELECT *, CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.timestamp') END AS ts_text,
            CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.price') END AS price_text,
            COALESCE(json_type(j) = 'OBJECT', FALSE) AS is_object
  FROM u
), v AS (
  SELECT *,
    CASE WHEN regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?')
         THEN TRY_CAST(regexp_replace(replace(ts_text, 'T', ' '), 'Z$', '') AS TIMESTAMP) END AS event_time,
    TRY_CAST(regexp_replace(price_text, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DECIMAL(18,4)) AS price
  FROM f
)
