WITH m AS (
  SELECT "partition", "offset", "timestamp" AS bt, TRY(decode(value)) AS txt FROM broker_messages WHERE topic = 'feed.policy.rates'
), m2 AS (
  SELECT *, CASE WHEN json_valid(txt) THEN txt END AS jtxt FROM m
), m3 AS (
  SELECT *, CASE WHEN json_type(jtxt) = 'VARCHAR' THEN json_extract_string(jtxt, '$') ELSE jtxt END AS j0 FROM m2
), o AS (
  SELECT *, CASE WHEN json_valid(j0) AND json_type(j0) = 'OBJECT' THEN j0 END AS j FROM m3
), f AS (
  SELECT *,
    regexp_replace(CASE WHEN json_type(j, '$.Tanggal') = 'VARCHAR' THEN json_extract_string(j, '$.Tanggal') END,
      '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS date_text,
    regexp_replace(CASE WHEN json_type(j, '$."Middle Rate"') = 'VARCHAR' THEN json_extract_string(j, '$."Middle Rate"') END,
      '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS rate_text
  FROM o
), d AS (
  SELECT *, regexp_extract(lower(date_text), '^([0-9]{1,2}) +([a-z]+) +([0-9]{4})$', ['d', 'm', 'y']) AS dp FROM f
), policy AS (
  SELECT *,
    CAST(TRY_STRPTIME(dp.y || '-' || list_position(['januari', 'februari', 'maret', 'april', 'mei', 'juni', 'juli', 'agustus',
      'september', 'oktober', 'november', 'desember'], dp.m) || '-' || dp.d, '%Y-%m-%d') AS DATE) AS decision_date,
    CASE WHEN regexp_full_match(rate_text, '[+-]?[0-9]+(\.[0-9]{1,2})?([\s\p{Z}]*%)?')
         THEN TRY_CAST(regexp_replace(rate_text, '[\s\p{Z}]*%$', '') AS DECIMAL(6,2)) END AS rate
  FROM d
)
