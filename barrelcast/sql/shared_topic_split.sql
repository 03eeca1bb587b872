WITH m AS (
  SELECT topic, "partition", "offset", TRY(decode(value)) AS txt FROM broker_messages
), m2 AS (
  SELECT *, CASE WHEN json_valid(txt) THEN txt END AS jtxt FROM m
), m3 AS (
  SELECT *, CASE WHEN json_type(jtxt) = 'VARCHAR' THEN json_extract_string(jtxt, '$') ELSE jtxt END AS j0 FROM m2
), k AS (
  SELECT *, CASE WHEN json_valid(j0) AND json_type(j0) = 'OBJECT' THEN json_keys(j0) END AS names FROM m3
), r AS (
  SELECT *, CASE WHEN list_contains(names, 'Mata Uang') THEN 'fx_quote' WHEN list_contains(names, 'Tanggal') THEN 'policy_record'
    WHEN list_has_any(names, ['timestamp', 'price']) THEN 'tick' ELSE 'unknown' END AS record_type
  FROM k
)
SELECT topic, "partition", "offset", record_type,
  record_type <> 'unknown' AND topic <> CASE record_type WHEN 'fx_quote' THEN 'feed.fx.quotes'
    WHEN 'policy_record' THEN 'feed.policy.rates' ELSE 'feed.crude.ticks' END AS misrouted
FROM r
