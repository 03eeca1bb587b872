WITH m AS (
  SELECT "partition", "offset", replace(decode(value), '"', '') AS s FROM broker_messages WHERE topic = 'feed.crude.ticks'
), p AS (
  SELECT "partition", "offset",
    trim(string_split(split_part(s, ',', 1), ':')[2]) AS hour_text,
    trim(replace(string_split(string_split(s, ', ')[2], ':')[2], '}', '')) AS legacy_price
  FROM m
)
SELECT "partition", "offset",
  CASE WHEN regexp_full_match(hour_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}') THEN TRY_STRPTIME(hour_text, '%Y-%m-%d %H')
       WHEN regexp_full_match(hour_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}') THEN TRY_STRPTIME(hour_text, '%Y-%m-%dT%H') END AS legacy_time,
  legacy_price
FROM p
