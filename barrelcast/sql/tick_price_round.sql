{valid_ticks}
, r AS (SELECT "partition", "offset", price, CAST(round_even(price, 2) AS DECIMAL(18,2)) AS rounded
        FROM v WHERE event_time IS NOT NULL AND price IS NOT NULL)
SELECT "partition", "offset", price, rounded,
  CASE WHEN regexp_matches(CAST(rounded AS VARCHAR), '\.[0-9]*[1-9]0*$')
       THEN regexp_replace(CAST(rounded AS VARCHAR), '0+$', '')
       ELSE regexp_replace(CAST(rounded AS VARCHAR), '\.0*$', '.0') END AS price_text
FROM r
