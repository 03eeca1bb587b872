WITH quotes AS (
  SELECT regexp_replace(currency, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS curr, observed_at, page_id, row_no, CAST(mid AS DOUBLE) AS midrate
  FROM ({fx_rate_extract}) WHERE mid IS NOT NULL
), held AS (
  SELECT regexp_replace(curr, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS curr, CAST(timezone('UTC', timestamp) AS DATE) AS day
  FROM midrates WHERE midrate IS NOT NULL AND NOT isnan(midrate)
)
SELECT observed_at AS timestamp, midrate, curr FROM quotes q
WHERE curr <> '' AND NOT EXISTS (SELECT 1 FROM held h WHERE h.curr = q.curr AND h.day = CAST(q.observed_at AS DATE))
QUALIFY row_number() OVER (PARTITION BY curr, CAST(observed_at AS DATE) ORDER BY observed_at DESC, page_id DESC, row_no DESC) = 1
