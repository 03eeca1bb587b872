, typed AS (
  SELECT fetched_at,
    regexp_extract(lower(regexp_replace(date_text, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), '^([0-9]{1,2}) +([a-z]+) +([0-9]{4})$', ['d', 'm', 'y']) AS dp,
    regexp_replace(regexp_replace(rate_text, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '\s*%\s*$', '') AS r
  FROM rec
), parsed AS (
  SELECT fetched_at,
    CAST(TRY_STRPTIME(dp.y || '-' || list_position(['januari', 'februari', 'maret', 'april', 'mei', 'juni', 'juli', 'agustus',
      'september', 'oktober', 'november', 'desember'], dp.m) || '-' || dp.d, '%Y-%m-%d') AS DATE) AS decision_date,
    CASE WHEN regexp_full_match(r, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(r AS DECIMAL(6,2)) END AS rate
  FROM typed
), series AS (
  SELECT decision_date, arg_max(rate, (fetched_at, rate)) AS rate, COUNT(*) AS n_sightings,
    timezone('UTC', MIN(fetched_at)) AS first_seen, timezone('UTC', MAX(fetched_at)) AS last_seen
  FROM parsed WHERE decision_date IS NOT NULL AND rate IS NOT NULL GROUP BY decision_date
)
