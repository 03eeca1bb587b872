WITH bad_volume AS ({volume_rejects}
), bad_ticks AS ({tick_rejects}
), good_quotes AS ({fx_message_decode}
), good_policy AS ({policy_messages} SELECT * FROM policy
), bad_fx_pages AS ({fx_page_failures}
), policy_rows AS ({policy_rate_extract}
), records AS (
  SELECT 'volume' AS feed, file_time AS t, (file_name, line_no) IN (SELECT (file_name, line_no) FROM bad_volume) AS bad FROM volume_rows
  UNION ALL SELECT 'ticks', "timestamp", ("partition", "offset") IN (SELECT ("partition", "offset") FROM bad_ticks)
    FROM broker_messages WHERE topic = 'feed.crude.ticks'
  UNION ALL SELECT 'fx_quotes', "timestamp", ("partition", "offset") NOT IN (SELECT ("partition", "offset") FROM good_quotes WHERE complete)
    FROM broker_messages WHERE topic = 'feed.fx.quotes'
  UNION ALL SELECT 'policy_rates', bt, decision_date IS NULL OR rate IS NULL FROM good_policy
  UNION ALL SELECT 'fx_pages', fetched_at, page_id IN (SELECT page_id FROM bad_fx_pages) FROM fx_pages
  UNION ALL SELECT 'policy_pages', fetched_at, page_id NOT IN (SELECT page_id FROM policy_rows) FROM policy_pages
  UNION ALL SELECT 'readings', loaded_at, "timestamp" IS NULL OR volume IS NULL OR isnan(volume) FROM kri_readings
), arrivals AS (
  SELECT feed, timezone('UTC', t) AS t, timezone('UTC', t)::DATE AS day, bad FROM records
), feeds AS (
  SELECT feed, unnest(generate_series(MIN(t)::DATE, (SELECT MAX(t)::DATE FROM arrivals), INTERVAL 1 DAY))::DATE AS day
  FROM arrivals GROUP BY feed
)
SELECT feed, day, COUNT(t) AS n_received, COUNT(t) FILTER (bad) AS n_unusable, MAX(t) AS last_arrival
FROM feeds f LEFT JOIN arrivals a USING (feed, day) GROUP BY feed, day
