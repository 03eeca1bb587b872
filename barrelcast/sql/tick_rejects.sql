{valid_ticks}
SELECT "partition", "offset",
  CASE WHEN NOT COALESCE(is_object, FALSE) THEN 'not_json'
       WHEN ts_text IS NULL OR price_text IS NULL THEN 'missing_field'
       ELSE 'bad_value' END AS reason,
  txt AS raw_text
FROM v WHERE event_time IS NULL OR price IS NULL
