{fx_page_quotes}
, f AS (
  SELECT page_id, has_block, len(tables) AS n_tables, COALESCE(len(quotes), 0) AS n_quotes,
    COALESCE(list_bool_or(list_transform(quotes, lambda cells:
      NOT COALESCE(regexp_full_match(cells[3], '[+-]?[0-9]{1,3}(\.[0-9]{3})*(,[0-9]+)?|[+-]?[0-9]+(,[0-9]+)?'), FALSE)
      OR NOT COALESCE(regexp_full_match(cells[4], '[+-]?[0-9]{1,3}(\.[0-9]{3})*(,[0-9]+)?|[+-]?[0-9]+(,[0-9]+)?'), FALSE))), FALSE) AS bad
  FROM r
)
SELECT page_id,
  CASE WHEN NOT has_block OR COALESCE(n_tables, 0) = 0 THEN 'no_rate_block' WHEN n_quotes = 0 THEN 'no_quotes'
       WHEN bad THEN 'bad_number' WHEN n_tables > 1 THEN 'extra_table' END AS reason,
  CAST(n_quotes AS INTEGER) AS n_quotes
FROM f
WHERE NOT has_block OR COALESCE(n_tables, 0) = 0 OR n_quotes = 0 OR bad OR n_tables > 1
