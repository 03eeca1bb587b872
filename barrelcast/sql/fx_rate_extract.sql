{fx_page_quotes}
, q AS (SELECT page_id, fetched_at, unnest(quotes) AS cells, unnest(generate_series(1, len(quotes))) AS row_no
        FROM r WHERE has_block AND len(tables) > 0),
n AS (
  SELECT page_id, fetched_at, row_no, cells[1] AS currency,
    list_transform(cells[2:4], lambda x: CASE WHEN regexp_full_match(x, '[+-]?[0-9]{1,3}(\.[0-9]{3})*(,[0-9]+)?|[+-]?[0-9]+(,[0-9]+)?')
                                         THEN TRY_CAST(replace(replace(x, '.', ''), ',', '.') AS DECIMAL(18,4)) END) AS nums
  FROM q
)
SELECT page_id, CAST(row_no AS INTEGER) AS row_no, currency, nums[1] AS units, nums[2] AS sell, nums[3] AS buy,
  CAST((nums[2] + nums[3]) / 2 AS DECIMAL(19,5)) AS mid, timezone('UTC', fetched_at) AS observed_at
FROM n
