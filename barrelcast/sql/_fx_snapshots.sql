, snap AS (
  SELECT currency, observed_at,
    arg_min_null(units, (bt, "partition", "offset")) AS units, arg_min_null(sell, (bt, "partition", "offset")) AS sell,
    arg_min_null(buy, (bt, "partition", "offset")) AS buy, arg_min_null(mid, (bt, "partition", "offset")) AS mid
  FROM c WHERE complete GROUP BY currency, observed_at
)
