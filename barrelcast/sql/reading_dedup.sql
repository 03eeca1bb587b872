SELECT reading_id, ANY_VALUE(kri_id) AS kri_id, timezone('UTC', ANY_VALUE("timestamp")) AS "timestamp", ANY_VALUE(volume) AS volume,
  ANY_VALUE(city) AS city, timezone('UTC', ANY_VALUE(loaded_at)) AS loaded_at, COUNT(*) AS n_copies
FROM kri_readings GROUP BY reading_id
