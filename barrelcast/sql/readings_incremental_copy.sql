WITH firsts AS (SELECT reading_id, MIN(loaded_at) AS loaded_at FROM kri_readings GROUP BY reading_id),
added AS (SELECT date_trunc('month', timezone('UTC', loaded_at)) AS m, COUNT(*) AS n_added, MAX(loaded_at) AS newest FROM firsts GROUP BY m),
fetched AS (SELECT date_trunc('month', timezone('UTC', loaded_at)) AS m, COUNT(*) AS n_read FROM kri_readings GROUP BY m)
SELECT CAST(m AS DATE) AS run_month, n_read, COALESCE(n_added, 0) AS n_added,
  SUM(COALESCE(n_added, 0)) OVER (ORDER BY m) AS n_total, timezone('UTC', MAX(newest) OVER (ORDER BY m)) AS newest_load
FROM fetched LEFT JOIN added USING (m)
