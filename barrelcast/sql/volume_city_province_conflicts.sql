SELECT city, COUNT(DISTINCT province) AS n_provinces, array_to_string(list_sort(list_distinct(list(province))), ' | ') AS provinces,
  COUNT(*) AS n_rows
FROM volume_rows WHERE city IS NOT NULL AND province IS NOT NULL
GROUP BY city HAVING COUNT(DISTINCT province) > 1
