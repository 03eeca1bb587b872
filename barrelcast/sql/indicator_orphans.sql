WITH r AS (SELECT kri_id, COUNT(DISTINCT reading_id) AS n FROM kri_readings GROUP BY kri_id)
SELECT r.kri_id, 'no_rule' AS side, r.n AS n_readings FROM r WHERE r.kri_id NOT IN (SELECT kri_id FROM kri_rules)
UNION ALL
SELECT kri_id, 'no_readings' AS side, CAST(0 AS BIGINT) FROM kri_rules WHERE kri_id NOT IN (SELECT kri_id FROM r)
