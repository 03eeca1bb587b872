{policy_records}
{policy_series}
, l AS (SELECT decision_date, rate, LAG(rate) OVER (ORDER BY decision_date) AS previous_rate FROM series)
SELECT decision_date, rate, previous_rate, CAST((rate - previous_rate) * 100 AS INTEGER) AS change_bp
FROM l WHERE previous_rate IS NOT NULL AND rate <> previous_rate
