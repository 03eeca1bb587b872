{policy_messages}
SELECT decision_date, arg_max(rate, (bt, "partition", "offset")) AS rate, COUNT(*) AS n_messages
FROM policy WHERE decision_date IS NOT NULL AND rate IS NOT NULL GROUP BY decision_date
