{policy_records}
{policy_series}
SELECT decision_date, rate, n_sightings, first_seen, last_seen FROM series
