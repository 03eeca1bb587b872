{recent_digests}
SELECT kri_id, latest_reading_id, latest_timestamp, latest_volume, breach, n_rows FROM j
