{recent_digests}
SELECT kri_id, kri_type, "trigger", latest_reading_id, latest_timestamp, latest_volume, n_rows FROM j WHERE breach
