{recent_digests}
SELECT kri_id, '31 December, 2025' AS report_date, n_rows FROM j WHERE breach
