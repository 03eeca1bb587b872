"""End-to-end jobs. Each public ``run_*`` function takes ``(spark, tables_dir)``, reads
the Parquet tables it needs from that folder and returns the job's result DataFrame."""
