"""barrelcast: Spark jobs for crude-oil volume, price-tick, FX-rate and risk-indicator data.

The package is organised the way a Spark job is written:

* ``functions``  Column -> Column expressions (parsing, casting, rendering).
* ``operators``  DataFrame -> DataFrame transformations (reports, dedup, ranking, alerts).
* ``sources``    readers for Parquet tables, CSV folders, message-broker feeds and JDBC tables.
* ``sinks``      writers: single-file CSV, day-partitioned JSON, message topics, JDBC, upsert logs.
* ``streaming``  Structured Streaming jobs with checkpointed state.
* ``plans``      end-to-end jobs taking ``(spark, tables_dir)`` that read tables and run operators.
"""

__version__ = "0.1.0"
