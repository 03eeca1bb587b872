"""Writers for reports, day-partitioned stores, message topics, relational tables and upsert logs."""
