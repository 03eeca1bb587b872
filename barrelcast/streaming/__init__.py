"""Structured Streaming jobs: stateless ingest into day-partitioned stores, and running
aggregates whose state lives in the query checkpoint."""
