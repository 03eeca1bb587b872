"""Readers: Parquet tables, CSV folders, broker feeds and relational tables."""
