"""Regular time grids over per-key ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def time_spine(ranges: DataFrame, keys: list[str], start: str, end: str, step: str = "1 HOUR",
               out: str = "hour") -> DataFrame:
    """One row per key and grid point in the half-open range ``[start, end)``.

    ``sequence`` includes its end, so the grid stops one step before it; an empty or
    inverted range gives no rows. The grid is sized by each key's time span.
    """
    interval = F.expr(f"INTERVAL {step}")
    points = F.when(
        F.col(end) > F.col(start), F.sequence(F.col(start), F.col(end) - interval, interval)
    ).otherwise(F.array().cast("array<timestamp>"))
    return ranges.select(*keys, F.explode(points).alias(out))
