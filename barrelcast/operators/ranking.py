"""Ordering operators that stay distributed: per-key top-n and a global row rank."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barrelcast.session import checkpoint_root


def latest_n_per_key(df: DataFrame, key: str | list[str], order: list[Column], n: int, id_col: str) -> DataFrame:
    """The first ``n`` distinct rows (by ``id_col``) of each key in ``order``, with ``rank`` 1..n.

    Rows repeating an id are exact copies, so they tie under ``dense_rank``; Spark
    plans a partial ``WindowGroupLimit`` before the shuffle, so each task forwards at
    most ``n`` rank values per key and a hot key never lands whole in one task.
    Copies are then dropped from the small survivor set.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    top = df.withColumn("__dr", F.dense_rank().over(w)).where(F.col("__dr") <= n)
    top = top.dropDuplicates(keys + [id_col])
    w2 = Window.partitionBy(*keys).orderBy(*order)
    return top.drop("__dr").withColumn("rank", F.row_number().over(w2))


def global_rank(df: DataFrame, order: list[Column], num_partitions: int, rank_col: str = "sort_rank") -> DataFrame:
    """Attach 1-based positions in a total ``order`` without a single-partition window.

    Rows are range-partitioned and sorted; each row's rank is the number of rows in
    earlier partitions plus its position in its own. The per-partition counts table
    has one row per partition, so broadcasting it is bounded by ``num_partitions``.
    The output keeps the sorted order partition by partition.
    """
    checkpoint_root(df.sparkSession)
    sorted_df = df.repartitionByRange(num_partitions, *order).sortWithinPartitions(*order)
    # Materialised once (a reliable checkpoint in the shared checkpoint folder), so the
    # counts and the positions below see the same partitions: a range exchange that
    # ran twice could sample different bounds.
    tagged = (
        sorted_df.withColumn("__pid", F.spark_partition_id())
        .withColumn("__pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.withColumn(
        "__offset",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).select("__pid", "__offset")
    base = F.shiftleft(F.col("__pid").cast("bigint"), 33)
    ranked = tagged.join(F.broadcast(offsets), "__pid").withColumn(
        rank_col, (F.col("__offset") + (F.col("__pos") - base) + 1).cast("bigint")
    )
    return ranked.drop("__pid", "__pos", "__offset")
