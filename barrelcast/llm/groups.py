"""Grouping of rows into tiles of bounded size, and reading them back tile by tile."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tiles(df: DataFrame, count: str, item: str, block: int) -> DataFrame:
    """Place each row in the tiles where it meets every other row of its key.

    A key whose rows say they are ``count`` is dealt into ``ceil(count / block)`` blocks by a hash of
    ``item``. Tile (i, j) holds blocks i and j, so any two rows of a key share exactly one
    tile if their blocks differ, and tile (i, i) if not. Adds ``part`` (the row's block),
    ``low`` and ``high`` (the tile). No tile holds more than about two blocks.
    """
    blocks: Column = F.ceil(F.col(count) / F.lit(block)).cast("int")
    dealt = df.withColumn("__blocks", blocks).withColumn("part", F.pmod(F.xxhash64(item), F.col("__blocks")).cast("int"))
    placed = dealt.withColumn("__other", F.explode(F.sequence(F.lit(0), F.col("__blocks") - 1)))
    return placed.withColumns(
        {"low": F.least("part", "__other"), "high": F.greatest("part", "__other")}
    ).drop("__blocks", "__other", count)


def runs(batches: Iterable[pd.DataFrame], key: list[str]) -> Iterator[pd.DataFrame]:
    """Cut a stream of batches sorted by ``key`` into one frame per key value, holding one at a time."""
    held: list[pd.DataFrame] = []
    last = None
    for batch in batches:
        if batch.empty:
            continue
        changed = (batch[key] != batch[key].shift()).any(axis=1).to_numpy()
        changed[0] = last is None or tuple(batch[key].iloc[0]) != last
        starts = changed.nonzero()[0].tolist()
        if not starts:
            held.append(batch)
            continue
        if starts[0] > 0:
            held.append(batch.iloc[: starts[0]])
        if held:
            yield pd.concat(held, ignore_index=True)
        for start, end in zip(starts, starts[1:], strict=False):
            yield batch.iloc[start:end]
        held = [batch.iloc[starts[-1] :]]
        last = tuple(batch[key].iloc[-1])
    if held:
        yield pd.concat(held, ignore_index=True)


def by_tile(df: DataFrame, key: list[str]) -> DataFrame:
    """Rows of a tile side by side in one partition, for ``runs``."""
    return df.repartition(*key).sortWithinPartitions(*key)
