"""Exact top-k inner products by a vector-approximation file."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barrelcast.llm.staging import staged

#: Bits of a quantised component.
CELL_BITS = 6
#: Queries and candidates that one task compares at a time.
QUERIES, CANDIDATES = 2048, 4096


def is_finite(vector: str) -> Column:
    """Whether an array column holds at least one component and only finite ones."""
    return F.expr(f"size({vector}) > 0 and forall({vector}, x -> x is not null and abs(x) < double('infinity'))")


def _approximate(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cells of 2 ** shift values a component, the shift as small as ``CELL_BITS`` allow."""
    for batch in batches:
        vectors = [np.asarray(v, np.int64) for v in batch["vector"]]
        shifts = [max(0, int(max(v.max(), ~v.min())).bit_length() - CELL_BITS + 1) for v in vectors]
        yield pd.DataFrame({
            "vec_id": batch["vec_id"],
            "size": [len(v) for v in vectors],
            "shift": shifts,
            "cells": [(v >> s).astype(np.int8).tobytes() for v, s in zip(vectors, shifts, strict=True)],
        })


def _bounded(k: int):
    def run(key: tuple, queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        """Candidates whose upper bound reaches the k-th lower bound of their query."""
        if queries.empty or candidates.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "lower": [], "upper": []})
        exact = np.stack(queries["vector"].to_numpy()).astype(float)
        cells = np.frombuffer(b"".join(candidates["cells"]), np.int8).reshape(len(candidates), -1)
        width = 2.0 ** candidates["shift"].to_numpy()
        middle = exact @ ((cells + 0.5) * width[:, None] - 0.5).T
        slack = np.abs(exact).sum(axis=1)[:, None] * ((width - 1) / 2)[None, :] + 1e-9 * np.abs(middle)
        own = queries["vec_id"].to_numpy()[:, None] == candidates["vec_id"].to_numpy()[None, :]
        lower, upper = np.where(own, -np.inf, middle - slack), middle + slack
        least = np.partition(lower, -k, axis=1)[:, -k] if len(candidates) > k else np.full(len(queries), -np.inf)
        query, candidate = np.nonzero((upper >= least[:, None]) & ~own)
        return pd.DataFrame({
            "query_id": queries["vec_id"].to_numpy()[query],
            "vec_id": candidates["vec_id"].to_numpy()[candidate],
            "lower": lower[query, candidate],
            "upper": upper[query, candidate],
        })

    return run


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` largest inner products of each query with the other rows, exactly.

    Takes ``vec_id`` (bigint) and ``vector`` (array of bigint). Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score`` (bigint), ties to the smaller vec_id; fewer rows if there
    are fewer candidates. Rows with a null id, a null or empty vector or a null component take no
    part; vectors of different lengths aren't compared; an empty table gives no rows.

    The quantised cells bound every product from both sides. Only candidates whose upper bound
    reaches the k-th best lower bound can be in the result, and only those are read in full. Of
    equal vectors, the k + 1 with the smallest ids stand for all. Queries and cells meet in blocks
    of bounded size.
    """
    whole = vectors.select("vec_id", "vector").where("vec_id is not null and size(vector) > 0 and forall(vector, x -> x is not null)")
    equal = Window.partitionBy("vector").orderBy("vec_id")
    few = staged(whole.withColumn("copy", F.row_number().over(equal)).where(F.col("copy") <= k + 1).drop("copy"), "vectors")
    queries = whole.where(is_query).withColumn("size", F.size("vector"))
    cells = few.mapInPandas(_approximate, "vec_id bigint, size int, shift int, cells binary")

    n_queries = max(1, -(-queries.count() // QUERIES))
    n_candidates = max(1, -(-few.count() // CANDIDATES))
    asked = queries.withColumn("q", F.pmod(F.xxhash64("vec_id"), F.lit(n_queries))).withColumn(
        "c", F.explode(F.sequence(F.lit(0), F.lit(n_candidates - 1)))
    )
    offered = cells.withColumn("c", F.pmod(F.xxhash64("vec_id"), F.lit(n_candidates)).cast("int")).withColumn(
        "q", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n_queries - 1).cast("bigint")))
    )
    block = ["size", "q", "c"]
    possible = staged(
        asked.groupBy(*block).cogroup(offered.groupBy(*block)).applyInPandas(
            _bounded(k), "query_id bigint, vec_id bigint, lower double, upper double"
        ),
        "bounds",
    )

    best = Window.partitionBy("query_id").orderBy(F.desc("lower"))
    reached = possible.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k)
    certain = reached.where(F.col("place") == k).select("query_id", F.col("lower").alias("certain"))
    read = possible.join(certain, "query_id", "left").where("certain is null or upper >= certain").select("query_id", "vec_id")
    product = F.expr("aggregate(zip_with(vector, asked, (x, y) -> x * y), 0L, (sum, x) -> sum + x)")
    scored = (
        read.join(few, "vec_id")
        .join(queries.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("asked")), "query_id")
        .select("query_id", "vec_id", product.alias("score"))
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
