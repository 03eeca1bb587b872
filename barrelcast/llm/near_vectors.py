"""Near-duplicate embeddings by int8 tile products with error bounds."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelcast.llm.components import components
from barrelcast.llm.groups import tiles
from barrelcast.llm.nearest import is_finite
from barrelcast.llm.staging import staged

#: Vectors of a block; a tile compares two blocks.
BLOCK = 1024


def linked(vectors: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs of rows have a cosine of at least ``threshold``, in double precision.

    With x = x' + e, x' the int8 version of the unit vector x, the cosine of x and y differs from
    x' y' by at most |e_x| |y'| + |e_y|. Pairs that this leaves open are computed in full.
    """
    unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    scale = np.abs(unit).max(axis=1) / 127
    cells = np.rint(unit / scale[:, None])
    rounded = cells * scale[:, None]
    error, length = np.linalg.norm(unit - rounded, axis=1), np.linalg.norm(rounded, axis=1)
    exact_in_single = 127 * 127 * vectors.shape[1] < 2**24
    cells = cells.astype(np.float32 if exact_in_single else np.float64)
    product = (cells @ cells.T).astype(float) * scale[:, None] * scale[None, :]
    slack = np.minimum(np.outer(error, length) + error[None, :], np.outer(length, error) + error[:, None]) + 1e-12
    result = product - slack >= threshold
    open_a, open_b = np.nonzero(np.triu(~result & (product + slack >= threshold), 1))
    for start in range(0, len(open_a), 100_000):
        a, b = open_a[start : start + 100_000], open_b[start : start + 100_000]
        close = np.einsum("ij,ij->i", unit[a], unit[b]) >= threshold
        result[a, b] = result[b, a] = close
    np.fill_diagonal(result, False)
    return result


def _smallest_reachable(links: np.ndarray) -> np.ndarray:
    """For each row, the smallest row index that links lead to."""
    root = np.arange(len(links))
    while True:
        lower = np.minimum(root, np.where(links, root[None, :], len(links)).min(axis=1))
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower


def _compare(threshold: float):
    def run(tile: pd.DataFrame) -> pd.DataFrame:
        """Per vector with links in the tile: the rows it links to, copies included, and a smaller member."""
        tile = tile.sort_values("first", ignore_index=True)
        links = linked(np.stack(tile["embedding"].to_numpy()).astype(float), threshold)
        if tile["low"].iloc[0] != tile["high"].iloc[0]:
            part = tile["part"].to_numpy()
            links &= part[:, None] != part[None, :]
        some = np.flatnonzero(links.any(axis=1))
        links, first = links[np.ix_(some, some)], tile["first"].to_numpy()[some]
        return pd.DataFrame({
            "first": first,
            "links": links @ tile["copies"].to_numpy()[some],
            "root": first[_smallest_reachable(links)] if len(some) else first,
        })

    return run


def near_vector_groups(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Group vectors of the same ``label`` linked by a cosine of at least ``threshold``.

    Takes ``vec_id`` (bigint), ``embedding`` and ``label``; other columns are ignored. Returns
    ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (smallest vec_id reachable,
    itself included) and ``kept`` (it is its own component_id). Rows without a label, and vectors
    that are null, empty, zero or not finite throughout, link with nothing; vectors of different
    lengths don't link. Rows with a null vec_id are left out. An empty table gives no rows.

    Equal vectors become one class first. The classes of a label are compared in tiles of bounded size.
    A tile returns a row per vector, never a pair, so groups of any size stay cheap to pass on.
    """
    rows = vectors.select("vec_id", "label", "embedding").where("vec_id is not null")
    usable = F.col("label").isNotNull() & is_finite("embedding") & F.expr("exists(embedding, x -> x != 0)")
    valid = rows.where(usable)
    classes = staged(
        valid.groupBy("label", "embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")), "classes"
    ).withColumn("size", F.size("embedding"))
    sizes = classes.groupBy("label", "size").agg(F.count("*").alias("members"))
    tiled = tiles(classes.join(sizes, ["label", "size"]), "members", "first", BLOCK)
    found = staged(
        tiled.groupBy("label", "size", "low", "high").applyInPandas(
            _compare(threshold), "first bigint, links bigint, root bigint"
        ),
        "links",
    )
    total = found.groupBy("first").agg(F.sum("links").alias("links"))
    groups = (
        classes.join(total, "first", "left")
        .join(components(found, "first", "root").withColumnRenamed("node", "first"), "first", "left")
        .selectExpr("label", "embedding", "coalesce(links, 0) + copies - 1 n_links", "coalesce(component, first) component_id")
    )
    linked_rows = valid.join(groups, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(usable, F.lit(False))).selectExpr("vec_id", "0L n_links", "vec_id component_id")
    return linked_rows.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
