"""Merkle manifest of a dataset: hash nodes in append-only logs, and proofs read from them by position."""

from __future__ import annotations

from hashlib import sha256
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelcast.llm.staging import staged
from barrelcast.operators.ranking import global_rank

#: Levels that one builder completes: it takes 2 ** LEVELS consecutive nodes.
LEVELS = 12


def _digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _zeros(n: int) -> int:
    """How many zero bits end a positive number: the merges that its last leaf completes."""
    return (n & -n).bit_length() - 1


def position(level: int, at: int, leaves: int) -> int:
    """Where the ``at``-th node of a ``level`` stands in the log of a tree with so many leaves.

    ``m`` leaves and all pairs complete by then fill ``2 * m`` less one place for each one bit of
    ``m``. A node that covers fewer leaves than its level has room for follows after all full ones.
    """
    end = (at + 1) << level
    if end <= leaves:
        return 2 * end - end.bit_count() - 1 - (_zeros(end) - level)
    return 2 * leaves - leaves.bit_count() + level - _zeros(leaves) - 1


def append_nodes(digests: list[str], levels: int) -> list[str]:
    """The log of a tree: each leaf, followed by the nodes that it completes, and the unfull ones last."""
    log: list[str] = []
    waiting: dict[int, str] = {}
    for count, node in enumerate(digests, 1):
        log.append(node)
        for level in range(_zeros(count)):
            node = _digest(waiting[level], node)
            log.append(node)
        waiting[_zeros(count)] = node
    last = len(digests) - 1
    for level in range(_zeros(len(digests)), levels):
        node = _digest(waiting[level], node) if last >> level & 1 else _digest(node)
        log.append(node)
    return log


def _build(levels: int):
    def run(_key: tuple, nodes: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("at")
        tree, block, size = nodes[["tree", "block", "size"]].iloc[0]
        log = append_nodes(nodes["digest"].tolist(), min(levels, (int(size) - 1).bit_length()))
        return pd.DataFrame({"tree": [tree], "block": [block], "size": [size], "log": [log], "top": [log[-1]]})

    return run


def _extract(levels: int):
    def run(_key: tuple, nodes: pd.DataFrame, built: pd.DataFrame) -> pd.DataFrame:
        log, above, size = built["log"].iloc[0], list(built["above"].iloc[0]), int(built["size"].iloc[0])
        count, found = len(nodes), []
        for at in nodes["at"].tolist():
            at %= 1 << levels
            beside = [(level, at >> level ^ 1) for level in range(min(levels, (size - 1).bit_length()))]
            found.append([log[position(level, k, count)] if k << level < count else None for level, k in beside] + above)
        return nodes.drop(columns=["block"]).assign(siblings=found, root=built["root"].iloc[0])

    return run


class Forest(NamedTuple):
    """Trees over numbered leaves, and the logs of their nodes, lowest first, each of so many ``levels``."""

    leaves: DataFrame
    logs: list[DataFrame]
    levels: int


def grow(leaves: DataFrame, order: list[Column], levels: int = LEVELS) -> Forest:
    """Build the hash trees of ``leaves``, which have a non-null ``tree`` (string) and a ``digest`` (hex text).

    The leaves of a tree stand in the given order. Two neighbours at a time become the SHA-256 of
    their digests' text, a last single one that of its own, until one is left. A lone leaf is its own root.
    Repeated rows are leaves of their own; no leaves give no trees. Other columns stay with the
    leaves, but ``at``, ``size``, ``siblings`` and ``root`` are names of the result.

    Each builder takes an aligned run of 2 ** ``levels`` nodes, so a tree with most of all leaves
    is spread over many tasks. Its log is stored; what it ends in is a node for the next builders.
    """
    spark = leaves.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranked = global_rank(leaves, [F.col("tree"), *order], partitions, "at")
    trees = staged(ranked.groupBy("tree").agg(F.min("at").alias("first"), F.count("*").alias("size")), "trees")
    numbered = ranked.join(trees, "tree").withColumn("at", F.col("at") - F.col("first")).drop("first")
    nodes, logs = numbered.select("tree", "at", "size", "digest"), []
    while True:
        runs = nodes.withColumn("block", F.shiftright("at", levels)).groupBy("tree", "block")
        built = staged(runs.applyInPandas(_build(levels), "tree string, block bigint, size bigint, log array<string>, top string"), "nodes")
        logs.append(built)
        width = 1 << levels
        nodes = built.where(F.col("size") > width).select(
            "tree", F.col("block").alias("at"), F.ceil(F.col("size") / width).alias("size"), F.col("top").alias("digest")
        )
        if nodes.isEmpty():
            return Forest(numbered, logs, levels)


def prove(forest: Forest) -> DataFrame:
    """The leaves with their tree's ``root`` and the ``siblings`` that lead to it.

    ``siblings`` has an element per level, from the leaf up, null where a node has no neighbour.
    Each is read from the logs at its computed position. ``fold`` leads from a leaf to the root.
    """
    above: DataFrame | None = None
    for tier in reversed(range(len(forest.logs))):
        built = forest.logs[tier]
        if above is None:
            known = built.withColumns({"above": F.expr("cast(array() as array<string>)"), "root": F.col("top")})
        else:
            known = built.join(above, ["tree", "block"], "left").withColumns({
                "above": F.coalesce("siblings", F.expr("cast(array() as array<string>)")), "root": F.coalesce("root", "top"),
            }).drop("siblings")
        nodes = forest.leaves if tier == 0 else forest.logs[tier - 1].where(F.col("size") > 1 << forest.levels).select(
            "tree", F.col("block").alias("at")
        )
        kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
        cut = nodes.withColumn("block", F.shiftright("at", forest.levels)).groupBy("tree", "block")
        above = cut.cogroup(known.groupBy("tree", "block")).applyInPandas(
            _extract(forest.levels), f"{kept}, siblings array<string>, root string"
        )
        if tier:
            above = above.withColumnRenamed("at", "block")
    return above


def fold(leaf: Column, at: Column, siblings: Column) -> Column:
    """The root that a leaf's digest, its place in the tree and its siblings lead to."""
    steps = F.transform(siblings, lambda digest, level: F.struct(
        digest.alias("digest"), (F.call_function("shiftright", at, level) % 2 == 1).alias("after")
    ))
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(
        F.when(step["digest"].isNull(), node)
        .when(step["after"], F.concat(step["digest"], node))
        .otherwise(F.concat(node, step["digest"])), 256,
    ))


def row_digest(*values: Column | str) -> Column:
    """SHA-256 of a row's values, each as its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [(F.col(value) if isinstance(value, str) else value).cast("string") for value in values]
    return F.sha2(F.concat(*(
        F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts
    )), 256)


def dataset_manifest(rows: DataFrame, part: str, key: str, levels: int = LEVELS) -> DataFrame:
    """Proofs that rows belong to a dataset, which one digest stands for.

    Takes ``leaf`` (a row's digest), the column ``part`` that divides the dataset (string, null is a part of
    its own) and the column ``key`` that orders each part's rows, ties by digest. Every part has a tree,
    and the roots of the parts, in the bytewise order of their names with null first, have one above them. Adds ``at`` and
    ``siblings`` within the part, ``subroot``, ``part_at`` and ``part_siblings`` above it, and ``root``.
    """
    named = rows.withColumns({"tree": F.coalesce(F.concat(F.lit("="), F.col(part)), F.lit("")), "digest": F.col("leaf")})
    inner = prove(grow(named, [F.col(key).asc_nulls_first(), F.col("digest")], levels)).withColumnRenamed("root", "subroot")
    inner = staged(inner.drop("size", "digest"), "proofs")
    parts = inner.groupBy("tree").agg(F.first("subroot").alias("digest")).withColumnRenamed("tree", "name")
    outer = prove(grow(parts.withColumn("tree", F.lit("parts")), [F.col("name")], levels)).select(
        F.col("name").alias("tree"), F.col("at").alias("part_at"), F.col("siblings").alias("part_siblings"), "root"
    )
    return inner.join(staged(outer, "parts"), "tree").drop("tree")
