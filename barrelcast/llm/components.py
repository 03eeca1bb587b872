"""Connected components of a table of links, by repeated joins."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelcast.llm.staging import staged


class Forest:
    """Union-find whose roots are the smallest member of each set."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}

    def root(self, x: int) -> int:
        parent = self.parent
        top = x
        while (up := parent.get(top, top)) != top:
            top = up
        while x != top:
            parent[x], x = top, parent.get(x, x)
        return top

    def join(self, a: int, b: int) -> bool:
        """Unite two sets; False if they were one already."""
        a, b = self.root(a), self.root(b)
        if a == b:
            return False
        self.parent[max(a, b)] = min(a, b)
        self.parent.setdefault(min(a, b), min(a, b))
        return True


def _shorten(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace each batch of links by one link per node, to the smallest node it reaches there."""
    for links in batches:
        forest = Forest()
        for a, b in zip(links["node"].tolist(), links["parent"].tolist(), strict=True):
            forest.join(a, b)
        nodes = np.fromiter(forest.parent, np.int64, len(forest.parent))
        roots = np.fromiter(map(forest.root, nodes.tolist()), np.int64, len(nodes))
        yield pd.DataFrame({"node": nodes, "parent": roots})[nodes != roots]


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component): the smallest node reachable, for each node that isn't itself the smallest.

    ``links`` has two bigint columns; order, repeats and self-links don't matter, rows with
    a null are ignored, and no links give no rows. Each pass keeps one parent per node,
    links the parents of a node with each other, and lets every node skip to its parent's
    parent; the passes needed grow with the logarithm of the longest chain. Nodes are
    grouped only through minimums, which combine before the shuffle, so a node with very
    many links stays cheap.
    """
    edges = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent"))
    while True:
        edges = staged(edges.mapInPandas(_shorten, "node bigint, parent bigint").distinct(), "links")
        smallest = edges.groupBy("node").agg(F.min("parent").alias("parent"))
        above = smallest.select(F.col("node").alias("parent"), F.col("parent").alias("top"))
        others = (
            edges.join(smallest.withColumnRenamed("parent", "least"), "node")
            .where(F.col("parent") != F.col("least"))
            .select(F.col("parent").alias("node"), F.col("least").alias("parent"))
        )
        jumps = smallest.join(above, "parent")
        if others.isEmpty() and jumps.isEmpty():
            return edges.select("node", F.col("parent").alias("component"))
        skipped = smallest.join(above, "parent", "left").select("node", F.coalesce("top", "parent").alias("parent"))
        edges = skipped.unionByName(others)
