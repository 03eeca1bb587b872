"""Merkle manifests against trees built level by level."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from barrelcast.llm import manifest as M


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def levels(nodes):
    """All levels of a tree, leaves first."""
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest(*found[-1][k : k + 2]) for k in range(0, len(found[-1]), 2)])
    return found


@pytest.mark.parametrize("leaves", [*range(1, 20), 31, 32, 33])
def test_positions_address_every_node_of_the_log(leaves):
    nodes = levels([digest(str(k)) for k in range(leaves)])
    log = M.append_nodes(nodes[0], len(nodes) - 1)
    assert len(log) == sum(map(len, nodes))
    assert all(log[M.position(level, at, leaves)] == node for level, row in enumerate(nodes) for at, node in enumerate(row))


@pytest.mark.parametrize("builder_levels", [2, 12])
def test_manifest_matches_plain_trees(spark, builder_levels):
    """Parts of one to many rows, a null and an empty part name, repeated rows, null keys and a clashing column."""
    rows = [(k, "big", None) for k in range(41)] + [(k, "é", "t") for k in range(4)] + [(7, None, "x"), (8, "", ""), (8, "", "")]
    rows += [(None, "odd", "y"), (3, "odd", "z"), (3, "odd", "z")]
    frame = spark.createDataFrame(rows, "id bigint, part string, size string").withColumn("leaf", M.row_digest("id", "part", "size"))
    found = M.dataset_manifest(frame.drop("size"), "part", "id", builder_levels).withColumn(
        "folded", M.fold(M.fold(F.col("leaf"), F.col("at"), F.col("siblings")), F.col("part_at"), F.col("part_siblings"))
    ).collect()
    assert len(found) == len(rows)
    plain = {}
    for key, part, size in rows:
        text = "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (key, part, size))
        plain.setdefault(part, []).append((key is not None, key, digest(text)))
    order = sorted(plain, key=lambda part: (part is not None, (part or "").encode()))
    roots = {part: levels([leaf for *_, leaf in sorted(plain[part])])[-1][0] for part in order}
    root = levels([roots[part] for part in order])[-1][0]
    for row in found:
        assert (row.subroot, row.root, row.folded) == (roots[row.part], root, root)
        assert sorted(plain[row.part])[row.at][1:] == (row.id, row.leaf)


def test_manifest_of_no_rows(spark):
    frame = spark.createDataFrame([], "id bigint, part string, leaf string")
    assert M.dataset_manifest(frame, "part", "id").count() == 0
