import numpy as np
import pytest
from pyspark.sql import functions as F

from barrelcast.llm import near_vectors, nearest

RNG = np.random.default_rng(8)


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int, score string")


@pytest.fixture(scope="module")
def vectors():
    """Made-up clusters with copies, scaled copies, and rows that take no part."""
    centres = RNG.normal(size=(12, 16))
    rows = [(k, (centres[k % 12] + RNG.normal(size=16) * 0.08 * (k % 5)).tolist(), k % 3, "x") for k in range(240)]
    rows += [(1000 + k, rows[0][1], 0, "x") for k in range(15)] + [(1100, [3 * x for x in rows[0][1]], 0, "x")]
    nothing = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] * 16, [None] * 16]
    return rows + [(2000 + k, v, 0, "x") for k, v in enumerate(nothing)] + [(3000, rows[0][1], None, "x"), (3001, [1.0, 2.0], 0, "x")]


@pytest.mark.parametrize("block", [1024, 7])
def test_groups_match_all_pairs(spark, vectors, monkeypatch, block):
    monkeypatch.setattr(near_vectors, "BLOCK", block)
    valid = [(i, np.float32(v).astype(float), label) for i, v, label, _ in vectors if i < 2000]
    links = {i: [] for i, *_ in vectors}
    for i, v, label in valid:
        for j, w, other in valid:
            if i != j and label == other and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.93:
                links[i].append(j)
    component = {i: i for i in links}
    for _ in links:
        component = {i: min([component[i], *(component[j] for j in links[i])]) for i in links}
    found = near_vectors.near_vector_groups(table(spark, vectors)).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {i: (len(links[i]), component[i]) for i in links}
    assert near_vectors.near_vector_groups(table(spark, [])).count() == 0


@pytest.mark.parametrize("scale", [256, 3, 100_000])
def test_nearest_match_all_products(spark, vectors, monkeypatch, scale):
    monkeypatch.setattr(nearest, "QUERIES", 9)
    monkeypatch.setattr(nearest, "CANDIDATES", 50)
    whole = {i: np.floor(scale * np.float32(v).astype(float)).astype(int) for i, v, *_ in vectors if i < 2000 or i == 3000}
    expected = {}
    for i in (i for i in whole if i % 10 == 0):
        scores = sorted((-int(whole[i] @ v), j) for j, v in whole.items() if j != i)
        expected[i] = [(rank, j, -score) for rank, (score, j) in enumerate(scores[:5], 1)]
    usable = table(spark, vectors).where(nearest.is_finite("embedding") & F.exists("embedding", lambda x: x != 0))
    ints = usable.selectExpr("vec_id", f"transform(embedding, x -> floor({scale} * double(x))) vector").where("size(vector) = 16")
    found = {}
    for r in nearest.nearest(ints, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert found == expected


def test_nearest_of_few_or_no_rows(spark):
    few = spark.createDataFrame([(0, [1, 2]), (1, [3, 4]), (2, None), (None, [1, 1])], "vec_id bigint, vector array<bigint>")
    assert [tuple(r) for r in nearest.nearest(few, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 11)]
    assert nearest.nearest(few.limit(0), F.lit(True)).count() == 0
