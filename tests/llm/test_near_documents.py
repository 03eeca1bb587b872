import random

import numpy as np
import pytest

from barrelcast.llm import near_documents as N
from barrelcast.llm.components import components


def brute_force(rows, words, similarity=80):
    """Component and set size of every document, from all pairs."""
    sets = {}
    for doc_id, text in rows:
        tokens = (text or "").encode().lower().split()
        ends = range(max(1, len(tokens) - words + 1)) if tokens else []
        sets[doc_id] = {tuple(tokens[k : k + words]) for k in ends}
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                shared, union = len(sets[a] & sets[b]), len(sets[a] | sets[b])
                if shared and 100 * shared >= similarity * union and component[a] < component[b]:
                    component[b], changed = component[a], True
    return {i: (len(sets[i]), component[i]) for i in sets}


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus():
    """Made-up texts: groups of near copies at all distances, exact copies and odd rows."""
    rng, rows = random.Random(5), []
    for _ in range(12):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.randrange(30, 200))]
        rows += [edited(rng, base, changes) for changes in (0, 0, 1, 2, 3, 5, 9)]
    rows += ["", None, "   \n ", "one", "ONE", "one two", "Two one", "a b c d", "A  b\tc\nd"]
    return list(enumerate(rows, start=3))


@pytest.mark.parametrize("words", [4, 5])
def test_groups_match_all_pairs(documents, corpus, words):
    found = N.near_duplicate_groups(documents(corpus), words=words).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(corpus, words)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_crowded_bucket_is_compared_tile_by_tile(documents, corpus, monkeypatch):
    monkeypatch.setattr(N, "BLOCK", 2)
    found = N.near_duplicate_groups(documents(corpus), words=4).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: c for i, (_, c) in brute_force(corpus, 4).items()}


def test_empty_table_and_null_ids(documents):
    assert N.near_duplicate_groups(documents([])).count() == 0
    assert [r.doc_id for r in N.near_duplicate_groups(documents([(None, "a b"), (1, "a b")])).collect()] == [1]


@pytest.mark.parametrize("size", [1, 3, 40, 3000])
def test_sketch_fills_every_coordinate_and_estimates_similarity(size):
    rng = np.random.default_rng(size)
    a = rng.integers(0, 2**63, size).astype(np.uint64)
    b = np.concatenate([a[: size // 2], rng.integers(0, 2**63, size - size // 2).astype(np.uint64)])
    first, second = N.sketches([np.unique(a), np.unique(b)], coordinates=512)
    real = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
    assert abs((first == second).mean() - real) < 0.12


def test_components_of_chain_star_and_repeats(spark):
    chain = [(k, k + 1) for k in range(10, 60)]
    links = [*chain, *chain, (60, 10), *((500, k) for k in range(100, 140)), (7, 7), (None, 4)]
    found = components(spark.createDataFrame(links, "a bigint, b bigint").repartition(5), "a", "b").collect()
    expected = {k: 10 for k in range(11, 61)} | {k: 100 for k in [*range(101, 140), 500]}
    assert {r.node: r.component for r in found} == expected
    assert components(spark.createDataFrame([], "a bigint, b bigint"), "a", "b").count() == 0
