"""Conversation repair against an exhaustive search over single edits. All turns are made up."""

import heapq
import random
from hashlib import sha256

import pytest

from barrelcast.llm.conversations import conversation_digests, repair_conversations

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def faults(turns):
    seen = set()
    for turn in turns:
        visible = turn[1].strip(" \t\n\v\f\r")
        yield "b" if not visible else "d" if turn in seen else "-" if visible[-1] in ".!?" else "t"
        seen.add(turn)


def cheapest(turns):
    """Cost, audit and turns of the cheapest repair, by trying edits in the order of cost and audit."""
    found, heap, done = list(faults(turns)), [(0, "", 0, "", ())], set()
    while True:
        cost, audit, k, last, kept = heapq.heappop(heap)
        if k == len(turns) and last in ("", "a"):
            return cost, audit, kept
        if (k, last) in done:
            continue
        done.add((k, last))
        new = [r for r in FOLLOWS[last] if r != "s"]
        for r in new:
            heapq.heappush(heap, (cost + 5, audit + "I", k, r, (*kept, (NAMES[r], ""))))
        if k < len(turns):
            role, text = turns[k]
            heapq.heappush(heap, (cost + 2, audit + "D", k + 1, last, kept))
            if found[k] in "t-":
                more = 5 * (found[k] == "t")
                for r in new:
                    heapq.heappush(heap, (cost + more + 1, audit + "R", k + 1, r, (*kept, (NAMES[r], text))))
                if role[:1] and role[:1] in FOLLOWS[last]:
                    heapq.heappush(heap, (cost + more, audit + "K", k + 1, role[:1], (*kept, (role, text))))


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(5)
    texts = ["Yes.", "No!", "Why?", "Well", "", " \n", "So. ", "é?", "Then", *(f"Point {k}." for k in range(30))]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    drawn = {k: [(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(1, 12))] for k in range(150)}
    drawn[200] = [("user", "Again.")] * 40 + [("assistant", f"{k}!") for k in range(40)]
    drawn[201] = [("user", "Half")] * 3
    return drawn


@pytest.mark.parametrize("chunk", [2, 5, 4096])
def test_repair_is_the_cheapest(spark, conversations, chunk):
    rows = [(c, t, role, text, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    turns, report = repair_conversations(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, place string"), chunk)
    repaired = {}
    for row in turns.orderBy("conv_id", "place", "part").collect():
        repaired.setdefault(row.conv_id, []).append((row.role, row.text))
    digests = {row.conv_id: row.digest for row in conversation_digests(turns).collect()}
    found = {row.conv_id: row for row in report.collect()}
    assert found.keys() == conversations.keys()
    for key, original in conversations.items():
        cost, audit, kept = cheapest(original)
        row, wrong = found[key], list(faults(original))
        assert (row.cost, row.audit, tuple(repaired.get(key, ()))) == (cost, audit, kept), original
        assert (row.blank, row.duplicate, row.truncated, row.gaps) == (wrong.count("b"), wrong.count("d"), wrong.count("t"), 0)
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(original, original[1:])]
        assert row.illegal == sum(pair not in ("su", "ua", "au") for pair in pairs)
        assert digests.get(key) == (sha256("\n".join(map(":".join, kept)).encode()).hexdigest() if kept else None)


def test_nulls_ties_and_gaps(spark):
    schema = "conv_id bigint, turn bigint, role string, text string"
    rows = [(1, None, "user", "Hi."), (1, 4, "assistant", "Yes."), (1, 9, None, "Lost."), (1, 9, "user", None), (2, None, "user", "Hm?"), (None, 1, "user", "x")]
    found = {row.conv_id: row for row in repair_conversations(spark.createDataFrame(rows, schema)).report.collect()}
    assert (found[1].gaps, found[1].blank, found[1].audit) == (4, 1, "KKDD")
    assert (found[2].gaps, found[2].audit) == (0, "D") and len(found) == 2
    turns, report = repair_conversations(spark.createDataFrame([], schema))
    assert report.count() == 0 and conversation_digests(turns).count() == 0
