"""Conversations brought into a legal structure by the cheapest edits, found by a parallel Viterbi search.

A conversation is legal if it is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Turns can be kept, given to the user or the assistant, deleted, or inserted without text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from hashlib import sha256
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barrelcast.llm.manifest import row_digest
from barrelcast.llm.staging import staged
from barrelcast.operators.ranking import global_rank

#: Turns of one conversation that are searched in one piece.
CHUNK = 4096

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5

#: States of a legal conversation, by the role of its last turn, and the state after each role.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = [{"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER}]
#: Costs of what is still missing after the last turn.
_END = (0, 2 * INSERT, INSERT, 0)

#: How edits are written: K keeps a turn, D deletes it, u and a give it to the user or the assistant,
#: U and A insert a turn of theirs. As an audit, they are the letters K, D, R and I.
_AUDIT = str.maketrans("uaUA", "RRII")
#: A visible character, and a text whose last one ends a sentence.
_VISIBLE, _ENDED = r"[^\x20\x09-\x0D]", r"[.!?][\x20\x09-\x0D]*\z"


class _Step(NamedTuple):
    letter: str
    cost: int
    state: int


@cache
def _steps(state: int, initial: str, fault: str) -> list[_Step]:
    """What can be done with a turn in a state, in the order of the audit's letters."""
    steps = [_Step("D", DELETE, state)]
    if fault in "bd":
        return steps
    more = TRUNCATED if fault == "t" else 0
    if initial in _NEXT[state]:
        steps.append(_Step("K", KEEP + more, _NEXT[state][initial]))
    role = "a" if state == USER else "u"
    return [*steps, _Step(role, REROLE + more, _NEXT[state][role])]


def _insertion(state: int) -> _Step:
    role = "a" if state == USER else "u"
    return _Step(role.upper(), INSERT, _NEXT[state][role])


def costs_before(initials: str, faults: str, after: Iterable[int]) -> list[list[int]]:
    """For each turn, and after the last, the least cost of all that follows, by state.

    A turn's fault is ``b`` (blank), ``d`` (duplicate), ``t`` (truncated) or ``-``.
    """
    costs = [list(after)]
    for initial, fault in zip(reversed(initials), reversed(faults), strict=True):
        later = costs[-1]
        best = [min(step.cost + later[step.state] for step in _steps(state, initial, fault)) for state in range(4)]
        costs.append([min(best[s], INSERT + best[(i := _insertion(s)).state], 2 * INSERT + best[_insertion(i.state).state]) for s in range(4)])
    return costs[::-1]


def trace(initials: str, faults: str, costs: list[list[int]], state: int, last: bool) -> tuple[list[str], int, int]:
    """The edits at each turn of the cheapest way from ``state``, their cost, and the state they end in.

    Of equally cheap ways, the one whose audit comes first. Insertions stand before their turn's own
    edit; those after a conversation's ``last`` turn stand at its end.
    """
    edits, spent = [], 0
    for k, (initial, fault) in enumerate(zip(initials, faults, strict=True)):
        done = ""
        while not done or done[-1] in "UA":
            inserted = _insertion(state)
            ways = [(step, costs[k + 1]) for step in _steps(state, initial, fault)] + [(inserted, costs[k])]
            cheapest = [step for step, later in ways if step.cost + later[step.state] == costs[k][state]]
            step = min(cheapest, key=lambda s: s.letter.translate(_AUDIT))
            done, spent, state = done + step.letter, spent + step.cost, step.state
        edits.append(done)
    while last and _END[state]:
        step = _insertion(state)
        edits[-1], spent, state = edits[-1] + step.letter, spent + step.cost, step.state
    return edits, spent, state


def _parallel(a: Iterable[int], b: Iterable[int]) -> bool:
    """Whether two cost vectors differ by a constant only, which changes no decision."""
    return len({x - y for x, y in zip(a, b, strict=True)}) == 1


def _speculate(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Search each chunk backwards, as if what follows cost the same in every state."""
    for batch in batches:
        after = [_END if last else (0, 0, 0, 0) for last in batch["last"]]
        before = [costs_before(i, f, a)[0] for i, f, a in zip(batch["initials"], batch["faults"], after, strict=True)]
        yield batch.assign(after=after, before=before)


def _fix_up(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Hand each chunk's costs to the one before it, from the last of a conversation to its first.

    A chunk is searched again only if the costs after it aren't those it assumed, up to a constant.
    """
    conversation, before = None, _END
    for batch in batches:
        stitched = []
        for row in batch.itertuples(index=False):
            after = before if row.conv_id == conversation else _END
            found = row.before if _parallel(after, row.after) else costs_before(row.initials, row.faults, after)[0]
            conversation, before = row.conv_id, [cost - min(found) for cost in found]
            stitched.append(after)
        yield batch.assign(after=stitched)


def _trace_all(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Trace each chunk from every state in which it may begin."""
    for batch in batches:
        ways = []
        for row in batch.itertuples(index=False):
            costs = costs_before(row.initials, row.faults, row.after)
            traced = [trace(row.initials, row.faults, costs, state, row.last) for state in range(4 if row.chunk else 1)]
            ways.append([{"edits": edits, "cost": cost, "state": state} for edits, cost, state in traced])
        yield batch[["conv_id", "chunk"]].assign(ways=ways)


def _choose(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Link the chunks' ways, from the first of a conversation to its last."""
    conversation, state = None, START
    for batch in batches:
        chosen = []
        for row in batch.itertuples(index=False):
            way = row.ways[state if row.conv_id == conversation else START]
            conversation, state = row.conv_id, way["state"]
            chosen.append((list(way["edits"]), way["cost"], "".join(way["edits"]).translate(_AUDIT)))
        yield batch[["conv_id", "chunk"]].assign(**{name: [c[k] for c in chosen] for k, name in enumerate(("edits", "cost", "audit"))})


def _in_order(chunks: DataFrame, ascending: bool) -> DataFrame:
    return chunks.repartition("conv_id").sortWithinPartitions("conv_id", F.asc("chunk") if ascending else F.desc("chunk"))


def _cheapest_edits(chunks: DataFrame) -> DataFrame:
    """Edits, cost and audit of each chunk of turns."""
    columns = "conv_id bigint, chunk bigint, initials string, faults string, last boolean, after array<int>, before array<int>"
    searched = staged(chunks.mapInPandas(_speculate, columns), "searched")
    long = _in_order(searched.where("chunk > 0 or not last"), ascending=False).mapInPandas(_fix_up, columns)
    stitched = searched.where("chunk = 0 and last").unionByName(long.repartition("conv_id", "chunk"))
    traced = stitched.mapInPandas(
        _trace_all, "conv_id bigint, chunk bigint, ways array<struct<edits: array<string>, cost: bigint, state: int>>"
    )
    return _in_order(traced, ascending=True).mapInPandas(
        _choose, "conv_id bigint, chunk bigint, edits array<string>, cost bigint, audit string"
    )


class Repair(NamedTuple):
    """Repaired ``turns`` and a ``report`` with a row per conversation."""

    turns: DataFrame
    report: DataFrame


def repair_conversations(conversations: DataFrame, chunk: int = CHUNK) -> Repair:
    """Find what is wrong with conversations, and bring them into a legal structure at the least cost.

    Takes ``conv_id`` and ``turn`` (bigint), ``role`` and ``text``; other columns are ignored. Turns are taken in
    the order of ``turn``, nulls first, ties by role. A turn is blank without a visible character, else a
    duplicate if its role and text came before, else truncated if it doesn't end a sentence. Blank
    and duplicate turns must go. A null text is blank, a null role none of the known ones. Rows
    without a conv_id are left out; an empty table gives empty results.

    ``turns`` has ``conv_id``, ``place`` and ``part`` (which order a conversation's turns), ``role``, ``text`` and ``edit``.
    ``report`` has ``conv_id``, ``gaps`` (missing turn numbers), the numbers of ``blank``, ``duplicate`` and ``truncated``
    turns, of ``illegal`` successions of roles, the ``cost`` of the repair and its ``audit``, a letter per edit.

    Conversations are searched in chunks of bounded length, all at once. Each assumes the costs of what
    follows it; a second pass repeats those whose assumption changes a decision. Only the chunks' short
    codes pass through one task in order, never the texts.
    """
    spark = conversations.sparkSession
    rows = conversations.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("content", row_digest("role", "text"))
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("content")]
    ranked = global_rank(rows, order, int(spark.conf.get("spark.sql.shuffle.partitions")), "rank")
    spans = ranked.groupBy("conv_id").agg(
        F.min("rank").alias("first"), F.max("rank").alias("end"),
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
    )
    spans = staged(spans, "conversations")
    placed = ranked.join(spans.select("conv_id", "first", "end"), "conv_id").withColumn("place", F.col("rank") - F.col("first"))

    repeated = placed.groupBy("conv_id", "content").agg(F.min("place").alias("original"), F.count("*").alias("copies"))
    initial = F.substring("role", 1, 1)
    fault = (
        F.when(~F.col("text").rlike(_VISIBLE), "b").when(F.col("place") > F.col("original"), "d")
        .when(~F.col("text").rlike(_ENDED), "t").otherwise("-")
    )
    coded = placed.join(repeated.where("copies > 1").drop("copies"), ["conv_id", "content"], "left").select(
        "conv_id", F.floor(F.col("place") / chunk).alias("chunk"), "place", (F.col("end") - F.col("first")).alias("final"),
        F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("initial"), fault.alias("fault"),
    )
    turns = F.sort_array(F.collect_list(F.struct("place", "initial", "fault")))
    chunks = staged(coded.groupBy("conv_id", "chunk").agg(turns.alias("turns"), F.first("final").alias("final")).select(
        "conv_id", "chunk", F.array_join("turns.initial", "").alias("initials"), F.array_join("turns.fault", "").alias("faults"),
        (F.floor(F.col("final") / chunk) == F.col("chunk")).alias("last"),
    ), "chunks")
    edits = staged(_cheapest_edits(chunks), "edits")

    following = F.lead(F.substring("initials", 1, 1), 1, "").over(Window.partitionBy("conv_id").orderBy("chunk"))
    roles = F.concat("initials", following)
    legal = F.regexp_count(roles, F.lit("s(?=u)|u(?=a)|a(?=u)"))
    counts = {name: F.length(F.regexp_replace("faults", f"[^{name[0]}]", "")) for name in ("blank", "duplicate", "truncated")}
    checked = chunks.withColumns({**counts, "illegal": F.length(roles) - 1 - legal}).join(edits.drop("edits"), ["conv_id", "chunk"])
    sums = [F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated", "illegal", "cost")]
    audit = F.array_join(F.sort_array(F.collect_list(F.struct("chunk", "audit")))["audit"], "").alias("audit")
    report = checked.groupBy("conv_id").agg(*sums, audit).join(spans.select("conv_id", "gaps"), "conv_id").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"
    )

    at_turn = edits.select("conv_id", "chunk", F.posexplode("edits").alias("at", "edits")).select(
        "conv_id", (F.col("chunk") * chunk + F.col("at")).alias("place"), "edits"
    )
    each = placed.join(at_turn.where("edits != 'D'"), ["conv_id", "place"]).select(
        "conv_id", "place", "role", "text", F.posexplode(F.split("edits", "")).alias("part", "edit")
    ).where("edit != 'D'")
    own = F.col("edit") == "K"
    repaired = each.select(
        "conv_id", "place", "part",
        F.when(own, F.col("role")).when(F.lower("edit") == "u", "user").otherwise("assistant").alias("role"),
        F.when(F.col("edit").isin("U", "A"), "").otherwise(F.col("text")).alias("text"),
        F.translate("edit", "uaUA", "RRII").alias("edit"),
    )
    return Repair(repaired, report)


def _hash(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    conversation, content = None, sha256()
    for batch in batches:
        found = []
        for row in batch.itertuples(index=False):
            line = f"{row.role}:{row.text}".encode()
            if row.conv_id == conversation:
                content.update(b"\n" + line)
                continue
            if conversation is not None:
                found.append((conversation, content.hexdigest()))
            conversation, content = row.conv_id, sha256(line)
        yield pd.DataFrame(found, columns=["conv_id", "digest"])
    if conversation is not None:
        yield pd.DataFrame({"conv_id": [conversation], "digest": [content.hexdigest()]})


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``digest``, the SHA-256 of each repaired conversation as lines of ``role:text``.

    A hash takes its input in order, so one task reads a conversation; it holds a batch of turns at a time.
    """
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place", "part")
    return ordered.select("conv_id", "role", "text").mapInPandas(_hash, "conv_id bigint, digest string")
