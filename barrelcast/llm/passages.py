"""Passages of a test set in training texts, found through a positional index of the texts' words."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barrelcast.llm.staging import staged

#: Words of a passage. Shorter test items are a passage as a whole.
WIDTH = 10
#: Words of a passage that are looked up in the index: its rarest.
RARE_WORDS = 2
#: Test items are cut into pieces in which so many passages begin, so that long ones stay in bounds.
PIECE = 64
#: How far words may stand from their places in a near match, and the share of a passage that must be there.
SLACK, LEAST_SHARE = 2, 0.8
#: Ids that may be broadcast to pick documents out of a scan (8 MB).
BROADCAST_IDS = 1_000_000

#: Letters, digits and everything beyond ASCII.
_SQL_WORDS = r"regexp_extract_all({}, '[0-9a-z\\x{{80}}-\\x{{10FFFF}}]+', 0)"
#: Words with A-Z as a-z, and a quicker form with all letters in lower case. Both have the same number of words, so
#: the index takes the quicker one: it finds at least what the first would.
_EXACT_WORDS = _SQL_WORDS.format("translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')")
_INDEX_WORDS = _SQL_WORDS.format("lower(coalesce(text, ''))")
_WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Stands at the end of every text in the index, where it tells the text's length. No word is empty.
_END = ""

MATCHES = "array<struct<item_id: string, start: bigint, length: bigint, exact: boolean>>"


def _pieces(items: DataFrame, width: int) -> DataFrame:
    """Items as overlapping pieces: every passage lies in the piece in which it begins."""
    words = items.where("item_id is not null").select(F.col("item_id").cast("string").alias("item_id"), F.expr(_EXACT_WORDS).alias("words"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - width, F.lit(0)), F.lit(PIECE))
    cut = F.transform(starts, lambda start: F.slice("words", start + 1, PIECE + width - 1))
    return words.where(F.size("words") > 0).select("item_id", F.posexplode(cut).alias("piece", "words"))


def _rare_words(pieces: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """The words of each piece that the index must hold: the rarest in the texts of every passage."""
    placed = pieces.select("item_id", "piece", F.posexplode(F.transform("words", F.lower)).alias("at", "word"))
    vocabulary = staged(placed.select("word").distinct(), "vocabulary")
    counts = texts.select(F.explode("words").alias("word")).join(vocabulary, "word").groupBy("word").count()
    known = placed.join(staged(counts, "frequencies"), "word", "left")
    terms = F.sort_array(F.collect_list(F.struct("at", F.coalesce("count", F.lit(0)).alias("count"), "word")))

    def rarest(start: Column) -> Column:
        passage = F.transform(F.slice("terms", start + 1, width), lambda t: F.struct(t["count"], t["at"], t["word"].alias("word")))
        return F.slice(F.array_sort(passage), 1, RARE_WORDS)

    chosen = F.flatten(F.transform(F.sequence(F.lit(0), F.greatest(F.size("terms") - width, F.lit(0))), rarest))
    return known.groupBy("item_id", "piece").agg(terms.alias("terms")).select(
        "item_id", "piece", (F.size("terms") == 1).alias("single"), F.explode(F.array_distinct(chosen)).alias("rare")
    ).select("item_id", "piece", "single", F.col("rare.at").alias("place"), "rare.word")


def _aligned(postings: DataFrame, rare: DataFrame) -> DataFrame:
    """Where pieces may begin in documents: two of their rare words stand there as far apart, give or take the slack."""
    hits = postings.join(rare, "word").select("doc_id", "item_id", "piece", "single", (F.col("at") - F.col("place")).alias("start"))
    near = Window.partitionBy("doc_id", "item_id", "piece").orderBy("start")
    gap = F.least(F.lead("start").over(near) - F.col("start"), F.col("start") - F.lag("start").over(near))
    return hits.withColumn("gap", gap).where(F.col("single") | (F.col("gap") <= SLACK)).select("doc_id", "item_id", "piece", "start").distinct()


def _stretches(fitting: np.ndarray, width: int, least: int) -> Iterator[tuple[int, int]]:
    """Start and end of the stretches covered by runs of ``width`` with at least ``least`` fitting places."""
    sums = np.concatenate([[0], np.cumsum(fitting)])
    good = np.flatnonzero(sums[width:] - sums[:-width] >= least)
    if len(good):
        breaks = np.flatnonzero(np.diff(good) > width)
        yield from zip(good[np.r_[0, breaks + 1]].tolist(), (good[np.r_[breaks, len(good) - 1]] + width).tolist(), strict=True)


def _compare(text: str, candidates: list[dict], width: int) -> tuple[int, int, int, list[tuple]]:
    """Words of a text, those in exact and in near matches only, and the matches."""
    words = _WORDS.findall(text.encode().lower())
    numbers: dict[bytes, int] = {}
    codes = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    exact, near, matches = np.zeros(len(words), bool), np.zeros(len(words), bool), set()
    for candidate in candidates:
        piece = np.array([numbers.get(w.encode(), -1) for w in candidate["words"]], np.int64)
        places = candidate["start"] + np.arange(len(piece))

        def fits(shift: int) -> np.ndarray:
            inside = (places + shift >= 0) & (places + shift < len(words))
            return inside & (codes[np.clip(places + shift, 0, len(words) - 1)] == piece)

        run = min(width, len(piece))
        for start, end in _stretches(fits(0), run, run):
            exact[places[start] : places[start] + end - start] = True
            matches.add((candidate["item_id"], int(places[start]), end - start, True))
        loose = np.logical_or.reduce([fits(shift) for shift in range(-SLACK, SLACK + 1)])
        for start, end in _stretches(loose, run, max(2, -int(-run * LEAST_SHARE // 1))):
            first, last = max(0, int(places[start])), min(len(words), int(places[start]) + end - start)
            if not exact[first:last].all():
                near[first:last] = True
                matches.add((candidate["item_id"], first, last - first, False))
    return len(words), int(exact.sum()), int((near & ~exact).sum()), sorted(matches)


def _verify(width: int):
    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_compare(text, candidates, width) for text, candidates in zip(batch["text"], batch["candidates"], strict=True)]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                **{name: [f[k] for f in found] for k, name in enumerate(("n_words", "n_hit", "n_near"))},
                "matches": [[dict(zip(("item_id", "start", "length", "exact"), m, strict=True)) for m in f[3]] for f in found],
            })

    return run


def find_passages(docs: DataFrame, items: DataFrame, width: int = WIDTH) -> DataFrame:
    """Passages of ``width`` consecutive words of test items in the whole ``text`` of documents.

    Takes ``doc_id`` (bigint) and ``text`` of documents, ``item_id`` and ``text`` of items; other columns are ignored.
    Returns a row per document: ``doc_id``, ``n_words``, ``n_hit`` (words in exact matches), ``n_near`` (words only in near
    ones) and ``matches``, the stretches found, with ``item_id`` (string), ``start`` and ``length`` in words and whether
    they are ``exact``. Near matches hold a passage's rarest words, and most of its words, within a few places of their own.
    An item of fewer words is one passage. Words are letters, digits and non-ASCII characters; A-Z count
    as a-z. Null and empty texts have no words; rows without an id are left out; rows that repeat an id
    stay rows of their own. An empty table gives no rows, and no items no matches.

    The index holds the places of those words that are the rarest of some passage. Where two of
    them stand at a passage's distance, the text itself is compared. So frequent words, passages that
    many documents share and long items stay cheap.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    texts = docs.select("doc_id", F.expr(_INDEX_WORDS).alias("words"))
    pieces = staged(_pieces(items, width), "pieces")
    rare = staged(_rare_words(pieces, texts, width), "rare")

    indexed = staged(rare.select("word").distinct().unionByName(rare.sparkSession.createDataFrame([(_END,)], "word string")), "indexed")
    places = texts.select("doc_id", F.posexplode(F.concat("words", F.array(F.lit(_END)))).alias("at", "word"))
    postings = staged(places.join(indexed, "word"), "postings")

    found = _aligned(postings, rare).join(pieces, ["item_id", "piece"])
    candidates = staged(found.groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "start", "words")).alias("candidates")), "candidates")
    ids = candidates.select("doc_id")
    few = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    verified = docs.where("text is not null").join(few, "doc_id", "left_semi").join(candidates, "doc_id").mapInPandas(
        _verify(width), f"doc_id bigint, n_words bigint, n_hit bigint, n_near bigint, matches {MATCHES}"
    )
    lengths = postings.where(F.col("word") == _END).select("doc_id", F.col("at").cast("bigint").alias("n_words"))
    clean = lengths.join(few, "doc_id", "left_anti").selectExpr("*", "0L n_hit", "0L n_near", f"cast(array() as {MATCHES}) matches")
    return verified.unionByName(clean)
