"""Near-duplicate documents by fast similarity sketching, banding and exact verification."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelcast.llm.components import Forest, components
from barrelcast.llm.groups import by_tile, runs, tiles
from barrelcast.llm.staging import staged

#: Coordinates of a sketch and how many of them make one band. Two sets with a similarity of
#: 0.8 share no band with a probability of (1 - 0.8 ** 4) ** 32, about 5e-8.
COORDINATES, BAND = 128, 4
#: Rows of one bucket that are compared in one go.
BLOCK = 1024
#: Ids that may be broadcast to pick documents out of a scan (8 MB).
BROADCAST_IDS = 1_000_000
#: Words whose hashes a worker remembers.
REMEMBERED_WORDS = 200_000

_U = np.uint64
_EMPTY = _U(2**64 - 1)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return x ^ (x >> _U(32))


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_word_hashes = _WordHashes()


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the ``words``-word shingles of a text.

    Words are the stretches between ASCII white space, with A-Z in lower case. A text with
    fewer words is one shingle; a text without words has none.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(_word_hashes.__getitem__, tokens), np.uint64, len(tokens))
    width = min(words, len(hashes))
    joined = np.full(len(hashes) - width + 1, _U(width))
    for k in range(width):
        joined = _mix(joined + hashes[k : len(hashes) - width + 1 + k])
    return np.unique(joined)


def sketches(sets: list[np.ndarray], coordinates: int = COORDINATES) -> np.ndarray:
    """One row of ``coordinates`` 16-bit values for each non-empty set.

    Two sets agree in a coordinate with a probability of their Jaccard similarity. In each
    round every element falls into one bin with a hashed value, and a bin keeps the smallest
    (round, value). In the first ``coordinates`` rounds the bin is hashed too; then round by
    round all elements go to one given bin, so no bin stays empty. A set is done once its bins
    are full, after one or two rounds if it is large.
    """
    bins = np.full((len(sets), coordinates), _EMPTY)
    flat, open_sets = bins.reshape(-1), np.arange(len(sets))
    for turn in range(2 * coordinates):
        if not len(open_sets):
            break
        owner = np.repeat(open_sets, [len(sets[k]) for k in open_sets])
        hashed = _mix(np.concatenate([sets[k] for k in open_sets]) + _U((turn + 1) * 0x9E3779B97F4A7C15 % 2**64))
        place = (hashed % _U(coordinates)).astype(np.int64) if turn < coordinates else turn - coordinates
        value = (_U(turn) << _U(55)) | (_mix(hashed) >> _U(9))
        np.minimum.at(flat, owner * coordinates + place, value)
        open_sets = open_sets[(bins[open_sets] == _EMPTY).any(axis=1)]
    return (_mix(bins) & _U(0xFFFF)).astype(np.uint16)


def _describe(words: int):
    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start : start + 500]
                sets = [shingle_set(text, words) for text in part["text"]]
                full = [s for s in sets if len(s)]
                drawn = iter(sketches(full))
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].to_numpy(),
                    "n_shingles": [len(s) for s in sets],
                    "content": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                    "sketch": [next(drawn).tobytes() if len(s) else None for s in sets],
                })

    return run


def _could_link(sizes: np.ndarray, sketch: np.ndarray, band: int, similarity: float) -> np.ndarray:
    """Pairs (row < column) worth an exact comparison in the bucket of ``band``.

    Their sizes allow the similarity, no earlier band brings them together too, and the share
    of equal coordinates is at most 5 standard deviations below the similarity.
    """
    rows, coordinates = sketch.shape
    least = coordinates * similarity - 5 * (coordinates * similarity * (1 - similarity)) ** 0.5
    wanted = np.empty((rows, rows), bool)
    step = max(1, 2**22 // (rows * coordinates))
    for start in range(0, rows, step):
        equal = sketch[start : start + step, None, :] == sketch[None, :, :]
        together = equal[:, :, : band * BAND].reshape(len(equal), rows, band, BAND).all(axis=3).any(axis=2)
        wanted[start : start + step] = ~together & (equal.sum(axis=2, dtype=np.int32) >= least)
    small, large = np.minimum.outer(sizes, sizes), np.maximum.outer(sizes, sizes)
    return np.triu(wanted & (small >= (similarity - 1e-9) * large), 1)


def _pairs(tile: pd.DataFrame, similarity: float) -> np.ndarray:
    """Index pairs of a tile that need an exact comparison; across its two blocks if it has two."""
    sketch = np.frombuffer(b"".join(tile["sketch"]), np.uint16).reshape(len(tile), -1)
    wanted = _could_link(tile["n_shingles"].to_numpy(), sketch, int(tile["band"].iloc[0]), similarity)
    if tile["low"].iloc[0] != tile["high"].iloc[0]:
        part = tile["part"].to_numpy()
        wanted &= part[:, None] != part[None, :]
    return np.argwhere(wanted)


_TILE = ["bucket", "band", "low", "high"]


def _involved(similarity: float):
    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for tile in runs(batches, _TILE):
            if len(tile) > 1 and len(pairs := _pairs(tile, similarity)):
                yield tile.iloc[np.unique(pairs)]

    return run


def _verified(similarity: float):
    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for tile in runs(batches, _TILE):
            ids, forest, links = tile["doc_id"].tolist(), Forest(), []
            sets = [np.frombuffer(s, np.uint64) for s in tile["shingles"]]
            for i, j in _pairs(tile, similarity).tolist():
                if forest.root(i) != forest.root(j):
                    shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if 100 * shared >= round(100 * similarity) * (len(sets[i]) + len(sets[j]) - shared):
                        forest.join(i, j)
                        links.append((ids[i], ids[j]))
            if links:
                yield pd.DataFrame(links, columns=["a", "b"])

    return run


def _shingled(words: int):
    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start : start + 500]
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].to_numpy(),
                    "shingles": [shingle_set(text, words).tobytes() for text in part["text"]],
                })

    return run


def near_duplicate_groups(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Group documents linked by a Jaccard ``similarity`` of their word shingles.

    Takes ``doc_id`` (bigint) and ``text``; other columns are ignored. Returns ``doc_id``,
    ``n_shingles`` (size of the set), ``component_id`` (smallest doc_id reachable by links,
    itself included) and ``kept`` (it is its own component_id). Null texts and texts without
    words have no shingles and link with nothing. Rows with a null doc_id are left out; a
    repeated doc_id gives a row each. An empty table gives no rows.

    Documents with equal sets become one class at first. Sketches of the classes are banded
    to find pairs; a bucket of any size is compared tile by tile, and each pair is confirmed on
    its full sets unless confirmed links of the same tile connect it already. So a large group
    of near copies yields few links, and the links' components are the groups.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    described = staged(
        docs.mapInPandas(_describe(words), "doc_id bigint, n_shingles bigint, content binary, sketch binary"), "sketches"
    )
    classes = staged(
        described.where("n_shingles > 0").groupBy("content", "n_shingles", "sketch").agg(F.min("doc_id").alias("doc_id")),
        "classes",
    )
    involved = staged(
        by_tile(_crowded(classes), _TILE).mapInPandas(
            _involved(similarity), "bucket bigint, band int, low int, high int, part int, doc_id bigint, n_shingles bigint, sketch binary"
        ),
        "candidates",
    )
    ids = involved.select("doc_id").distinct()
    texts = docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", "left_semi")
    sets = texts.mapInPandas(_shingled(words), "doc_id bigint, shingles binary")
    links = by_tile(involved.join(sets, "doc_id"), _TILE).mapInPandas(_verified(similarity), "a bigint, b bigint")
    found = components(links, "a", "b")

    groups = classes.join(found, classes["doc_id"] == found["node"], "left").select(
        "content", F.coalesce("component", "doc_id").alias("component_id")
    )
    return (
        described.join(groups, "content", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def _crowded(classes: DataFrame) -> DataFrame:
    """Members of the buckets that hold at least two classes, placed in tiles, with their sketches."""
    width = 2 * BAND
    banded = classes.select("doc_id", F.expr(
        f"posexplode(transform(sequence(0, {COORDINATES // BAND - 1}), k -> xxhash64(substring(sketch, k * {width} + 1, {width}))))"
    ).alias("band", "bucket"))
    shared = banded.groupBy("band", "bucket").agg(F.count("*").alias("members")).where("members > 1")
    placed = tiles(banded.join(shared, ["band", "bucket"]), "members", "doc_id", BLOCK)
    return placed.join(classes.select("doc_id", "n_shingles", "sketch"), "doc_id").select(
        *_TILE, "part", "doc_id", "n_shingles", "sketch"
    )
