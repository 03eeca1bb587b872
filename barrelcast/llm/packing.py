"""Documents as token sequences of one length, packed by best-fit decreasing."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count
from struct import pack as pack_ids

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from barrelcast.llm.word_cache import Remembered, Units, load

#: Rests of documents that are packed together; a task holds their ids (4 bytes each) meanwhile.
PACKED_TOGETHER = 10_000

PIECES = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, `offset` bigint"
)


class OpenWindows:
    """Windows with room left, in a segment tree over their remaining capacity."""

    def __init__(self, size: int) -> None:
        self.leaves = 1 << size.bit_length()
        self.filled = [0] * (2 * self.leaves)
        self.windows: dict[int, list[int]] = defaultdict(list)

    def put(self, window: int, room: int) -> None:
        self.windows[room].append(window)
        self._add(room, 1)

    def take_tightest(self, need: int) -> tuple[int, int] | None:
        """Remove and return the (window, room) with the least room of at least ``need``."""
        node = need + self.leaves
        if not self.filled[node]:
            while node > 1 and (node & 1 or not self.filled[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.filled[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return self.windows[room].pop(), room

    def _add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.filled[node] += change
            node >>= 1


def best_fit_decreasing(lengths: list[int], size: int) -> list[tuple[int, int]]:
    """The (window, offset) of each item of at most ``size``, longest first into the tightest gap."""
    places = [(0, 0)] * len(lengths)
    windows, fresh = OpenWindows(size), count()
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        window, room = windows.take_tightest(lengths[item]) or (next(fresh), size)
        places[item] = window, size - room
        if room > lengths[item]:
            windows.put(window, room - lengths[item])
    return places


class _Encoder:
    """Token ids of whole texts as little-endian unsigned 32-bit numbers."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = load(definition)
        [(space, _)] = self.tokenizer.pre_tokenizer.pre_tokenize_str(" ")
        self.units = Units(self.tokenizer, lower=False, space=space, result=self._packed)
        self.words = Remembered(self._with_space)

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return pack_ids(f"<{len(ids)}I", *ids)

    def _with_space(self, words: list[str]) -> Iterator[bytes]:
        """Words follow a space, which is part of their token, unless they begin a text and so are marked by one."""
        return self.units([word[1:] if word[:1] == " " else " " + word for word in words])

    def __call__(self, texts: list[str]) -> list[bytes]:
        """Between single spaces, words are encoded alike wherever they stand; other texts go to the tokenizer whole."""
        words = [text.split(" ") if "  " not in text else [] for text in texts]
        for found in words:
            if found:
                found[0] = " " + found[0]
        ids = self.words.learn(set().union(*words))
        return [
            b"".join(map(ids, found)) if found else self._packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
            for text, found in zip(texts, words, strict=True)
        ]


_encoders: dict[str, _Encoder] = {}


def pack(docs: DataFrame, tokenizer_file: str, size: int = 1024, end_id: int = 0) -> DataFrame:
    """Cut documents into pieces and place these in sequences of at most ``size`` tokens.

    Takes ``doc_id`` and ``text``; other columns are ignored. A document is its token ids and
    then ``end_id``. Full windows are cut off its start, each a sequence of its own; the
    rest stays whole and goes to the open sequence with the least room that is enough.
    Returns a row per piece: ``doc_id``, ``start`` (ids of the document before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence. Null and empty texts are just ``end_id``; repeated and null
    doc_ids are documents of their own; an empty table gives no rows.

    Rests are packed within a task, ``PACKED_TOGETHER`` at a time, so nothing is shuffled. At
    that number the gaps are far below one per cent; only the last sequences of a task are
    loose.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    tail = pack_ids("<I", end_id)

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if definition.value not in _encoders:
            _encoders[definition.value] = _Encoder(definition.value)
        encode, sequence = _encoders[definition.value], count(TaskContext.get().partitionId() << 40)
        rests: list[tuple] = []

        def packed() -> Iterator[pd.DataFrame]:
            places = best_fit_decreasing([r[2] for r in rests], size)
            first = next(sequence)
            for _ in range(max((w for w, _ in places), default=0)):
                next(sequence)
            rows = [(*rest, first + window, offset) for rest, (window, offset) in zip(rests, places, strict=True)]
            rests.clear()
            for k in range(0, len(rows), 1000):
                yield pd.DataFrame(rows[k : k + 1000], columns=columns)

        for batch in batches:
            for begin in range(0, len(batch), 500):
                part, full = batch.iloc[begin : begin + 500], []
                for doc_id, ids in zip(part["doc_id"], encode(part["text"].fillna("").tolist()), strict=True):
                    ids += tail
                    tokens, doc_id = len(ids) // 4, None if pd.isna(doc_id) else int(doc_id)
                    cut = tokens - tokens % size
                    for start in range(0, cut, size):
                        full.append((doc_id, start, size, ids[4 * start : 4 * (start + size)], tokens, next(sequence), 0))
                    if cut < tokens:
                        rests.append((doc_id, cut, tokens - cut, ids[4 * cut :], tokens))
                yield pd.DataFrame(full, columns=columns)
                if len(rests) >= PACKED_TOGETHER:
                    yield from packed()
        if rests:
            yield from packed()

    columns = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    return docs.select("doc_id", "text").mapInPandas(run, PIECES)
