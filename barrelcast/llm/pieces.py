"""SentencePiece encoding and decoding by a streaming Viterbi search over merge-consistent pieces."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain
from os.path import commonprefix

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from barrelcast.llm.word_cache import Remembered

SPACE = "▁"
#: Words up to this length are remembered; longer ones are searched each time.
LONGEST_REMEMBERED = 64
#: Pairs of pieces that a worker remembers before it starts afresh.
REMEMBERED_PAIRS = 300_000

#: Parts of a text that encode alike wherever they stand: letters or other characters, and the spaces before them.
_PARTS = re.compile(r" *(?:[^\W\d_²]+|(?:[^ \w]|[\d_²])+)| +")


class PieceModel:
    """Encodes as the merge rules of a byte-pair SentencePiece model do, in one pass over a text.

    Of all pieces that end at a position, just one can be the last piece of the merged
    prefix: the one that stays next to its own predecessor when both are merged afresh. It is
    the position's back pointer, as in a Viterbi search. Only positions within the longest piece
    can still be pointed at. Once all their paths run through one boundary, the ids before it are
    final and dropped from memory.
    """

    def __init__(self, model: bytes) -> None:
        library = SentencePieceProcessor(model_proto=model)
        size = library.get_piece_size()
        self.unknown = library.unk_id()
        special = {i for i in range(size) if library.is_control(i) or library.is_unknown(i) or library.is_unused(i)}
        self.bytes = {int(library.id_to_piece(i)[3:5], 16): i for i in range(size) if library.is_byte(i)}
        plain = [i for i in range(size) if i not in special and not library.is_byte(i)]
        self.ids = {library.id_to_piece(i): i for i in plain}
        self.scores = {library.id_to_piece(i): library.get_score(i) for i in plain}
        self.longest = max(map(len, self.ids))
        self.text = [b""] * size
        for byte, i in self.bytes.items():
            self.text[i] = bytes([byte])
        lengths: dict[str, set[int]] = {}
        for piece, i in self.ids.items():
            self.text[i] = piece.replace(SPACE, " ").encode()
            lengths.setdefault(piece[-2:], set()).add(len(piece))
        #: Lengths, longest first, of the pieces of at least two characters that end with these two.
        self.lengths = {end: sorted(found, reverse=True) for end, found in lengths.items() if len(end) == 2}
        if not all(_PARTS.fullmatch(piece.replace(SPACE, " ")) for piece in self.ids):
            raise ValueError("pieces that span words, or join letters with other characters, aren't supported")
        self.pairs: dict[tuple[str, str], bool] = {}
        self.words = Remembered(self._ids)

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text: the best-scored neighbours are joined, the first of equals, until none can be."""
        parts = list(text)
        while True:
            joined = [(-self.scores[p], k) for k, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if (p := a + b) in self.scores]
            if not joined:
                return parts
            k = min(joined)[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]

    def _stays(self, before: str, piece: str) -> bool:
        """Whether two neighbouring pieces come out of merging their text."""
        if len(self.pairs) >= REMEMBERED_PAIRS:
            self.pairs.clear()
        self.pairs[before, piece] = found = self.merged(before + piece) == ([before, piece] if before else [piece])
        return found

    def _search(self, text: str, last: list[str], final: int, end: int) -> None:
        """Go on to ``end``: ``last`` gets the last piece of the text up to each position after ``final``."""
        pairs, ids, lengths, none = self.pairs, self.ids, self.lengths, ()
        for at in range(final + len(last), end + 1):
            for length in lengths.get(text[at - 2 : at], none):
                if at - length >= final and (piece := text[at - length : at]) in ids:
                    before = last[at - length - final]
                    if (stays := pairs.get((before, piece))) is None:
                        stays = self._stays(before, piece)
                    if stays:
                        break
            else:
                piece = text[at - 1]
            last.append(piece)

    def stream(self, text: str) -> Iterator[str]:
        """Pieces of a text of any length, as soon as they are final."""
        last, final, end = [""], 0, 0
        while end < len(text):
            end = min(end + 8 * self.longest, len(text))
            self._search(text, last, final, end)
            reachable = set(range(max(final, end - self.longest + 1), end + 1))
            while len(reachable) > 1:
                newest = max(reachable)
                reachable.remove(newest)
                reachable.add(max(final, newest - len(last[newest - final])))
            if (boundary := reachable.pop()) > final:
                yield from self._path(last[: boundary - final + 1])
                last, final = last[boundary - final :], boundary
        yield from self._path(last)

    @staticmethod
    def _path(last: list[str]) -> list[str]:
        pieces, end = [], len(last) - 1
        while end > 0:
            pieces.append(last[end])
            end -= len(last[end])
        return pieces[::-1]

    def _packed(self, pieces: list[str]) -> bytes:
        """Ids of pieces; a character that is none is written as its bytes."""
        try:
            return array("i", map(self.ids.__getitem__, pieces)).tobytes()
        except KeyError:
            spelt = ([self.ids[p]] if p in self.ids else [self.bytes.get(b, self.unknown) for b in p.encode()] for p in pieces)
            return array("i", chain.from_iterable(spelt)).tobytes()

    def _ids(self, words: list[str]) -> Iterator[bytes]:
        """Ids of parts of texts, with the spaces before them.

        Back pointers depend on nothing that follows them, so a word takes over those of the
        beginning that it shares with the word before it in the alphabet.
        """
        found, done, last = {}, "", [""]
        for word in sorted(words):
            text = word.replace(" ", SPACE)
            if len(word) > LONGEST_REMEMBERED:
                found[word] = self._packed(list(self.stream(text)))
                continue
            del last[len(commonprefix((done, text))) + 1 :]
            self._search(text, last, 0, len(text))
            found[word], done = self._packed(self._path(last)), text
        return map(found.__getitem__, words)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text; a space is put before a text, and no piece spans two parts."""
        cut = [_PARTS.findall(" " + text.replace(SPACE, " ")) if text else [] for text in texts]
        distinct = set().union(*cut)
        long = [word for word in distinct if len(word) > LONGEST_REMEMBERED]
        long = dict(zip(long, self._ids(long), strict=True))
        ids = self.words.learn(distinct.difference(long))
        return [
            np.frombuffer(b"".join([long[w] if w in long else ids(w) for w in words] if long else map(ids, words)), "<i4")
            for words in cut
        ]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ids; SentencePiece writes the space that begins a text itself, so it is dropped."""
        return b"".join(map(self.text.__getitem__, ids)).decode(errors="replace").removeprefix(" ")


_models: dict[bytes, PieceModel] = {}


def _model(definition: bytes) -> PieceModel:
    if definition not in _models:
        _models[definition] = PieceModel(definition)
    return _models[definition]


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Adds ``ids`` (array of int), the pieces of ``text``, and ``round_trip`` to documents.

    ``round_trip`` tells whether decoding the ids gives the text back; it is checked where the ids
    are made, so no text travels twice. Other columns stay; those of these two names are replaced.
    Null and empty texts have no ids; an empty table gives no rows.
    """
    with open(model_file, "rb") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = _model(definition.value)
        for texts in batches:
            texts = texts.fillna("").tolist()
            ids = [found for k in range(0, len(texts), 500) for found in model.encode(texts[k : k + 500])]
            same = [model.decode(found.tolist()) == text for found, text in zip(ids, texts, strict=True)]
            yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "round_trip": pd.Series(same, dtype=bool)})

    encoded = F.pandas_udf(run, "ids array<int>, round_trip boolean")(F.col("text"))
    return docs.drop("ids", "round_trip").withColumn("__encoded", encoded).select("*", "__encoded.*").drop("__encoded")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Adds ``decoded``, the text of ``ids``; null ids give a null. Other columns stay, one of that name is replaced."""
    with open(model_file, "rb") as file:
        definition = encoded.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = _model(definition.value)
        for column in batches:
            yield pd.Series([None if ids is None else model.decode(ids.tolist()) for ids in column], dtype=object)

    return encoded.withColumn("decoded", F.pandas_udf(run, "string")(F.col("ids")))
