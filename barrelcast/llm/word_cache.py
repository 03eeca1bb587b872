"""Tokenizer results remembered per word, for vocabularies whose tokens never span two words.

Texts repeat their words, so looking a word up is many times cheaper than encoding it again.
The tokenizer itself encodes each word that isn't remembered, which keeps results equal to its own.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cache, lru_cache
from typing import Any

from tokenizers import Tokenizer

#: Entries that a worker keeps before it starts afresh (about 120 MB).
REMEMBERED = 600_000

_LETTERS, _MARKS = "[A-Za-zÀ-ÖØ-öø-įı-ſ]+", "[!-&(-/:-@\\[-`{-~]+"
#: Words of letters that every Unicode version classes alike, plain marks after them, and the same
#: again in the next line. Tokenizers that split letters from marks take each part as one unit.
_PLAIN = re.compile(f"( ?{_LETTERS})({_MARKS})?(?:(\n)({_LETTERS})({_MARKS})?)?")


class Remembered:
    """A bounded lookup of what ``encode`` gives for words."""

    def __init__(self, encode: Callable[[list[str]], Iterable[Any]], frequent: dict[str, Any] | None = None) -> None:
        self.encode, self.frequent = encode, frequent or {}
        self.known = dict(self.frequent)

    def learn(self, words: set[str]) -> Callable[[str], Any]:
        """Encode those ``words`` that are new; returns the lookup, good until the next call."""
        fresh = list(words.difference(self.known))
        if len(self.known) + len(fresh) > REMEMBERED + len(self.frequent):
            kept = [w for w in words if w in self.known]
            self.known = self.frequent | {w: self.known[w] for w in kept}
        if fresh:
            self.known.update(zip(fresh, self.encode(fresh), strict=True))
        return self.known.__getitem__


class _ByteLetters(dict):
    """The letters that stand for a character's bytes in a byte-level vocabulary."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.rules = tokenizer.pre_tokenizer

    def __missing__(self, code: int) -> str:
        self[code] = letters = "".join(part for part, _ in self.rules.pre_tokenize_str(chr(code)))
        return letters


class Units:
    """Token ids of words, by the shortest way that gives what the tokenizer gives.

    The units of a plain word are merged without the tokenizer's other steps; any other word goes
    through all of them. ``result`` turns the ids of a word into what is wanted of them.
    """

    def __init__(self, tokenizer: Tokenizer, lower: bool, space: str, result: Callable[[list[int]], Any]) -> None:
        self.tokenizer, self.lower, self.result = tokenizer, lower, result
        self.letters = _ByteLetters(tokenizer)
        self.letters[32] = space
        self.marks = lru_cache(maxsize=10_000)(self._merge)

    def _merge(self, unit: str) -> list[int]:
        unit = unit.lower() if self.lower else unit
        return [token.id for token in self.tokenizer.model.tokenize(unit.translate(self.letters))]

    def __call__(self, words: list[str]) -> Iterator[Any]:
        split = list(map(_PLAIN.fullmatch, words))
        other = [word for word, match in zip(words, split, strict=True) if match is None]
        whole = iter(self.tokenizer.encode_batch(other, add_special_tokens=False))
        for match in split:
            if match:
                first, marks, line, second, more = match.groups()
                ids = self._merge(first)
                if marks:
                    ids += self.marks(marks)
                if line:
                    ids += self.marks(line) + self._merge(second) + (self.marks(more) if more else [])
                yield self.result(ids)
            else:
                yield self.result(next(whole).ids)


@cache
def load(definition: str) -> Tokenizer:
    """The tokenizer of a JSON definition, single-threaded, since Spark runs a task per core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
