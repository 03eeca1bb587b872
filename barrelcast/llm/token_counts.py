"""Token counts of whole texts by a two-tier lookup inside each task."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

from barrelcast.llm.word_cache import Remembered, Units, load

WORD_END = "</w>"


def frequent_lengths(definition: str) -> dict[str, int]:
    """Token counts of the words that are entries of the vocabulary.

    Merges are learnt in the order of their frequency, so the whole words of a vocabulary are
    the frequent ones. Their number is that of the vocabulary at most.
    """
    entries = json.loads(definition)["model"]["vocab"]
    words = [w for e in entries if (w := e.removesuffix(WORD_END)) != e and w.isascii() and w.isalnum()]
    return dict(zip(words, map(len, load(definition).encode_batch(words, add_special_tokens=False)), strict=True))


class _Counter:
    def __init__(self, definition: str, frequent: dict[str, int]) -> None:
        self.words = Remembered(Units(load(definition), lower=True, space=" ", result=len), frequent)

    def __call__(self, texts: list[str]) -> list[int]:
        words = [text.replace("\n", " ").split(" ") for text in texts]
        tokens = self.words.learn(set().union(*words))
        return [sum(map(tokens, found)) for found in words]


_counters: dict[str, _Counter] = {}


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of each document.

    Takes ``doc_id`` and ``text``; other columns are ignored. ``tokenizer_file`` is a JSON
    tokenizer whose tokens never span white space and that drops white space. A compact table
    of the frequent words' token counts goes to every task; the tokenizer encodes other words
    once per worker, which remembers them. No word leaves its task. Special strings in a text
    count as the tokenizer takes them. Null and empty texts have 0 tokens; repeated and null
    doc_ids keep a row each; an empty table gives no rows.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    shared = docs.sparkSession.sparkContext.broadcast((definition, frequent_lengths(definition)))

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        text_of_tokenizer, frequent = shared.value
        if text_of_tokenizer not in _counters:
            _counters[text_of_tokenizer] = _Counter(text_of_tokenizer, frequent)
        counter = _counters[text_of_tokenizer]
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start : start + 500]
                yield pd.DataFrame({
                    "doc_id": part["doc_id"],
                    "n_bytes": part["n_bytes"],
                    "n_tokens": counter(part["text"].tolist()),
                })

    texts = docs.selectExpr("doc_id", "coalesce(text, '') text", "coalesce(octet_length(text), 0L) n_bytes")
    counted = texts.mapInPandas(run, "doc_id bigint, n_bytes bigint, n_tokens bigint")
    return counted.selectExpr("*", f"n_tokens > {int(limit)} over_limit")
