"""Toxicity by multiple-instance learning: sentences are scored, documents are labelled."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from math import exp, log, prod
from typing import TypeVar

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a model is fitted on, and the bytes up to which one is used.
SAMPLE, LONGEST = 5000, 20_000
#: How much more often than by chance, as a log-likelihood ratio, a stem's sentences must lie in toxic documents.
LEAST_EVIDENCE = 15.0
#: Characters of a stem, counting the blank that ends a whole word. Only whole words are shorter.
SHORTEST_STEM, LONGEST_STEM = 3, 12
ROUNDS, RATE, SHRINK = 200, 0.1, 1e-4

_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"[^\W\d_]+")

T = TypeVar("T")


def _stems(word: str) -> set[str]:
    """The beginnings of a word; the word itself, if short enough, is the one with a blank at its end."""
    return {f"{word} "[:n] for n in range(SHORTEST_STEM, min(len(word) + 1, LONGEST_STEM) + 1)} or {f"{word} "}


def _weigh(words: Iterable[str], stems: dict[str, T]) -> list[T]:
    """What ``stems`` holds for each word with one of them; no stem begins with another, so a word has one at most."""
    return [stems[stem] for word in words for stem in _stems(word) & stems.keys()]


def _telling(sentences: dict[frozenset[str], int]) -> list[str]:
    """Stems whose sentences lie in toxic documents (1) far more often than by chance.

    Of stems that begin with one another, the one with the most evidence stays, or a longer one if
    the words that only the shorter has tell too little: a rare word is told by what it shares with
    others, a frequent one by itself.
    """
    share = sum(sentences.values()) / max(1, len(sentences))
    suspect = Counter(stem for words, bad in sentences.items() if bad for stem in set().union(*map(_stems, words)))
    hopeful = {stem for stem, n in suspect.items() if _evidence(n, n, share) >= LEAST_EVIDENCE}
    harmless = Counter(
        stem for words, bad in sentences.items() if not bad for stem in set().union(*map(_stems, words)) & hopeful
    )
    evidence = {stem: _evidence(suspect[stem], suspect[stem] + harmless[stem], share) for stem in hopeful}
    order = sorted((s for s in hopeful if evidence[s] >= LEAST_EVIDENCE), key=lambda s: (-evidence[s], -len(s), s))
    kept: list[str] = []
    for stem in order:
        if any(stem.startswith(k) or k.startswith(stem) for k in kept):
            continue
        for longer in order:
            if longer != stem and longer.startswith(stem):
                more, less = suspect[stem] - suspect[longer], harmless[stem] - harmless[longer]
                if not more or _evidence(more, more + less, share) < LEAST_EVIDENCE:
                    stem = longer
        kept.append(stem)
    return kept


def _evidence(suspect: int, seen: int, share: float) -> float:
    """Log-likelihood ratio of ``suspect`` out of ``seen`` sentences against the ``share`` of all; 0 if not above it."""
    rate = suspect / seen
    if rate <= share:
        return 0.0
    return suspect * log(rate / share) + ((seen - suspect) * log((1 - rate) / (1 - share)) if suspect < seen else 0.0)


def fit(texts: list[str], toxic: list[int]) -> tuple[dict[str, float], float]:
    """Weights of stems and a bias so that sentence scores, combined by noisy-or, give the documents' labels.

    A document is toxic unless every sentence is harmless. Only the documents' labels are
    known; the gradient of their likelihood reaches each sentence in proportion to its own score.
    Stems get a weight if their sentences, each counted once however often it is copied, lie in
    toxic documents far more often than by chance. Each distinct word of a sentence adds its stem's weight.
    """
    bags = [dict.fromkeys(frozenset(_WORD.findall(s.lower())) for s in _SENTENCE.findall(text)) for text in texts]
    sentences = {words: 0 for bag in bags for words in bag}
    sentences |= {words: 1 for bag, bad in zip(bags, toxic, strict=True) if bad for words in bag}
    vocabulary = {stem: k for k, stem in enumerate(_telling(sentences))}
    word, sentence, document = [], [], []
    for k, bag in enumerate(bags):
        for words in bag:
            if known := _weigh(words, vocabulary):
                word += known
                sentence += [len(document)] * len(known)
                document.append(k)
    if not document:
        return {}, 0.0
    word, sentence, document = (np.array(x, np.int64) for x in (word, sentence, document))
    label, weights, bias = np.array(toxic, float), np.zeros(len(vocabulary)), -3.0
    speed, size = np.zeros(len(vocabulary)), np.zeros(len(vocabulary))
    for turn in range(1, ROUNDS + 1):
        score = bias + np.bincount(sentence, weights[word], len(document))
        harmless = np.bincount(document, np.logaddexp(0, score), len(texts))  # minus its logarithm
        slope = (1 - label) - label / np.maximum(np.expm1(harmless), 1e-6)
        gradient = np.bincount(word, (slope[document] / (1 + np.exp(-score)))[sentence], len(vocabulary)) / len(texts)
        gradient += SHRINK * weights
        speed = 0.9 * speed + 0.1 * gradient
        size = 0.99 * size + 0.01 * gradient**2
        weights -= RATE * (speed / (1 - 0.9**turn)) / (np.sqrt(size / (1 - 0.99**turn)) + 1e-8)
        weights = np.maximum(weights, 0)
    return {stem: float(weights[k]) for stem, k in vocabulary.items() if weights[k] > 0}, bias


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> tuple[dict[str, float], float]:
    """Fit a model on documents (``doc_id``, ``text``) labelled by ``toxic`` (0 or 1).

    Takes ``SAMPLE`` documents at most, picked by a hash of their doc_id, each of ``LONGEST``
    bytes at most. Rows with nulls teach nothing; without both labels the model finds nothing toxic.
    A doc_id with several labels is toxic if one is.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    usable = docs.where(f"octet_length(text) <= {LONGEST}").select("doc_id", "text")
    rows = usable.join(F.broadcast(sample), "doc_id").select("doc_id", "text", "toxic").collect()
    return fit([row["text"] for row in rows], [row["toxic"] for row in rows])


def score_text(text: str | None, weights: dict[str, float], bias: float) -> tuple[float, list[tuple[int, int, float]]]:
    """The score of a text and its (start, end, score) sentences that hold a weighted stem.

    A sentence that is repeated makes a text no more toxic than once.
    """
    if not text:
        return 0.0, []
    heads = {stem[:SHORTEST_STEM].rstrip() for stem in weights}
    found, harmless = [], {}
    for match in _SENTENCE.finditer(text):
        words = _WORD.findall(match[0].lower())
        if known := _weigh({word for word in words if word[:SHORTEST_STEM] in heads}, weights):
            score = 1 / (1 + exp(-bias - sum(known)))
            harmless[frozenset(words)] = 1 - score
            found.append((match.start(), match.end(), score))
    return 1 - prod(harmless.values()), found


def score_toxicity(docs: DataFrame, model: tuple[dict[str, float], float], offending: float = 0.5) -> DataFrame:
    """Adds ``toxicity`` (0 to 1) and ``toxic_sentences`` to documents; their other columns stay.

    Every sentence of the whole ``text`` is scored, and the document's score is the chance that one
    is toxic. ``toxic_sentences`` holds start, end (in characters) and score of those that
    score at least ``offending``. Null and empty texts score 0. Columns of these two names are
    replaced. An empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        weights, bias = shared.value
        for texts in batches:
            scored = [score_text(text, weights, bias) for text in texts]
            yield pd.DataFrame({
                "score": [score for score, _ in scored],
                "sentences": [
                    [{"start": a, "end": b, "score": s} for a, b, s in found if s >= offending] for _, found in scored
                ],
            })

    score = F.pandas_udf(run, "score double, sentences array<struct<start: int, end: int, score: double>>")
    return (
        docs.drop("toxicity", "toxic_sentences")
        .withColumn("__scored", score(F.col("text")))
        .withColumns({"toxicity": F.col("__scored.score"), "toxic_sentences": F.col("__scored.sentences")})
        .drop("__scored")
    )
