"""Licence notices in texts, found through a positional index of their rarest words."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Notice(NamedTuple):
    """Wording of a licence notice; ``phrase`` is the part of it that must stand word for word."""

    label: str
    text: str
    phrase: str


#: Phrases that name a licence by themselves.
BASE = [
    Notice("mit", "under the mit license", "under the mit license"),
    Notice("apache-2", "apache license version 2", "apache license version 2"),
    Notice("cc-by-nc", "cc by nc", "cc by nc"),
]
#: Common notices of these and other licences.
NOTICES = [
    Notice("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    Notice("gpl-2", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    *(
        Notice(f"gpl-{version}", f"under the terms of the {phrase}", phrase)
        for version in (2, 3)
        for choice in ("either ", "")
        for phrase in [f"gnu general public license as published by the free software foundation {choice}version {version} of the license"]
    ),
    Notice("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    Notice("agpl-3", "under the terms of the gnu affero general public license", "gnu affero general public license"),
    Notice("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", "permission is hereby granted free of charge"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
    Notice("cc-by-sa", "licensed under cc by sa", "cc by sa"),
]
#: Index words of a notice.
RARE_WORDS = 2

#: Letters, digits and everything beyond ASCII; the text is in lower case by then.
_WORDS = r"([0-9a-z\\x{80}-\\x{10FFFF}]+)"


def _words(docs: DataFrame) -> DataFrame:
    """Words of each text. No phrase has a letter that a non-ASCII capital turns into in lower case."""
    return docs.select("doc_id", F.expr(f"regexp_extract_all(lower(coalesce(text, '')), '{_WORDS}', 1)").alias("words"))


def _strings(words: list[str]) -> Column:
    return F.array(*map(F.lit, words))


def document_frequencies(docs: DataFrame, notices: list[Notice]) -> dict[str, int]:
    """In how many documents each word of the notices' phrases occurs; one row a word reaches the driver."""
    vocabulary = sorted({word for notice in notices for word in notice.phrase.split()})
    found = _words(docs).select(F.explode(F.array_intersect("words", _strings(vocabulary))).alias("word"))
    counts = {row["word"]: row["count"] for row in found.groupBy("word").count().collect()}
    return {word: counts.get(word, 0) for word in vocabulary}


def _starts(notice: Notice, frequencies: dict[str, int]) -> Column:
    """Where the phrase of a notice begins, from the places of its rarest words."""
    phrase = notice.phrase.split()
    rare = sorted(dict.fromkeys(phrase), key=lambda w: (frequencies[w], w))[:RARE_WORDS]

    def posting(word: str, place: int) -> Column:
        """Where the phrase would begin if a hit on ``word`` were the one at ``place`` in it."""
        return F.transform(F.filter("rare", lambda hit: hit["word"] == word), lambda hit: hit["at"] - place)

    aligned = reduce(F.array_intersect, (
        reduce(F.array_union, (posting(word, place) for place, other in enumerate(phrase) if other == word)) for word in rare
    ))
    return F.filter(aligned, lambda start: (start >= 0) & (F.slice("words", start + 1, len(phrase)) == _strings(phrase)))


def _agreement(notice: Notice, starts: Column) -> Column:
    """The largest share of the notice's words that stand around a phrase as the notice has them."""
    words, before = notice.text.split(), notice.text[: notice.text.index(notice.phrase)].count(" ")
    wanted = F.array(*(F.struct(F.lit(k - before).alias("at"), F.lit(word).alias("word")) for k, word in enumerate(words)))

    def share(start: Column) -> Column:
        return F.size(F.filter(wanted, lambda w: F.get("words", start + w["at"]) == w["word"])) / len(words)

    return F.coalesce(F.array_max(F.transform(starts, share)), F.lit(0.0))


def find_licenses(docs: DataFrame, base: list[Notice] = BASE, notices: list[Notice] = NOTICES) -> DataFrame:
    """Licence notices in the whole ``text`` of documents, a row per document.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``, ``n_words``,
    ``n_base`` (places of base phrases), ``first_word`` and ``last_word`` (first and last of their
    starts, counted in words from 0, else null), ``base_labels`` and ``labels`` (distinct, sorted,
    comma-joined; the second with those of the other notices) and ``score`` (the best agreement with
    a notice's wording, 0 without any). Words are letters, digits and non-ASCII characters;
    A-Z count as a-z. Null and empty texts have no words; repeated and null doc_ids keep a
    row each; an empty table gives no rows.

    The rarest words of each phrase over all documents are its index. Places where they stand
    at the phrase's distances are checked word by word. Everything stays in the row.
    """
    every = [*base, *notices]
    frequencies = document_frequencies(docs, every)
    indexed = sorted({w for n in every for w in sorted(set(n.phrase.split()), key=lambda w: (frequencies[w], w))[:RARE_WORDS]})
    rare = F.filter(
        F.transform("words", lambda word, at: F.when(word.isin(indexed), F.struct(at.alias("at"), word.alias("word")))),
        lambda hit: hit.isNotNull(),
    )
    found = _words(docs).withColumn("rare", rare)
    found = found.withColumns({f"starts_{k}": _starts(notice, frequencies) for k, notice in enumerate(every)})
    places = F.concat(*(F.col(f"starts_{k}") for k in range(len(base))))

    def labels(count: int) -> Column:
        named = F.array(*(F.when(F.size(f"starts_{k}") > 0, F.lit(every[k].label)) for k in range(count)))
        return F.array_join(F.array_sort(F.array_distinct(F.array_compact(named))), ",")

    return found.select(
        "doc_id",
        F.size("words").cast("bigint").alias("n_words"),
        F.size(places).cast("bigint").alias("n_base"),
        F.array_min(places).cast("bigint").alias("first_word"),
        F.array_max(places).cast("bigint").alias("last_word"),
        labels(len(base)).alias("base_labels"),
        labels(len(every)).alias("labels"),
        F.greatest(*(_agreement(notice, F.col(f"starts_{k}")) for k, notice in enumerate(every))).alias("score"),
    )
