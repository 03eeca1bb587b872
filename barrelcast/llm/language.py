"""Language identification by compression with one dictionary per language."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import regex
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The dictionary of a language: excerpts of this many characters from this many documents.
EXCERPT, EXCERPTS = 500, 300
#: Texts are compressed in blocks of this many bytes, so that a long one is measured against the
#: dictionary throughout and not against its own beginning.
BLOCK = 2048
LEVEL = 3
#: What makes a language certain: its least score, its least lead over the next one as a share of the compressed
#: size, which random letters don't reach, and the least share of the text that no other language compresses by
#: a twentieth better, which texts in several languages don't reach.
CERTAIN, LEAST_LEAD, LEAST_SHARE, FOREIGN = 0.5, 0.01, 0.6, 1.05
UNDETERMINED = "und"

_LETTER = regex.compile(r"\p{L}")
_OTHER = re.compile(r"[\W\d_]+")


def _letters(text: str) -> bytes:
    """A text's words in lower case, without marks and digits, which tell nothing about its language."""
    return _OTHER.sub(" ", text.lower()).encode()


def learn_languages(labelled: DataFrame) -> dict[str, bytes]:
    """A dictionary of sample text for each ``lang``, from documents with ``doc_id``, ``text`` and ``lang``.

    Takes the middle of at most ``EXCERPTS`` documents a language, picked by a hash of their
    doc_id. Rows with a null or empty text or a null lang teach nothing. Of a language with many
    documents, only those with small hashes are ranked, about four times as many as are taken.
    """
    usable = labelled.where("lang is not null and text is not null and text != ''")
    counts = usable.groupBy("lang").agg(F.count("*").alias("known"))  # a row per language, as the driver holds in full below
    share = (F.xxhash64("doc_id") / 2.0**64 + 0.5) * F.col("known")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "excerpt")
    rows = (
        usable.join(F.broadcast(counts), "lang").where(share <= 4 * EXCERPTS)
        .selectExpr("lang", "doc_id", f"substring(text, greatest(1, length(text) div 2 - {EXCERPT // 2}), {EXCERPT}) excerpt")
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= EXCERPTS)
        .orderBy("lang", "place")
        .collect()
    )
    found: dict[str, list[str]] = {}
    for row in rows:
        found.setdefault(row["lang"], []).append(row["excerpt"])
    return {lang: _letters(" ".join(excerpts)) for lang, excerpts in found.items()}


class _Classifier:
    def __init__(self, dictionaries: dict[str, bytes]) -> None:
        self.compressors = {}
        for lang, content in sorted(dictionaries.items()):
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=LEVEL)
            self.compressors[lang] = zstandard.ZstdCompressor(
                dict_data=dictionary, write_content_size=False, write_checksum=False, write_dict_id=False
            )

    def __call__(self, text: str | None) -> tuple[str, float, bool]:
        """The language, a score, and whether it is certain.

        The score is how a code shorter by one byte, twice as likely, weighs against all others.
        """
        if not text or not self.compressors or not _LETTER.search(text):
            return UNDETERMINED, 0.0, False
        data = _letters(text)
        blocks = [data[k : k + BLOCK] for k in range(0, len(data), BLOCK)]
        of_blocks = {lang: [len(c.compress(b)) for b in blocks] for lang, c in self.compressors.items()}
        sizes = {lang: sum(found) for lang, found in of_blocks.items()}
        best = min(sizes, key=sizes.__getitem__)
        score = 1 / sum(2.0 ** max(sizes[best] - size, -60) for size in sizes.values())
        others = [size for lang, size in sizes.items() if lang != best]
        leads = not others or min(others) - sizes[best] >= LEAST_LEAD * sizes[best]
        own = sum(len(b) for b, *found in zip(blocks, of_blocks[best], *of_blocks.values(), strict=True) if found[0] <= FOREIGN * min(found))
        return best, score, score >= CERTAIN and leads and own >= LEAST_SHARE * len(data)


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """Adds ``lang_pred``, ``score`` (0 to 1) and ``certain`` to documents; their other columns stay.

    The language is the one whose dictionary compresses the whole ``text`` to the fewest bytes, ties
    to the first by name. It is certain if it weighs more than all others, leads the next by
    enough of the compressed size, and is the best for most of the text. Texts that are null or hold no letter are ``und`` with a
    score of 0. Columns of these three names are replaced; repeated rows stay. An empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        classify = _Classifier(shared.value)
        for texts in batches:
            yield pd.DataFrame([classify(t) for t in texts], columns=["lang", "score", "certain"])

    guess = F.pandas_udf(run, "lang string, score double, certain boolean")
    plain = docs.drop("lang_pred", "score", "certain")
    return (
        plain.withColumn("__guess", guess(F.col("text")))
        .withColumns({"lang_pred": F.col("__guess.lang"), "score": F.col("__guess.score"), "certain": F.col("__guess.certain")})
        .drop("__guess")
    )
