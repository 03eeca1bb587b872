"""From raw documents to packed training sequences: toxicity, language, near-duplicates, packing.

Each stage takes the documents that the one before it kept, and its result is written before the
next begins. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelcast.llm.jobs import TOXIC, held_out, tokenizer_path
from barrelcast.llm.language import identify_languages, learn_languages
from barrelcast.llm.near_documents import near_duplicate_groups
from barrelcast.llm.packing import pack
from barrelcast.llm.shipping import share_code
from barrelcast.llm.staging import staged
from barrelcast.llm.toxicity import learn_toxicity, score_toxicity
from barrelcast.sources.tables import read_table


def _beside(docs: DataFrame) -> DataFrame:
    """Documents as a ``row`` beside their id and text, so that no column of theirs meets an operator's."""
    return docs.select(F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row"), "doc_id", "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxicity limit; texts that are null or empty stay."""
    share_code(spark)
    model = learn_toxicity(docs, read_table(spark, sf_dir, "labels").where(~held_out()))
    return score_toxicity(_beside(docs), model).where(F.col("toxicity") < TOXIC).select("row.*")


def keep_certain_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is certain; texts without a letter go."""
    share_code(spark)
    found = identify_languages(_beside(docs), learn_languages(docs.where(~held_out())))
    return found.where("certain").select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest doc_id, of each group of near-duplicates.

    Rows that share a doc_id are one document. Rows without a doc_id stay.
    """
    share_code(spark)
    copies = near_duplicate_groups(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*(F.col(f"`{name}`") for name in docs.columns))


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token sequences, a row per piece of a document."""
    share_code(spark)
    return pack(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_certain_language),
    ("near-duplicates", keep_one_of_each),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
