"""Corpus jobs over the tables of a folder: each applies one operator to a whole table."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelcast.llm.language import identify_languages, learn_languages
from barrelcast.llm.licenses import find_licenses
from barrelcast.llm.near_documents import near_duplicate_groups
from barrelcast.llm.near_vectors import near_vector_groups
from barrelcast.llm.nearest import is_finite, nearest
from barrelcast.llm.packing import pack
from barrelcast.llm.passages import find_passages
from barrelcast.llm.pieces import encode_pieces
from barrelcast.llm.shipping import share_code
from barrelcast.llm.staging import staged
from barrelcast.llm.token_counts import count_tokens
from barrelcast.llm.toxicity import learn_toxicity, score_toxicity
from barrelcast.llm.warc import read_archives, write_archives
from barrelcast.session import checkpoint_root
from barrelcast.sources.tables import read_table

#: Score from which a document counts as toxic.
TOXIC = 0.7


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    share_code(spark)
    return read_table(spark, tables_dir, name)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """A third of the documents, which models don't learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def run_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of every document."""
    return find_licenses(_table(spark, tables_dir, "documents"))


def run_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from the documents that aren't held out."""
    docs = _table(spark, tables_dir, "documents")
    found = identify_languages(docs.select("doc_id", "text"), learn_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "certain")


def run_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, with a checksum of each piece's ids."""
    pieces = pack(_table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
    checked = pieces.withColumn("ids_crc32", F.crc32("ids"))
    return checked.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def run_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document."""
    return count_tokens(_table(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json"))


def run_nearest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding, on components in units of 1/256."""
    embeddings = _table(spark, tables_dir, "embeddings").where(is_finite("embedding"))
    vectors = embeddings.selectExpr("vec_id", "transform(embedding, x -> floor(256 * double(x))) vector")
    return nearest(vectors, F.col("vec_id") % 50 == 0)


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled documents that aren't held out."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    model = learn_toxicity(docs, read_table(spark, tables_dir, "labels").where(~held_out()))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"),
        "toxic_sentences",
    )


def run_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether decoding them gives the text back."""
    model = tokenizer_path("piece_bpe_32k.model")
    encoded = encode_pieces(_table(spark, tables_dir, "documents"), model)
    return encoded.selectExpr("doc_id", "cast(size(ids) as bigint) n_ids", "ids", "round_trip")


def run_near_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their four-word shingles."""
    return near_duplicate_groups(_table(spark, tables_dir, "documents"), words=4)


def run_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to archives in the checkpoint folder and read back."""
    folder = f"{checkpoint_root(spark)}/barrelcast/archives/{uuid.uuid4().hex}"
    archives = staged(write_archives(_table(spark, tables_dir, "pages"), folder), "archives")
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def run_near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of at least 0.93."""
    return near_vector_groups(_table(spark, tables_dir, "embeddings"))


def run_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold ten consecutive words of a benchmark item, with a digest of the items' ids."""
    found = find_passages(_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform(F.filter("matches", lambda m: m["exact"]), lambda m: m["item_id"])))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "n_near",
    )
