"""The corpus pipeline on odd documents. All texts and labels are made up."""

import random

import pytest

import corpus_pipeline
from barrelcast.llm.staging import staged

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, certain string, toxicity string, `a.b` int"
LETTERS = {"aa": "aeio", "bb": "ukrz"}


def sentence(rng, lang, n=12):
    return " ".join("".join(rng.choice(LETTERS[lang] + "tnsl") for _ in range(rng.randrange(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(8)
    rows = [(k, ". ".join(sentence(rng, lang) for _ in range(8)), lang) for k in range(240) for lang in [rng.choice("ab") * 2]]
    rows = [(k, f"{text}. you blorpish {sentence(rng, lang)}" if k % 4 == 0 else text, lang) for k, text, lang in rows]
    rows += [(300, rows[1][1], rows[1][2]), (301, None, None), (302, "", "aa"), (303, "12 34", None), (None, rows[2][1], "aa")]
    rows += [(304, ". ".join(sentence(rng, "bb") for _ in range(20000)), "bb"), (5, rows[5][1], rows[5][2])]
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(*r, "s", 1, "own", "own", "own", 7) for r in rows], SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(240)], "doc_id bigint, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_clean_documents_and_their_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        schema = docs.schema
        docs = staged(stage(spark, docs, folder), name)
        assert docs.schema == schema
        rows = docs.collect()
        assert all((r.score, r.certain, r.toxicity, r["a.b"]) == ("own", "own", "own", 7) for r in rows)
        kept[name] = [r.doc_id for r in rows]
    clean = {k for k in range(240) if k % 4}
    assert set(kept["toxicity"]) == clean | {300, 301, 302, 303, 304, None}
    assert set(kept["language"]) == clean | {300, 304, None}
    assert set(kept["near-duplicates"]) == clean | {304, None}
    packed = corpus_pipeline.pack_documents(spark, docs, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} >= clean | {304}


def test_pipeline_of_no_documents(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
