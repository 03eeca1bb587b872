"""Licences, languages, toxicity and archives."""

import random
import re

import pytest
from pyspark.sql import functions as F

from barrelcast.llm import warc
from barrelcast.llm.jobs import run_toxicity
from barrelcast.llm.language import identify_languages, learn_languages
from barrelcast.llm.licenses import BASE, find_licenses
from barrelcast.llm.toxicity import fit, learn_toxicity, score_text, score_toxicity
from barrelcast.sources.tables import read_table

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def test_licences_match_a_plain_search(documents):
    texts = [
        None, "", "...", "Released under the MIT License.", "UNDER THE-MIT\nlicense under the mit license",
        "under the mit the mit license", "Apache License, Version 2.0; cc by-nc cc by nc", "Apache License Version 20",
        "é under the mit licenseé", "Licensed under the GNU General Public License, version 3.", "ccé by nc", "nc cc by", "İ K cc by nc",
    ]
    for row in find_licenses(documents(enumerate(texts))).collect():
        words = WORD.findall("".join(c.lower() if c.isascii() else c for c in texts[row.doc_id] or ""))
        places = [(k, n.label) for n in BASE for p in [n.phrase.split()] for k in range(len(words)) if words[k : k + len(p)] == p]
        starts = [k for k, _ in places]
        assert (row.n_words, row.n_base) == (len(words), len(places)), texts[row.doc_id]
        assert (row.first_word, row.last_word) == ((min(starts), max(starts)) if starts else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(",")) and 0 <= row.score <= 1
        assert (row.labels == "gpl-3") == (row.doc_id == 9)
    assert find_licenses(documents([])).count() == 0


def test_language_of_held_out_documents(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    held_out = F.col("doc_id") % 3 == 0
    found = identify_languages(docs.where(held_out), learn_languages(docs.where(~held_out)))
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.95
    assert found.where("certain").count() > 0.97 * found.count()


def test_mixed_and_random_texts_are_uncertain(spark, sf001):
    """Texts made up of pieces in every language, and of random letters."""
    docs = read_table(spark, sf001, "documents").where("length(text) > 2000")
    known = learn_languages(docs)
    pieces = {r.lang: r.text[:1500] for r in docs.where("lang is not null").orderBy("doc_id").collect()}
    rng = random.Random(2)
    noise = [" ".join("".join(chr(rng.randrange(97, 123)) for _ in range(rng.randrange(2, 9))) for _ in range(n)) for n in (300, 3000)]
    texts = [*noise, " ".join(pieces.values()), *pieces.values()]
    found = identify_languages(spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string"), known).orderBy("doc_id").collect()
    assert [r.certain for r in found] == [False] * 3 + [True] * len(pieces)


def test_language_of_odd_texts(documents):
    known = {"aa": b"la le li lo lu " * 50, "bb": b"kra kre kri kro kru " * 50}
    found = identify_languages(documents([(1, None), (2, ""), (3, "12 !? ²"), (4, "kro kra" * 999), (5, "la")]), known)
    rows = {r.doc_id: r for r in found.collect()}
    assert [rows[i].lang_pred for i in (1, 2, 3, 4)] == ["und", "und", "und", "bb"]
    assert not rows[1].certain and rows[4].certain and 0 <= rows[5].score <= 1
    assert identify_languages(documents([(1, "text")]), {}).first().lang_pred == "und"
    assert identify_languages(documents([]), known).count() == 0


def test_toxicity_is_learnt_from_documents_and_located(spark, documents):
    """The texts and the insult are made up."""
    rng = random.Random(3)
    texts, toxic = [], []
    for k in range(400):
        sentences = [" ".join(f"w{rng.choice('abcdefgh')}{'xyz'[rng.randrange(3)]}" for _ in range(6)) for _ in range(rng.randrange(1, 20))]
        if k % 5 == 0:
            sentences.insert(rng.randrange(len(sentences) + 1), f"you BLORP {rng.choice(sentences)}")
        texts.append(". ".join(sentences))
        toxic.append(int(k % 5 == 0))
    labels = spark.createDataFrame([*enumerate(toxic), (None, 1), (3, None)], "doc_id bigint, toxic int")
    model = learn_toxicity(documents(enumerate(texts[:300])), labels)
    for row in score_toxicity(documents([*enumerate(texts), (900, None), (901, "")]), model).collect():
        bad = row.doc_id < 900 and toxic[row.doc_id] == 1
        assert (row.toxicity >= 0.7) == bad and 0 <= row.toxicity <= 1
        assert ["BLORP" in texts[row.doc_id][s.start : s.end] for s in row.toxic_sentences] == [True] * bad
    assert learn_toxicity(documents([]), labels)[0] == {}


def test_file_headers_name_their_gpl_version(documents):
    header = (
        "# it under the terms of the GNU General Public License as published by\n"
        "# the Free Software Foundation{} version {} of the License, or\n# (at your option) any later version."
    )
    cases = [(", either", 3), ("; either", 2), (",", 3), (";", 2)]
    found = find_licenses(documents((k, header.format(*case)) for k, case in enumerate(cases))).collect()
    assert {row.doc_id: (row.labels, row.score) for row in found} == {k: (f"gpl-{v}", 1.0) for k, (_, v) in enumerate(cases)}


@pytest.mark.parametrize("text", ["“idiot”", "¡Idiot!", "an idiot…", "«idiot»", "(idiot)"])
def test_insults_are_found_beside_any_mark(text):
    """The texts are made up."""
    names = [a + b for a in "bcdfghklmn" for b in "aeiouvwxyz"]
    model = fit([f"{name} {'friend' if k % 5 else 'idiot'}" for k, name in enumerate(names)], [int(k % 5 == 0) for k in range(100)])
    assert score_text(text, *model)[0] >= 0.7 and score_text(text.replace("diot", "dea"), *model)[0] == 0


def test_rare_insults_are_told_by_what_they_share():
    """The texts are made up; every insult occurs once."""
    names = [a + b for a in "bcdfghklmn" for b in "aeiouvwxyz"]
    model = fit([f"{name} {name if k % 5 else 'grumpf' + name}" for k, name in enumerate(names)], [int(k % 5 == 0) for k in range(100)])
    assert score_text("so Grumpfelig", *model)[0] >= 0.7 and score_text("so grum", *model)[0] == 0


def test_toxic_documents_are_found_in_every_language(spark, sf01):
    """On documents that the model didn't learn from."""
    truth = read_table(spark, sf01, "labels").join(read_table(spark, sf01, "documents"), "doc_id").where("toxic in (0, 1)")
    found = run_toxicity(spark, sf01).where("held_out").join(truth.select("doc_id", "lang", "toxic"), "doc_id")
    rates = found.groupBy("lang", "toxic").agg(F.avg("predicted").alias("rate"), F.sum("predicted").alias("n"), F.count("*").alias("of"))
    for row in rates.collect():
        assert row.rate >= 0.5 if row.toxic else row.rate <= 0.01, row


def test_many_ranges_are_read_by_many_tasks(spark):
    """The ranges of one archive of 400 GB; none of it is read."""
    archives = spark.createDataFrame([("/none.warc.gz", 400 * 2**30)], "path string, bytes bigint")
    assert warc.read_archives(archives)._jdf.queryExecution().toRdd().getNumPartitions() >= 6000


def test_records_of_other_tools_have_no_page_id():
    fields = {"warc-type": "response", "warc-record-id": "<urn:uuid:0c7b0a52-7b5c-4a5e-9d2f-123456789012>"}
    assert warc._row(fields, b"HTTP/1.1 200 OK\r\n\r\nx")[0] is None


@pytest.mark.parametrize("size", [4 * 2**20, 700])
def test_archives_give_every_page_back(spark, tmp_path, monkeypatch, size):
    """Made-up pages: noise that doesn't compress, repeats, odd urls, and text that looks like a record."""
    monkeypatch.setattr(warc, "RANGE", size)
    rng = random.Random(6)
    pages = [(k, f"http://h/{k}", "".join(chr(rng.randrange(32, 1000)) for _ in range(rng.randrange(3000)))) for k in range(60)]
    pages += [(100, None, None), (101, "a b\r\nc", ""), (102, "u", pages[5][2]), (-7, "u", pages[5][2]), (103, "u", "WARC/1.1\r\n\r\n\x1f")]
    frame = spark.createDataFrame([*pages, (None, "u", "x")], "page_id bigint, url string, html string").repartition(3)
    archives = spark.createDataFrame(warc.write_archives(frame, str(tmp_path)).collect(), "path string, bytes bigint")
    first = {}
    for page_id, _, html in sorted(pages, key=lambda p: p[0]):
        first.setdefault(html or "", page_id)
    rows = warc.read_archives(archives).collect()
    assert sorted(r.page_id for r in rows) == sorted(p[0] for p in pages)
    html = {page_id: (text or "") for page_id, _, text in pages}
    for r in rows:
        payload, original = html[r.page_id].encode(), first[html[r.page_id]]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), warc.digest(payload))
        assert (r.record_type, r.refers_to) == (("response", None) if original == r.page_id else ("revisit", original))
        assert r.payload == (bytearray(payload) if original == r.page_id else None)
    assert warc.read_archives(warc.write_archives(frame.limit(0), str(tmp_path))).count() == 0
