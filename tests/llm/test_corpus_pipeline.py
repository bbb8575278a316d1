"""The corpus pipeline and its stages on a small corpus with odd rows.

All texts and the password here are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(6)
    words = [f"word{i}" for i in range(500)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    clean, question = {i: text(60) for i in range(20)}, text(15)
    changed = clean[3].split()
    changed[-1] = "other"
    extra = {20: None, 21: "", 22: "12 + 34", 23: clean[0], 24: " ".join(changed), 25: f"{text(20)} {question} {text(20)}",
             26: f"{text(30)} password = hunter2hunter2 {text(5)}"}
    return clean | extra, question


@pytest.fixture
def folder(spark, corpus, tmp_path):
    texts, question = corpus
    rows = [(i, t, None if i % 5 == 0 else "en", ["a", "b", None][i % 3], len(t or "")) for i, t in texts.items()]
    rows += [rows[7], rows[7]]  # a row that repeats
    spark.createDataFrame(rows, DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, question), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_pipeline_keeps_clean_documents_once(spark, folder):
    mixed = corpus_pipeline.run(spark, folder).collect()
    assert sorted(r.doc_id for r in mixed) == [*range(20), 26]
    assert all(0 <= r.taken <= 2 * r["size"] for r in mixed)


def test_stages_keep_the_columns_and_take_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
    redacted = corpus_pipeline.redact_secrets(spark, docs.where("doc_id = 26"), folder).first()
    assert "hunter2" not in redacted.text and redacted.n_chars == len(redacted.text)


def test_texts_without_language_labels_stay(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_languages(spark, docs, folder)
    assert {r.doc_id for r in kept.collect()} == {*range(20), 23, 24, 25, 26}


def test_documents_in_other_languages_go(spark):
    rng, parts = random.Random(9), {"en": ["kra", "lom", "dit"], "xx": ["éta", "ogi", "ube"]}
    rows = [(i, " ".join("".join(rng.choices(parts[lang], k=2)) for _ in range(40)), lang) for i in range(400) for lang in (["en", "xx"][i % 2],)]
    kept = corpus_pipeline.keep_languages(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "").collect()
    assert {r.doc_id for r in kept} == set(range(0, 400, 2))


def test_redaction_needs_no_length_column(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").drop("n_chars")
    assert corpus_pipeline.redact_secrets(spark, docs, folder).columns == docs.columns


def test_rows_without_an_id_stay(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id < 20")
    nameless = docs.where("doc_id in (4, 5)").withColumn("doc_id", F.lit(None).cast("long"))
    kept = corpus_pipeline.drop_near_duplicates(spark, docs.where("doc_id not in (4, 5)").union(nameless), folder)
    assert kept.count() == 20 and kept.where("doc_id is null").count() == 2


def test_empty_corpus(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
