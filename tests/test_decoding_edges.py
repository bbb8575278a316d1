"""Odd lines, high record offsets and empty exports."""

from __future__ import annotations

import os

from skyledger.operators.asof import asof_latest
from skyledger.plans import changelog
from skyledger.sources.cdc import unique_records
from skyledger.sources.imports import airports_from_lines
from tests.compare import data_dir


def test_fields_before_a_carriage_return(spark):
    lines = spark.createDataFrame([("airports.csv", 1, "Foo,ABC,,\r"), ("airports.csv", 2, "Foo,,\r"), ("airports.csv", 3, "Foo,,")], "file string, line_no long, line string")
    assert [(r.line_no, r.iata_code) for r in airports_from_lines(lines).orderBy("line_no").collect()] == [(1, "ABC"), (2, "")]


def test_any_offset_can_be_deduplicated(spark):
    top = (1 << 63) - 1
    records = spark.createDataFrame([("t", 3, top, "k", "v"), ("t", 4, 0, "k", "v"), ("t", 0, 1 << 41, "k", "w")], "topic string, partition int, offset long, key string, value string")
    assert sorted(tuple(r) for r in unique_records(records).collect()) == [("t", 0, 1 << 41, "k", "w"), ("t", 3, top, "k", "v")]


def test_history_of_an_empty_export(spark, tmp_root):
    spark.read.parquet(os.path.join(data_dir("sf0.001"), "cdc_records.parquet")).limit(0).write.parquet(f"{tmp_root}/cdc_records.parquet")
    assert changelog.client_version_history(spark, tmp_root).count() == 0
    assert changelog.cdc_ingest(spark, tmp_root).count() == 0


def test_null_keys_match_nothing(spark):
    left = spark.createDataFrame([(None, 5), (1, 5)], "k long, t long")
    right = spark.createDataFrame([(None, 4, "x"), (1, 4, "y")], "k long, t long, v string")
    found = asof_latest(left, right, key="k", order=["t"], carry=["v"])
    assert {r.k: r._asof_v for r in found.collect()} == {None: None, 1: "y"}


def test_written_quarantine_equals_the_faults_of_the_export(spark, tmp_root):
    base = data_dir("odd")
    changelog.cdc_ingest(spark, base, target=f"{tmp_root}/records")
    written = sorted(tuple(r) for r in changelog.stored_quarantine(spark, f"{tmp_root}/records").collect())
    assert written == sorted(tuple(r) for r in changelog.cdc_quarantine(spark, base).collect()) != []
