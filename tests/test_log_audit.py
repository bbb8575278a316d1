"""Differences between captured and published records. The records are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from skyledger.plans.changelog import change_log
from skyledger.plans.ingest import publish_records
from skyledger.plans.log_audit import count_differences
from tests.compare import data_dir

SCHEMA = "topic string, key string, value string"


def test_missing_extra_damaged_and_repeated_records(spark):
    same, often, rare, whole, damaged = ("t", "1", "c#1#a"), ("t", "2", "u#2#b"), ("t", "3", "d#3#c"), ("t", "4", "c#4#é"), ("t", "4", "c#4#e")
    gone, other_topic = ("t", None, None), ("s", "1", "c#1#a")
    captured = spark.createDataFrame([same, same, often, rare, rare, whole, gone], SCHEMA)
    published = spark.createDataFrame([same, same, often, often, often, rare, damaged, gone, other_topic], SCHEMA)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in count_differences(captured, published).collect()}
    assert found == {often: (1, 3), rare: (2, 1), whole: (1, 0), damaged: (0, 1), other_topic: (0, 1)}


def test_a_log_published_from_the_changes_has_no_differences(spark):
    records = publish_records(change_log(spark, data_dir("odd"))).checkpoint()
    assert records.count() > 0
    assert count_differences(records, records).isEmpty()
    lost = count_differences(records, records.where(F.lit(False)))
    assert lost.agg(F.sum("captured")).first()[0] == records.count()
