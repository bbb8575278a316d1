"""Tables updated in place: parts of a log in any order, untouched buckets, and a stop halfway."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skyledger.plans import changelog
from skyledger.schemas import ENTITY_COLUMNS
from skyledger.sources.buckets import BucketedTable
from skyledger.sources.tables import read_table
from tests.compare import data_dir, normalized_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merging_in_parts_equals_merging_at_once(spark, tmp_root, folder):
    """The later half of the records comes first, and a third part repeats some of both."""
    records = read_table(spark, data_dir(folder), "cdc_records")
    half = records.approxQuantile("offset", [0.5], 0.0)[0]
    changelog.merge_into_current_tables(spark, f"{tmp_root}/once", records)
    for part in (F.col("offset") >= half, F.col("offset") < half, F.col("offset") % 3 == 0):
        changelog.merge_into_current_tables(spark, f"{tmp_root}/parts", records.where(part))
    for entity in ENTITY_COLUMNS:
        once, parts = (normalized_rows(changelog.current_table(spark, f"{tmp_root}/{name}", entity).toPandas()) for name in ("once", "parts"))
        assert once == parts != []


def test_only_touched_buckets_are_rewritten(spark, tmp_root):
    table = BucketedTable(spark, tmp_root, ["id"], buckets=8)
    newest = lambda rows: rows.groupBy("id").agg(F.max("v").alias("v"))
    assert table.rows() is None
    assert table.update(spark.createDataFrame([], "id long, v long"), newest) == [] and table.rows().count() == 0
    assert len(table.update(spark.range(100).select("id", F.lit(1).cast("long").alias("v")), newest)) == 8
    before = set(table.rows().inputFiles())
    change = spark.createDataFrame([(5, 9), (None, 3)], "id long, v long")
    touched = table.update(change, newest)
    after = set(table.rows().inputFiles())
    assert 1 <= len(touched) <= 2 and len(before & after) >= 6
    assert {r.id: r.v for r in table.rows().collect()} == {**dict.fromkeys(range(100), 1), 5: 9, None: 3}
    assert len(table.rows(having=change).inputFiles()) <= 2 and table.rows(having=change).where("id = 5").count() == 1
    with pytest.raises(Exception, match="stopped"):
        table.update(change, lambda rows: rows.withColumn("v", F.raise_error(F.lit("stopped")).cast("long")))
    assert set(table.rows().inputFiles()) == after
