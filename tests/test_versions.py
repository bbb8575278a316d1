"""Tables published together: retries change nothing, and a stop halfway leaves the old version readable."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skyledger.plans import commands
from skyledger.sources.versions import batch_name, publish_version, version_path
from tests.compare import data_dir, normalized_rows


def test_a_stop_between_two_writes_leaves_the_old_version(spark, tmp_root):
    rows = spark.range(3)
    old = publish_version(spark, tmp_root, "a", {"x": rows, "y": rows})
    broken = rows.select(F.raise_error(F.lit("stopped")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        publish_version(spark, tmp_root, "b", {"x": spark.range(5), "y": broken})
    assert version_path(spark, tmp_root) == old
    new = publish_version(spark, tmp_root, "b", {"x": spark.range(5), "y": rows})
    assert version_path(spark, tmp_root) == new != old
    assert publish_version(spark, tmp_root, "a", {"x": broken}) == old
    assert version_path(spark, tmp_root) == new


def test_batch_names_follow_the_rows(spark):
    def name(*rows):
        return batch_name(spark.createDataFrame(rows, "a string, b string"))

    assert name(("x", None), ("y", "z")) == name(("y", "z"), ("x", None))
    assert len({name(("x", None)), name((None, "x")), name(("x", None), ("x", None))}) == 3


def test_deleting_flights_again_changes_nothing(spark, tmp_root):
    base = data_dir("sf0.001")
    first = normalized_rows(commands.delete_flights_cascade(spark, base, tmp_root).toPandas())
    path = version_path(spark, tmp_root)
    assert normalized_rows(commands.delete_flights_cascade(spark, base, tmp_root).toPandas()) == first
    assert version_path(spark, tmp_root) == path
    flights, bookings = spark.read.parquet(f"{path}/flight"), spark.read.parquet(f"{path}/booking")
    deleted = spark.read.parquet(f"{path}/events").where("entity = 'Flight'")
    assert flights.join(deleted, flights["id"] == deleted["flight_id"]).isEmpty()
    assert bookings.join(deleted, "flight_id").isEmpty()


def test_a_command_batch_is_published_once(spark, tmp_root):
    base = data_dir("sf0.001")
    decided = commands.apply_command_batch(spark, base, tmp_root)
    path = version_path(spark, tmp_root)
    assert normalized_rows(commands.apply_command_batch(spark, base, tmp_root).toPandas()) == normalized_rows(decided.toPandas())
    assert version_path(spark, tmp_root) == path
    flights, bookings = spark.read.parquet(f"{path}/flight"), spark.read.parquet(f"{path}/booking")
    assert bookings.join(flights, bookings["flight_id"] == flights["id"], "left_anti").isEmpty()
    assert spark.read.parquet(f"{path}/rejected").count() == decided.where("not accepted").count() > 0
