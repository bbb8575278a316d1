"""Comparing a published event log with the changes it was made from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.plans.changelog import PUBLISH_CHANGE_LOG_SQL, change_log
from skyledger.plans.ingest import publish_records
from skyledger.sources.tables import read_table

_RECORD = ["topic", "key", "value"]
_TOPICS = ("ledger.client", "ledger.flight", "ledger.booking")


def count_differences(captured: DataFrame, published: DataFrame) -> DataFrame:
    """Records (topic, key, value) that the two sides do not hold equally often, with both counts.

    Nulls are equal to each other. Repeats are added up before the shuffle, so a record
    sent very often costs one row per task."""
    sides = captured.select(*_RECORD, F.lit(1).alias("c"), F.lit(0).alias("p")).unionByName(
        published.select(*_RECORD, F.lit(0).alias("c"), F.lit(1).alias("p")))
    return sides.groupBy(*_RECORD).agg(F.sum("c").alias("captured"), F.sum("p").alias("published")).where("captured != published")


def verify_published_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records that the event log lacks, has too often or holds damaged, by the captured changes.

    A damaged record gives two rows: the one expected and the one found."""
    found = read_table(spark, base_dir, "log_records").where(F.col("topic").isin(*_TOPICS))
    return count_differences(publish_records(change_log(spark, base_dir)), found)


# ---------------------------------------------------------------- reference SQL (DuckDB)

VERIFY_PUBLISHED_LOG_SQL = f"""
WITH expected AS (SELECT topic, key, value, count(*) AS n FROM ({PUBLISH_CHANGE_LOG_SQL}) GROUP BY ALL),
found AS (SELECT topic, key, value, count(*) AS n FROM log_records
          WHERE topic IN ('ledger.client', 'ledger.flight', 'ledger.booking') GROUP BY ALL)
SELECT coalesce(e.topic, f.topic) AS topic, coalesce(e.key, f.key) AS key, coalesce(e.value, f.value) AS value,
       coalesce(e.n, 0) AS captured, coalesce(f.n, 0) AS published
FROM expected e FULL JOIN found f
  ON e.topic = f.topic AND e.key IS NOT DISTINCT FROM f.key AND e.value IS NOT DISTINCT FROM f.value
WHERE coalesce(e.n, 0) <> coalesce(f.n, 0)
"""
