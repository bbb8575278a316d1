"""Replaying all stored topics into one table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.session import new_run_dir
from skyledger.sources.replay import replay_topics

#: Tables of stored topic records, with the name of their time column.
TOPIC_TABLES = {"cdc_records": "record_ts", "stream_records": "rowtime", "log_records": "record_ts"}
_COLUMNS = "source string, topic string, partition int, offset long, record_ts timestamp, key string, value string"


def log_replay(spark: SparkSession, base_dir: str, root: str | None = None, **options) -> DataFrame:
    """Every record of every topic, byte for byte, tombstones and damaged records included.

    The topics of each table are replayed as a stream into ``root``; a rerun with the same
    ``root`` goes on at the next offset. ``options`` are those of ``replay_topics``."""
    root = root or new_run_dir(spark, "log_replay")
    for table, time in TOPIC_TABLES.items():
        records = replay_topics(spark, f"{base_dir.rstrip('/')}/{table}.parquet", time=time, **options)
        query = (
            records.withColumnRenamed(time, "record_ts").writeStream.format("parquet").option("path", f"{root}/{table}")
            .option("checkpointLocation", f"{root}/_checkpoints/{table}").trigger(availableNow=True).start()
        )
        query.awaitTermination()
    parts = [spark.read.schema(_COLUMNS.partition(", ")[2]).parquet(f"{root}/{table}").withColumn("source", F.lit(table)) for table in TOPIC_TABLES]
    return reduce(DataFrame.unionByName, parts).select(*[c.split()[0] for c in _COLUMNS.split(", ")])


# ---------------------------------------------------------------- reference SQL (DuckDB)

LOG_REPLAY_SQL = "\nUNION ALL\n".join(
    f"""SELECT DISTINCT ON (topic, "partition", "offset") '{table}' AS source, topic, "partition", "offset", {time} AS record_ts, key, value
FROM {table}""" for table, time in TOPIC_TABLES.items())
