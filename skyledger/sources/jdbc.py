"""Relational database tables read and written through Spark's JDBC source.

Reads are split into parallel ranges of a numeric key, so each task fetches one
slice; writes append in batches, one connection per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_ranges(spark: SparkSession, url: str, table: str, key: str, lower: int, upper: int, partitions: int,
                properties: dict[str, str] | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Read ``table`` with ``partitions`` parallel queries over ``key`` in [lower, upper].

    Rows outside the bounds are still read (by the first and last slice); the
    bounds only decide how the key range is cut."""
    return (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", key)
        .option("lowerBound", str(lower))
        .option("upperBound", str(upper))
        .option("numPartitions", str(partitions))
        .option("fetchsize", str(fetch_size))
        .options(**(properties or {}))
        .load()
    )


def key_bounds(spark: SparkSession, url: str, table: str, key: str,
               properties: dict[str, str] | None = None) -> tuple[int, int]:
    """The smallest and largest ``key`` of ``table``, computed by the database."""
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.format("jdbc").option("url", url).option("dbtable", query).options(**(properties or {})).load().first()
    return int(row["LO"] if "LO" in row else row["lo"]), int(row["HI"] if "HI" in row else row["hi"])


def append_rows(rows: DataFrame, url: str, table: str, batch_size: int = 1_000, partitions: int | None = None,
                properties: dict[str, str] | None = None) -> None:
    """Append ``rows`` to ``table`` in batches of ``batch_size`` rows, ``partitions``
    connections at a time (default: the DataFrame's partitions)."""
    data = rows.coalesce(partitions) if partitions else rows
    (
        data.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .options(**(properties or {}))
        .mode("append")
        .save()
    )
