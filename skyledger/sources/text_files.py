"""Text files as numbered lines.

Large files are read in ranges by many tasks. A range knows how many lines it holds but
not how many come before, so the ranges' counts are added up first: one small row per range.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(file, line_no, line) of every text file in ``folder``.

    ``file`` is the name without folders and ``line_no`` counts from 1, blank lines
    included. Lines end with a line feed, a carriage return or both together; the ending
    and a byte-order mark at the start of the file are dropped, all else is kept."""
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))  # Spark escapes names, but no plus sign
    lines = spark.read.text(folder).select(
        F.col("_metadata.file_path").alias("path"), name.alias("file"),
        F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"),
    )
    ranges = lines.groupBy("path", "start").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("path", "start", "first", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"))
    return lines.join(ranges, ["path", "start"]).select("file", (F.col("before") + F.col("at") - F.col("first") + 1).alias("line_no"), "line")


def write_lines(lines: DataFrame, folder: str) -> None:
    """Write (file, line_no, line) rows as UTF-8 text files named ``file`` into the new folder
    ``folder``, each line followed by a line feed. One task writes a file."""
    spark = lines.sparkSession
    ordered = lines.repartition("file").sortWithinPartitions("file", "line_no")
    ordered.select("file", "line").write.partitionBy("file").option("maxRecordsPerFile", 0).text(f"{folder}/_written")
    # Spark names its files itself; they get their own names once they are complete.
    hadoop = spark._jvm.org.apache.hadoop.fs
    made = hadoop.Path(f"{folder}/_written")
    files = made.getFileSystem(spark._jsc.hadoopConfiguration())
    for named in files.listStatus(made):
        name = named.getPath().getName()
        if name.startswith("file="):
            for part in files.listStatus(named.getPath()):
                files.rename(part.getPath(), hadoop.Path(hadoop.Path(folder), unquote(name[5:])))
