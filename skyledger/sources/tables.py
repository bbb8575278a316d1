"""Reading the stored tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as parquet under ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_table_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None,
                      path: str | None = None) -> DataFrame:
    """Read table ``name`` of ``base_dir`` (or the folder ``path``) as a file stream from the
    earliest file. The schema is taken from the stored table, never inferred per file."""
    location = path or f"{base_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(location).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A glob lets the stream read a table stored as one file as well as a folder of files.
    return reader.parquet(location[:-1] + "[" + location[-1] + "]")
