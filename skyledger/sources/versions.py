"""Tables that change together, published as one version.

The tables of a version are written to a folder of their own, and one row in the
index ``<root>/index`` is written last. Readers take the newest version of the
index, so they see all tables of a version or none, and a run that stops halfway
leaves the version before it readable. The index also names the batch that made
each version, so that a batch sent again changes nothing. One writer at a time
may publish under a root.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_INDEX = "number long, batch string, path string"


def batch_name(batch: DataFrame) -> str:
    """A name made from the rows of ``batch``: equal rows give equal names, in any order."""
    row = F.to_json(F.struct(*sorted(batch.columns)), {"ignoreNullFields": "false"})
    sums = [F.sum(F.xxhash64(F.lit(seed), row).cast("decimal(38,0)")) for seed in (1, 2)]
    return "_".join(str(part) for part in batch.agg(F.count(F.lit(1)), *sums).first())


def version_path(spark: SparkSession, root: str, batch: str | None = None) -> str | None:
    """The folder of the newest complete version, or of the one that ``batch`` made; None without one."""
    try:
        index = spark.read.schema(_INDEX).parquet(f"{root}/index")
    except AnalysisException:  # nothing published yet
        return None
    found = (index if batch is None else index.where(F.col("batch") == batch)).orderBy(F.desc("number")).first()
    return found and found["path"]


def publish_version(spark: SparkSession, root: str, batch: str, tables: dict[str, DataFrame]) -> str:
    """Write ``tables`` as the next version and return its folder; a known ``batch`` writes nothing."""
    known = version_path(spark, root, batch)
    if known:
        return known
    path = f"{root}/tables/{uuid.uuid4().hex}"
    for name, table in tables.items():
        table.write.parquet(f"{path}/{name}")
    number = 1 + (spark.read.schema(_INDEX).parquet(f"{root}/index").count() if version_path(spark, root) else 0)
    spark.createDataFrame([(number, batch, path)], _INDEX).coalesce(1).write.mode("append").parquet(f"{root}/index")
    return path
