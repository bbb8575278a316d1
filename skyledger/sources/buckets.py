"""Tables that are updated in place, by key.

Rows lie in buckets by the hash of their key. An update reads and rewrites only the buckets
that hold one of its keys; the others keep their files. A version of the table is one
small index file that names the folder of every bucket. It is written last, so readers
see an update whole or not at all, and an update that stopped halfway can be repeated.
One writer at a time may update a table.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.session import work_root


class BucketedTable:
    """A table under ``root`` with rows dealt to ``buckets`` by ``keys``, apart for each value of ``part``."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], part: str | None = None, buckets: int = 32):
        self.spark, self.root, self.keys, self.part, self.buckets = spark, root.rstrip("/"), list(keys), part, buckets

    def _bucket(self) -> Column:
        number = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("string")
        return F.concat_ws("-", self.part, number) if self.part else number

    def _index(self) -> tuple[int, T.StructType | None, dict[str, str]]:
        """The newest version's number, the columns, and the folder of each bucket."""
        try:
            files = self.spark.read.parquet(f"{self.root}/index").inputFiles()
        except AnalysisException:  # nothing stored yet
            return 0, None, {}
        number = max(int(re.search(r"version=(\d+)", f)[1]) for f in files)
        row = self.spark.read.parquet(f"{self.root}/index/version={number}").first()
        return number, T.StructType.fromJson(json.loads(row["columns"])), row["folders"]

    def rows(self, part: str | None = None, having: DataFrame | None = None) -> DataFrame | None:
        """The stored rows: all, those of one ``part``, or the buckets that hold the keys of ``having``;
        None before the first update."""
        _, columns, folders = self._index()
        if columns is None:
            return None
        if having is not None:
            asked = {r[0] for r in having.select(self._bucket()).distinct().collect()}
            folders = {b: f for b, f in folders.items() if b in asked}
        paths = [f for b, f in folders.items() if part is None or b.rpartition("-")[0] == part]
        return self.spark.read.schema(columns).parquet(*paths) if paths else self.spark.createDataFrame([], columns)

    def update(self, changes: DataFrame, fold: Callable[[DataFrame], DataFrame]) -> list[str]:
        """Bring the table up to date with ``changes`` and return the names of the rewritten buckets.

        ``fold`` gets the stored rows of those buckets together with the changes, and returns
        what to store: columns may be added, and key columns must stay. It should give the
        same rows when the same changes come again."""
        work_root(self.spark)  # makes sure a shared checkpoint folder is set
        fresh = changes.checkpoint()  # made once, read for the buckets and for the rows
        number, _, folders = self._index()
        touched = sorted(r[0] for r in fresh.select(self._bucket()).distinct().collect())
        stored = [folders[b] for b in touched if b in folders]
        both = self.spark.read.schema(fresh.schema).parquet(*stored).unionByName(fresh) if stored else fresh
        folded = fold(both)
        path = f"{self.root}/data/{uuid.uuid4().hex}"
        if touched:
            folded.withColumn("bucket", self._bucket()).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(path)
        if touched or not number:
            folders = {**folders, **{b: f"{path}/bucket={b}" for b in touched}}
            index = self.spark.createDataFrame([(folded.schema.json(), folders)], "columns string, folders map<string, string>")
            index.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/index/version={number + 1}")
        return touched
