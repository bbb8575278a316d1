"""Topics replayed from their stored records, as a streaming source.

The source keeps the next offset of every topic partition in the query's checkpoint, so a
query that stops goes on at exactly the next record. Which file holds which offsets is
found by one Spark job over three columns; tasks then read ranges of offsets, however
large a topic partition is.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as pads
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from skyledger.session import new_run_dir

#: Records of one topic partition that a task reads at most.
RANGE_OFFSETS = 200_000
_Offsets = dict[str, dict[str, int]]  # topic -> partition -> offset


@dataclass
class OffsetRange(InputPartition):
    topic: str
    partition: int
    start: int
    end: int
    files: list[str]


class TopicReplay(DataSource):
    """Reads topics by offset; made by ``replay_topics``, which prepares its options."""

    @classmethod
    def name(cls) -> str:
        return "topic_replay"

    def schema(self) -> str:
        return f"topic string, partition int, offset long, `{self.options['time']}` timestamp, key string, value string"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _Reader(self.options)


def _table(uri: str) -> pads.Dataset:
    store, path = FileSystem.from_uri(uri)
    return pads.dataset(path, format="parquet", filesystem=store)


class _Reader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]):
        self.index, self.time = options["index"], options["time"]
        self.first, self.until = json.loads(options["start"]), json.loads(options["until"])

    def _bounds(self) -> list[dict]:
        return _table(self.index).to_table().to_pylist()

    def initialOffset(self) -> _Offsets:
        return self.first

    def latestOffset(self) -> _Offsets:
        """One past the last stored offset of every topic partition, or the given end."""
        ends: _Offsets = {}
        for b in self._bounds():
            known, partition = ends.setdefault(b["topic"], {}), str(b["partition"])
            known[partition] = max(known.get(partition, 0), b["high"] + 1)
        for topic, limits in self.until.items():
            for partition, end in limits.items():
                if partition in ends.get(topic, {}):
                    ends[topic][partition] = min(ends[topic][partition], end)
        return ends

    def partitions(self, start: _Offsets, end: _Offsets) -> Sequence[OffsetRange]:
        bounds, ranges = self._bounds(), []
        for topic, ends in end.items():
            for partition, last in ends.items():
                own = [b for b in bounds if b["topic"] == topic and str(b["partition"]) == partition]
                first = max(start.get(topic, {}).get(partition, 0), min((b["low"] for b in own), default=last))
                for low in range(first, last, RANGE_OFFSETS):
                    high = min(low + RANGE_OFFSETS, last)
                    files = [b["file"] for b in own if b["low"] < high and b["high"] >= low]
                    if files:
                        ranges.append(OffsetRange(topic, int(partition), low, high, files))
        return ranges

    def read(self, part: OffsetRange) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(part.end - part.start, bool)  # a record may have been stored twice
        place = pc.field("offset")
        wanted = (pc.field("topic") == part.topic) & (pc.field("partition") == part.partition) & (place >= part.start) & (place < part.end)
        for file in part.files:
            for batch in _table(file).to_batches(columns=["topic", "partition", "offset", self.time, "key", "value"], filter=wanted):
                at = batch.column("offset").to_numpy() - part.start
                fresh = np.zeros(len(at), bool)
                fresh[np.unique(at, return_index=True)[1]] = True
                fresh &= ~seen[at]
                seen[at] = True
                times = batch.column(self.time).cast(pa.timestamp("us", "UTC"))
                yield batch.set_column(3, self.time, times).filter(pa.array(fresh))


def replay_topics(spark: SparkSession, folder: str, topics: Sequence[str] | None = None, start: _Offsets | None = None,
                  until: _Offsets | None = None, time: str = "record_ts") -> DataFrame:
    """A stream of the records stored in ``folder``: (topic, partition, offset, ``time``, key, value).

    It subscribes to ``topics``, by default all, and starts at the offsets in ``start``
    ({topic: {partition: offset}}), by default the earliest; a restarted query goes on where
    its checkpoint says. ``until`` ends the replay before the given offsets. Copies of
    one record (same topic, partition and offset) count once. Records stored after this
    call are seen by the next one."""
    stored = spark.read.parquet(folder).select(F.col("_metadata.file_path").alias("file"), "topic", "partition", "offset")
    if topics is not None:
        stored = stored.where(F.col("topic").isin(*topics))
    index = new_run_dir(spark, "topic_index")
    stored.groupBy("file", "topic", "partition").agg(F.min("offset").alias("low"), F.max("offset").alias("high")).write.parquet(index)
    spark.dataSource.register(TopicReplay)
    text = lambda offsets: json.dumps({t: {str(p): o for p, o in places.items()} for t, places in (offsets or {}).items()})
    place = spark._jvm.org.apache.hadoop.fs.Path(index)
    uri = place.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(place).toUri().toString()
    return spark.readStream.format("topic_replay").options(index=uri, time=time, start=text(start), until=text(until)).load()
