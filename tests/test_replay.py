"""Replayed topics: stops and restarts at any offset, given starts, and jobs that read the replay."""

from __future__ import annotations

import os

import duckdb
import pytest

from skyledger.sources import replay as source
from skyledger.sources.replay import replay_topics
from skyledger.streaming import changelog, tables
from skyledger.streaming.replay import LOG_REPLAY_SQL, log_replay
from skyledger.plans.changelog import BOOKING_VERSION_HISTORY_SQL
from tests.compare import assert_same_rows, data_dir, duckdb_frame


def some_offsets(base: str, table: str, share: float) -> dict[str, dict[int, int]]:
    """An offset within every topic partition, ``share`` of the way through."""
    path, ends = os.path.join(base, f"{table}.parquet"), {}
    for topic, partition, low, high in duckdb.sql(f"SELECT topic, \"partition\", min(\"offset\"), max(\"offset\") FROM '{path}' GROUP BY ALL").fetchall():
        ends.setdefault(topic, {})[partition] = low + int(share * (high - low))
    return ends


def test_stops_and_restarts_lose_and_repeat_nothing(spark, tmp_root, monkeypatch):
    monkeypatch.setattr(source, "RANGE_OFFSETS", 997)
    base, stops = data_dir("odd"), {}
    for share in (0.3, 0.31):
        for table in ("cdc_records", "stream_records", "log_records"):
            stops |= some_offsets(base, table, share)
        assert 0 < log_replay(spark, base, tmp_root, until=stops).count()
    assert_same_rows(log_replay(spark, base, tmp_root), duckdb_frame(base, LOG_REPLAY_SQL))


def test_a_replay_starts_at_given_offsets(spark, tmp_root):
    base = data_dir("sf0.001")
    start = some_offsets(base, "stream_records", 0.5)
    topic = "air-bookings"
    rows = replay_topics(spark, f"{base}/stream_records.parquet", topics=[topic], start=start, time="rowtime")
    rows.writeStream.format("parquet").option("path", f"{tmp_root}/out").option("checkpointLocation", f"{tmp_root}/c").trigger(availableNow=True).start().awaitTermination()
    found = sorted((r.partition, r.offset) for r in spark.read.parquet(f"{tmp_root}/out").collect())
    expected = duckdb_frame(base, f"SELECT DISTINCT \"partition\", \"offset\" FROM stream_records WHERE topic = '{topic}'")
    assert found == sorted((p, o) for p, o in expected.itertuples(index=False, name=None) if o >= start[topic][p])


@pytest.mark.parametrize("job, table, time, sql", [
    (tables.stream_latest_table, "stream_records", "rowtime", tables.STREAM_LATEST_TABLE_SQL),
    (changelog.stream_history, "cdc_records", "record_ts", BOOKING_VERSION_HISTORY_SQL),
])
def test_streaming_jobs_read_a_replay(spark, tmp_root, job, table, time, sql):
    base = data_dir("sf0.001")
    for until in (some_offsets(base, table, 0.6), None):
        result = job(spark, base, root=tmp_root, source=replay_topics(spark, f"{base}/{table}.parquet", until=until, time=time))
    assert_same_rows(result, duckdb_frame(base, sql))
