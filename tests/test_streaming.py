"""Streams equal their batch definitions across several micro-batches and a restart."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from skyledger.plans.changelog import BOOKING_VERSION_HISTORY_SQL, CDC_INGEST_SQL
from skyledger.streaming import changelog as stream_changelog
from skyledger.streaming import monitors, tables
from tests.compare import assert_same_rows, data_dir, duckdb_frame

PARTS = 4


def _split(src_dir: str, name: str, dest: str) -> list[str]:
    """Write the table as PARTS files by offset range, as a topic export arrives over time."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    offsets = sorted(table.column("offset").to_pylist())
    bounds = [offsets[len(offsets) * i // PARTS] for i in range(1, PARTS)] + [offsets[-1] + 1]
    os.makedirs(dest, exist_ok=True)
    paths, low = [], None
    for i, high in enumerate(bounds):
        mask = pc.less(table.column("offset"), high)
        if low is not None:
            mask = pc.and_(mask, pc.greater_equal(table.column("offset"), low))
        paths.append(os.path.join(dest, f"part-{i:03d}.parquet"))
        pq.write_table(table.filter(mask), _hidden(paths[-1]))
        low = high
    return paths


def _hidden(path: str) -> str:
    """Files whose name starts with '.' are not listed by Spark's file sources."""
    return os.path.join(os.path.dirname(path), "." + os.path.basename(path))


def _arrive(paths, upto):
    for p in paths[:upto]:
        if os.path.exists(_hidden(p)):
            os.rename(_hidden(p), p)


CASES = {
    "cdc_stream_ingest": ("cdc_records", stream_changelog.cdc_stream_ingest, CDC_INGEST_SQL),
    "stream_history": ("cdc_records", stream_changelog.stream_history, BOOKING_VERSION_HISTORY_SQL),
    "stream_latest_table": ("stream_records", tables.stream_latest_table, tables.STREAM_LATEST_TABLE_SQL),
    "client_change_bursts": ("stream_records", monitors.client_change_bursts, monitors.CLIENT_CHANGE_BURSTS_SQL),
    "seat_change_bursts": ("stream_records", monitors.seat_change_bursts, monitors.SEAT_CHANGE_BURSTS_SQL),
    "pre_departure_updates": ("stream_records", monitors.pre_departure_updates, monitors.PRE_DEPARTURE_UPDATES_SQL),
}


@pytest.mark.parametrize("name", ["client_change_bursts", "seat_change_bursts"])
@pytest.mark.parametrize("backwards", [False, True])
def test_bursts_count_partitions_that_arrive_one_by_one(spark, tmp_root, name, backwards):
    table, job, sql = CASES[name]
    src = data_dir("sf0.001")
    records = pq.read_table(os.path.join(src, f"{table}.parquet"))
    folder = os.path.join(tmp_root, "input", f"{table}.parquet")
    os.makedirs(folder)
    partitions = sorted(set(records.column("partition").to_pylist()), reverse=backwards)
    for i, partition in enumerate(partitions):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(records.filter(pc.equal(records.column("partition"), partition)), path)
        os.utime(path, (1_600_000_000 + i, 1_600_000_000 + i))  # files are read in the order of their times
    result = job(spark, os.path.join(tmp_root, "input"), root=os.path.join(tmp_root, "job"), max_files_per_trigger=1)
    assert_same_rows(result, duckdb_frame(src, sql))
