"""Continuous decoding of the CDC export and the booking history it feeds.

Both jobs decode each micro-batch with the batch decoder of
``skyledger.sources.cdc``. Every stored row carries the fingerprint of its raw
(topic, key, value); the current log keeps, per fingerprint, the copy at the
lowest (partition, offset), so a redelivery in a later micro-batch, or a replayed
micro-batch, never adds an event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.columns import status_from_op
from skyledger.operators.ordering import number_within_key
from skyledger.plans.changelog import seat_index
from skyledger.schemas import ENTITY_COLUMNS, LOG_COLUMNS
from skyledger.session import new_run_dir
from skyledger.sources.buckets import BucketedTable
from skyledger.sources.cdc import EVENT_ORDER, decode_records
from skyledger.sources.tables import read_table_stream
from skyledger.streaming.incremental import read_batches, run_to_end, write_batch


def first_copy(df: DataFrame) -> DataFrame:
    """One row per fingerprint: the copy with the lowest (partition, offset)."""
    cols = [c for c in df.columns if c not in ("fingerprint", "batch_id")]
    picked = df.groupBy("fingerprint").agg(
        F.min_by(F.struct(*cols), F.struct("partition", "offset")).alias("_row")
    )
    return picked.select("fingerprint", "_row.*")


def ingest_step(root: str):
    """Micro-batch step of the CDC decoder: typed events and quarantined records."""

    def step(batch: DataFrame, batch_id: int) -> None:
        records = decode_records(batch).persist()  # both outputs come from one decoding
        write_batch(records.where(F.col("reason").isNull()).select("fingerprint", *LOG_COLUMNS), root, "log", batch_id)
        write_batch(
            records.where(F.col("reason").isNotNull()).select("fingerprint", "topic", "partition", "offset", "reason"),
            root, "quarantine", batch_id,
        )
        records.unpersist()

    return step


def current_log(spark: SparkSession, root: str) -> DataFrame:
    """The decoded change log kept by ``ingest_step`` under ``root``."""
    stored = read_batches(spark, root, "log")
    if stored is None:
        raise ValueError(f"no change log under {root}")
    return first_copy(stored).select(*LOG_COLUMNS)


def current_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The records that ``ingest_step`` could not decode, each once, with the reason."""
    stored = read_batches(spark, root, "quarantine")
    if stored is None:
        raise ValueError(f"no quarantine under {root}")
    return first_copy(stored).drop("fingerprint")


def cdc_stream_ingest(spark: SparkSession, base_dir: str, root: str | None = None,
                      max_files_per_trigger: int | None = None, source: DataFrame | None = None) -> DataFrame:
    """Decode ``cdc_records`` continuously from the earliest record; returns the log once
    everything available is processed. Rerunning with the same ``root`` resumes from
    its checkpoint. ``source`` is any stream of raw records to read instead."""
    root = root or new_run_dir(spark, "cdc_stream_ingest")
    records = source if source is not None else read_table_stream(spark, base_dir, "cdc_records", max_files_per_trigger)
    run_to_end(records, ingest_step(root), f"{root}/_checkpoint")
    return current_log(spark, root)


_BOOKING = ["flight_id", "client_id"]


def numbered_once(events: DataFrame) -> DataFrame:
    """Booking events, each once, with ``version`` and the op of the key's last event."""
    return number_within_key(first_copy(events), _BOOKING, EVENT_ORDER, "version", last=["op"])


def history_step(root: str):
    """Micro-batch step keeping the booking histories and the seat index.

    Only the buckets of bookings with new events are read and numbered again."""

    def step(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_records(batch, with_before=True)
        events = decoded.where((F.col("entity") == "Booking") & F.col("reason").isNull()).select(
            "fingerprint", "op", *EVENT_ORDER, *ENTITY_COLUMNS["Booking"], "before_seat_number"
        ).persist()  # the history and the seat index come from one decoding
        BucketedTable(batch.sparkSession, f"{root}/histories", _BOOKING).update(events, numbered_once)
        write_batch(seat_index(events, extra=("fingerprint",)), root, "seat_index", batch_id)
        events.unpersist()

    return step


def stream_history(spark: SparkSession, base_dir: str, root: str | None = None,
                   max_files_per_trigger: int | None = None, source: DataFrame | None = None) -> DataFrame:
    """Keep booking version histories and the seat index current as CDC records arrive;
    returns the version history once everything available is processed. ``source`` is any
    stream of raw records to read instead of the folder's ``cdc_records``."""
    root = root or new_run_dir(spark, "stream_history")
    records = source if source is not None else read_table_stream(spark, base_dir, "cdc_records", max_files_per_trigger)
    run_to_end(records, history_step(root), f"{root}/_checkpoint")
    return BucketedTable(spark, f"{root}/histories", _BOOKING).rows().select(
        *_BOOKING, F.col("version").cast("int").alias("version"), "op", "event_ts", "seat_number", "state", status_from_op("last_op").alias("status"))


def stored_seat_index(spark: SparkSession, root: str) -> DataFrame:
    """The seat index side output of ``stream_history``."""
    rows = read_batches(spark, root, "seat_index")
    keep = rows.groupBy("fingerprint").agg(F.min(F.struct("partition", "offset")).alias("_p")).select(
        "fingerprint", F.col("_p.partition").alias("partition"), F.col("_p.offset").alias("offset")
    )
    return rows.join(keep, ["fingerprint", "partition", "offset"], "left_semi").drop("fingerprint", "batch_id")
