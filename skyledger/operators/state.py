"""Folding a change log into current state, version history and status.

Inputs are typed events of one entity (see ``skyledger.sources.cdc.entity_events``):
key columns, value columns, ``op`` in c/u/d, ``event_ts`` and an order that
totally orders a key's events (by default event time, then partition, offset).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.columns import status_from_op
from skyledger.operators.ordering import latest_per_key, number_within_key
from skyledger.schemas import STATUS_DELETED, STATUS_NEVER_PRESENT, STATUS_PRESENT

DEFAULT_ORDER = ("event_ts", "partition", "offset")


def latest_state(events: DataFrame, keys: Sequence[str], values: Sequence[str],
                 order: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """One row per key ever logged: values of its newest event (the row before
    deletion for a delete), ``status`` PRESENT or DELETED, ``last_op`` and
    ``last_event_ts``."""
    last = latest_per_key(events, keys, order, [*values, "op", "event_ts"])
    return last.select(
        *keys,
        *values,
        status_from_op("op").alias("status"),
        F.col("op").alias("last_op"),
        F.col("event_ts").alias("last_event_ts"),
    )


def live_rows(events: DataFrame, keys: Sequence[str], values: Sequence[str],
              order: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """Keys whose newest event is a create or update, with that event's values.

    Status is decided on the newest event before any filter on values."""
    last = latest_per_key(events, keys, order, [*values, "op"])
    return last.where(F.col("op") != "d").select(*keys, *values)


def create_only_state(events: DataFrame, keys: Sequence[str], values: Sequence[str],
                      order: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """Reference data: apply creates only (newest create wins), ignore updates and deletes."""
    creates = events.where(F.col("op") == "c")
    return latest_per_key(creates, keys, order, values)


def version_history(events: DataFrame, keys: Sequence[str], values: Sequence[str],
                    order: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """One row per event: ``version`` 1, 2, ... per key in order, ``op``, ``event_ts``,
    the values of the event image and the key's current ``status``.

    Numbering spreads a busy key over many tasks (``number_within_key``), and the key's
    newest op comes with it, so the history of a key never meets in one task.
    """
    rows = events.select(*keys, *values, *order, "op")
    numbered = number_within_key(rows, keys, order, "version", last=["op"])
    return numbered.select(
        *keys, F.col("version").cast("int").alias("version"), "op", "event_ts", *values,
        status_from_op("last_op").alias("status"),
    )


def newest_events(events: DataFrame, keys: Sequence[str], same: str = "fingerprint", order: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """The events that can still decide a key's state once more events arrive, in any order.

    These are the events at the key's latest time, the first column of ``order``; ``newest``
    marks the last of them. Copies of one record, equal in ``same``, count once, at their lowest
    place: a copy sent again later must not overtake another event of the same moment."""
    columns, time = [c for c in events.columns if c not in (*keys, same, "newest")], order[0]
    latest = events.groupBy(F.struct(*keys).alias("_key")).agg(F.max(time).alias("_latest"))
    # Rows are joined by the whole key as one value, in which nulls are equal.
    tied = events.withColumn("_key", F.struct(*keys)).join(latest, "_key").where(F.col(time) == F.col("_latest"))
    once = tied.groupBy(*keys, same).agg(F.min_by(F.struct(*columns), F.struct(*order)).alias("_row")).select(*keys, same, "_row.*")
    last = Window.partitionBy(*keys).orderBy(*[F.desc(c) for c in order])  # over events of one moment
    return once.withColumn("newest", F.row_number().over(last) == 1)


def reconcile_status(requested: DataFrame, keys: Sequence[str], snapshot: DataFrame, logged: DataFrame,
                     values: Sequence[str]) -> DataFrame:
    """Status of requested keys against the live table and the log.

    In ``snapshot``: PRESENT with the live values. Else in ``logged`` (one row per
    key, e.g. ``latest_state``): DELETED with the newest logged image. Else
    NEVER_PRESENT with null values. ``requested`` holds distinct keys.
    """
    snap = snapshot.select(*keys, *[F.col(v).alias(f"_s_{v}") for v in values]).withColumn("_in_s", F.lit(True))
    log = logged.select(*keys, *[F.col(v).alias(f"_l_{v}") for v in values]).withColumn("_in_l", F.lit(True))
    joined = requested.join(snap, list(keys), "left").join(log, list(keys), "left")
    status = (
        F.when(F.col("_in_s"), F.lit(STATUS_PRESENT))
        .when(F.col("_in_l"), F.lit(STATUS_DELETED))
        .otherwise(F.lit(STATUS_NEVER_PRESENT))
    )
    picked = [
        F.when(F.col("_in_s"), F.col(f"_s_{v}")).when(F.col("_in_l"), F.col(f"_l_{v}")).alias(v) for v in values
    ]
    return joined.select(*keys, status.alias("status"), *picked)
