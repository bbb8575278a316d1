"""Notices to passengers, from the change log alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.asof import asof_latest
from skyledger.operators.intervals import holding_at, validity
from skyledger.plans.changelog import CDC_LOG_CTE, stored_change_log
from skyledger.sources.cdc import EVENT_ORDER, entity_events


def reschedule_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whom to notify of every logged change of a departure time: the passengers booked on
    the flight at that moment, with their seat and the email they had then."""
    log = stored_change_log(spark, base_dir, with_before=True)
    moved = (F.col("entity") == "Flight") & (F.col("op") == "u") & ~F.col("before_datetime").eqNullSafe(F.col("datetime"))
    changes = log.where(moved).select(
        "partition", "offset", F.col("id").alias("flight_id"), F.col("event_ts").alias("changed_at"),
        F.col("before_datetime").alias("old_datetime"), F.col("datetime").alias("new_datetime"),
    )
    # Only flights that were rescheduled matter, so other bookings are dropped before they are ordered.
    bookings = entity_events(log, "Booking").join(changes.select("flight_id").distinct(), "flight_id", "left_semi")
    held = validity(bookings, ["flight_id", "client_id"], EVENT_ORDER, ["op", "seat_number"]).where("op != 'd'").drop("op")
    booked = holding_at(changes, "changed_at", held, "flight_id")
    clients = entity_events(log, "Client").select(F.col("id").alias("client_id"), F.col("event_ts").alias("changed_at"), "partition", "offset", "email")
    known = asof_latest(booked, clients, key="client_id", order=["changed_at"], carry=["email"], inclusive=True, right_tiebreak=["partition", "offset"])
    return known.select("partition", "offset", "client_id", "flight_id", "changed_at", "old_datetime", "new_datetime", "seat_number",
                        F.col("_asof_email").alias("email"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

RESCHEDULE_NOTICES_SQL = "WITH " + CDC_LOG_CTE.replace(
    "AS before_seat_number", """AS before_seat_number,
    CASE WHEN entity = 'Flight' THEN epoch_ms(json_extract(payload, '$.before.datetime')::BIGINT) END AS before_datetime"""
) + """
, c AS (SELECT * FROM log WHERE entity = 'Flight' AND op = 'u' AND before_datetime IS DISTINCT FROM datetime),
b AS (
  SELECT c."partition", c."offset", b.client_id, c.id AS flight_id, c.event_ts AS changed_at, c.before_datetime, c.datetime,
    b.seat_number, b.op,
    row_number() OVER (PARTITION BY c."partition", c."offset", b.client_id
                       ORDER BY b.event_ts DESC, b."partition" DESC, b."offset" DESC) AS rn
  FROM c JOIN log b ON b.entity = 'Booking' AND b.flight_id = c.id AND b.event_ts <= c.event_ts)
SELECT "partition", "offset", client_id, flight_id, changed_at, before_datetime AS old_datetime, datetime AS new_datetime, seat_number,
  (SELECT arg_max_null(email, (event_ts, "partition", "offset")) FROM log l
   WHERE l.entity = 'Client' AND l.id = b.client_id AND l.event_ts <= b.changed_at) AS email
FROM b WHERE rn = 1 AND op <> 'd'
"""
