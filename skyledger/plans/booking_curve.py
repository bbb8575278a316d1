"""How flights fill up over time, from the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.columns import rounded_ratio
from skyledger.operators.ordering import latest_per_key, number_within_key, with_previous
from skyledger.plans.changelog import CDC_LOG_CTE, stored_change_log
from skyledger.sources.cdc import EVENT_ORDER, entity_events
from skyledger.sources.tables import read_table


def daily_booking_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live bookings and occupancy of every flight at the end of each UTC day on which its bookings changed."""
    log = stored_change_log(spark, base_dir)
    keys = ["flight_id", "client_id"]
    events = number_within_key(entity_events(log, "Booking").select(*keys, "op", *EVENT_ORDER), keys, EVENT_ORDER, "version")
    live = lambda op: F.coalesce(F.col(op) != "d", F.lit(False)).cast("int")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("event_ts") / 86400).cast("int"))
    # Days are summed before they are put in order, so a flight has one row a day there.
    days = with_previous(events, keys, "version", ["op"]).groupBy("flight_id", day.alias("day")).agg(F.sum(live("op") - live("prev_op")).alias("change"))
    so_far = Window.partitionBy("flight_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    counts = days.select("flight_id", "day", F.sum("change").over(so_far).alias("bookings"))
    flights = latest_per_key(entity_events(log, "Flight"), ["id"], EVENT_ORDER, ["datetime", "aircraft_id"]).withColumnRenamed("id", "flight_id")
    seats = read_table(spark, base_dir, "aircraft").select(F.col("id").alias("aircraft_id"), "seats")
    return counts.join(flights, "flight_id", "left").join(seats, "aircraft_id", "left").select(
        "flight_id", "day", F.date_diff(F.to_date("datetime"), "day").alias("days_before"), "bookings", rounded_ratio("bookings", "seats").alias("occupancy"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

DAILY_BOOKING_CURVE_SQL = "WITH " + CDC_LOG_CTE + """
, b AS (SELECT flight_id, client_id, op, (event_ts AT TIME ZONE 'UTC')::DATE AS day,
          row_number() OVER (PARTITION BY flight_id, client_id, (event_ts AT TIME ZONE 'UTC')::DATE
                             ORDER BY event_ts DESC, "partition" DESC, "offset" DESC) AS rn,
          event_ts, "partition", "offset" FROM log WHERE entity = 'Booking'),
days AS (SELECT DISTINCT flight_id, day FROM b),
ends AS (SELECT d.flight_id, d.day, b.client_id, arg_max(b.op, b.day) AS op
         FROM days d JOIN b ON b.flight_id = d.flight_id AND b.day <= d.day AND b.rn = 1 GROUP BY ALL),
counts AS (SELECT flight_id, day, count(*) FILTER (WHERE op <> 'd') AS bookings FROM ends GROUP BY ALL),
f AS (SELECT id AS flight_id, arg_max_null(datetime, (event_ts, "partition", "offset")) AS datetime,
             arg_max_null(aircraft_id, (event_ts, "partition", "offset")) AS aircraft_id
      FROM log WHERE entity = 'Flight' GROUP BY id)
SELECT flight_id, day, datediff('day', day, datetime::DATE)::INTEGER AS days_before, bookings,
       CASE WHEN seats <> 0 THEN round(bookings::DOUBLE / seats, 4) END AS occupancy
FROM counts LEFT JOIN f USING (flight_id) LEFT JOIN aircraft a ON a.id = f.aircraft_id
"""
