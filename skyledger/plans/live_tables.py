"""Jobs over the live tables (snapshots) and the reference data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import analytics as A
from skyledger.operators.ordering import latest_per_key
from skyledger.sources.tables import read_table


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def list_airports(spark: SparkSession, base_dir: str) -> DataFrame:
    return _t(spark, base_dir, "airport").select("iata_code", "name")


def list_aircraft(spark: SparkSession, base_dir: str) -> DataFrame:
    return _t(spark, base_dir, "aircraft").select("id", "brand", "seats")


def aircraft_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requested aircraft ids (from the command batch) that exist, with brand and seats."""
    wanted = _t(spark, base_dir, "command_batch").where(F.col("aircraft_id").isNotNull()).select(
        F.col("aircraft_id").alias("id")
    )
    return list_aircraft(spark, base_dir).join(wanted, "id", "left_semi")


def client_emails(spark: SparkSession, base_dir: str) -> DataFrame:
    return _t(spark, base_dir, "client_snapshot").select("email")


def flight_capacity(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.flight_capacity(_t(spark, base_dir, "flight_snapshot"), _t(spark, base_dir, "aircraft"))


def client_flights(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.client_flights(_t(spark, base_dir, "booking_snapshot"), _t(spark, base_dir, "flight_snapshot"))


def distinct_brands(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.distinct_brands(_t(spark, base_dir, "aircraft"))


def flights_per_brand(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.flights_per_brand(_t(spark, base_dir, "flight_snapshot"), _t(spark, base_dir, "aircraft"))


def avg_aircraft_seats(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.avg_aircraft_seats(_t(spark, base_dir, "aircraft"))


def _booking_inputs(spark: SparkSession, base_dir: str):
    return (
        _t(spark, base_dir, "booking_snapshot"),
        _t(spark, base_dir, "flight_snapshot"),
        _t(spark, base_dir, "aircraft"),
    )


def flight_occupancies(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.flight_occupancies(*_booking_inputs(spark, base_dir))


def flight_occupancy_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occupancy of the flights requested in the command batch."""
    wanted = _t(spark, base_dir, "command_batch").where(F.col("flight_id").isNotNull()).select("flight_id")
    return flight_occupancies(spark, base_dir).join(wanted, "flight_id", "left_semi")


def bookings_and_capacity(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.bookings_and_capacity(*_booking_inputs(spark, base_dir))


def top_occupancy(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k fullest flights of the live tables."""
    occ = A.flight_occupancies(*_booking_inputs(spark, base_dir), with_ratio=True)
    return A.top_by_occupancy(occ, k)


def occupancy_from_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.occupancy_from_seat_history(
        _t(spark, base_dir, "booking_seat_history"), _t(spark, base_dir, "flight_snapshot"), _t(spark, base_dir, "aircraft")
    )


def airport_departures(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.airport_traffic(
        _t(spark, base_dir, "flight_snapshot"), _t(spark, base_dir, "airport"), "departure_iata_code", "departures"
    )


def airport_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.airport_traffic(
        _t(spark, base_dir, "flight_snapshot"), _t(spark, base_dir, "airport"), "arrival_iata_code", "arrivals"
    )


def available_seats(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.available_seats(
        _t(spark, base_dir, "flight_snapshot"), _t(spark, base_dir, "aircraft"), _t(spark, base_dir, "booking_snapshot")
    )


# ---------------------------------------------------------------- attribute history store


def latest_booking_seat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest seat per booking from the seat history (newest wins, not the lowest seat)."""
    h = _t(spark, base_dir, "booking_seat_history")
    keys = ["booking_flight_id", "booking_client_id"]
    last = latest_per_key(h.withColumn("changed_at", F.col("timestamp")), keys, ["timestamp"],
                          ["seat_number", "changed_at"])
    return last.select(*keys, "seat_number", "changed_at")


def latest_client_email(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current email per client from the email history, with the number of saved versions."""
    h = _t(spark, base_dir, "client_email_history")
    last = F.max_by(F.struct("email", F.col("timestamp").alias("changed_at")), F.col("timestamp"))
    agg = h.groupBy("client_id").agg(last.alias("l"), F.count(F.lit(1)).alias("versions"))
    return agg.select("client_id", F.col("l.email").alias("email"), F.col("l.changed_at").alias("changed_at"), "versions")


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Statements over views named after the folder's tables.

LIST_AIRPORTS_SQL = "SELECT iata_code, name FROM airport"
LIST_AIRCRAFT_SQL = "SELECT id, brand, seats FROM aircraft"
AIRCRAFT_LOOKUP_SQL = """
SELECT id, brand, seats FROM aircraft
WHERE id IN (SELECT aircraft_id FROM command_batch WHERE aircraft_id IS NOT NULL)
"""
CLIENT_EMAILS_SQL = "SELECT email FROM client_snapshot"
FLIGHT_CAPACITY_SQL = "SELECT f.id AS flight_id, a.seats FROM flight_snapshot f JOIN aircraft a ON a.id = f.aircraft_id"
CLIENT_FLIGHTS_SQL = """
SELECT b.client_id, b.flight_id, f.datetime, f.departure_iata_code, f.arrival_iata_code, f.aircraft_id
FROM booking_snapshot b JOIN flight_snapshot f ON f.id = b.flight_id
"""
DISTINCT_BRANDS_SQL = "SELECT DISTINCT brand FROM aircraft"
FLIGHTS_PER_BRAND_SQL = """
SELECT a.brand, count(*) AS flights FROM flight_snapshot f JOIN aircraft a ON a.id = f.aircraft_id GROUP BY a.brand
"""
AVG_AIRCRAFT_SEATS_SQL = "SELECT coalesce(avg(seats::DOUBLE), 0.0) AS avg_seats FROM aircraft"
BOOKINGS_AND_CAPACITY_SQL = """
SELECT b.flight_id, count(*) AS bookings, any_value(a.seats) AS seats
FROM booking_snapshot b JOIN flight_snapshot f ON f.id = b.flight_id JOIN aircraft a ON a.id = f.aircraft_id
GROUP BY b.flight_id
"""
FLIGHT_OCCUPANCIES_SQL = (
    "SELECT flight_id, round(bookings::DOUBLE / seats, 4) AS occupancy FROM (" + BOOKINGS_AND_CAPACITY_SQL + ")"
)
FLIGHT_OCCUPANCY_LOOKUP_SQL = (
    "SELECT * FROM (" + FLIGHT_OCCUPANCIES_SQL + ") WHERE flight_id IN "
    "(SELECT flight_id FROM command_batch WHERE flight_id IS NOT NULL)"
)
TOP_OCCUPANCY_SQL = """
WITH o AS (SELECT flight_id, bookings::DOUBLE / seats AS ratio, round(bookings::DOUBLE / seats, 4) AS occupancy
           FROM (""" + BOOKINGS_AND_CAPACITY_SQL + """))
SELECT (row_number() OVER (ORDER BY occupancy DESC, ratio DESC, flight_id))::INTEGER AS rank, flight_id, occupancy
FROM o ORDER BY occupancy DESC, ratio DESC, flight_id LIMIT 10
"""
OCCUPANCY_FROM_HISTORY_SQL = """
WITH c AS (SELECT booking_flight_id AS flight_id, count(DISTINCT booking_client_id) AS bookings
           FROM booking_seat_history GROUP BY 1)
SELECT c.flight_id, c.bookings, round(c.bookings::DOUBLE / a.seats, 4) AS occupancy
FROM c JOIN flight_snapshot f ON f.id = c.flight_id JOIN aircraft a ON a.id = f.aircraft_id
WHERE c.bookings > 0
"""
AIRPORT_DEPARTURES_SQL = """
SELECT a.iata_code, a.name, count(*) AS departures
FROM flight_snapshot f JOIN airport a ON a.iata_code = f.departure_iata_code GROUP BY a.iata_code, a.name
"""
AIRPORT_ARRIVALS_SQL = """
SELECT a.iata_code, a.name, count(*) AS arrivals
FROM flight_snapshot f JOIN airport a ON a.iata_code = f.arrival_iata_code GROUP BY a.iata_code, a.name
"""
AVAILABLE_SEATS_SQL = """
WITH cap AS (SELECT f.id AS flight_id, a.seats FROM flight_snapshot f JOIN aircraft a ON a.id = f.aircraft_id),
s AS (SELECT flight_id, unnest(generate_series(1, seats))::INTEGER AS seat_number FROM cap WHERE seats >= 1)
SELECT flight_id, seat_number FROM s
WHERE NOT EXISTS (SELECT 1 FROM booking_snapshot b WHERE b.flight_id = s.flight_id AND b.seat_number = s.seat_number)
"""
LATEST_BOOKING_SEAT_SQL = """
SELECT booking_flight_id, booking_client_id, seat_number, "timestamp" AS changed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY booking_flight_id, booking_client_id ORDER BY "timestamp" DESC) rn
  FROM booking_seat_history) WHERE rn = 1
"""
LATEST_CLIENT_EMAIL_SQL = """
SELECT client_id, email, "timestamp" AS changed_at, versions FROM (
  SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY "timestamp" DESC) rn,
         count(*) OVER (PARTITION BY client_id) AS versions
  FROM client_email_history) WHERE rn = 1
"""
