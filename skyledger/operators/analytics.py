"""Booking analytics over live tables: capacity, occupancy, free seats, traffic.

Counts are always taken before joining (a grouped aggregate that Spark combines
map-side), so a busy flight, hub airport or popular brand costs one partial row
per map task rather than a skewed join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.columns import rounded_ratio


def flight_capacity(flights: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Seats of each flight whose aircraft is known: (flight_id, seats)."""
    planes = aircraft.select(F.col("id").alias("aircraft_id"), "seats")
    return flights.select(F.col("id").alias("flight_id"), "aircraft_id").join(planes, "aircraft_id", "inner").select(
        "flight_id", "seats"
    )


def bookings_per_flight(bookings: DataFrame) -> DataFrame:
    """(flight_id, bookings): booking rows per flight, in any state."""
    return bookings.groupBy("flight_id").agg(F.count(F.lit(1)).alias("bookings"))


def bookings_and_capacity(bookings: DataFrame, flights: DataFrame, aircraft: DataFrame) -> DataFrame:
    """(flight_id, bookings, seats) for every booked flight with a known aircraft."""
    counts = bookings_per_flight(bookings)
    return counts.join(flight_capacity(flights, aircraft), "flight_id", "inner").select(
        "flight_id", "bookings", "seats"
    )


def flight_occupancies(bookings: DataFrame, flights: DataFrame, aircraft: DataFrame,
                       with_ratio: bool = False) -> DataFrame:
    """(flight_id, occupancy): bookings / seats rounded half-up to 4 places, per booked flight.

    Flights without bookings are omitted; seats above capacity still count.
    ``with_ratio`` keeps the unrounded ratio as ``ratio`` and the count as ``bookings``.
    """
    both = bookings_and_capacity(bookings, flights, aircraft)
    ratio = F.try_divide(F.col("bookings").cast("double"), F.col("seats").cast("double"))
    out = both.select(
        "flight_id", "bookings", ratio.alias("ratio"), rounded_ratio("bookings", "seats").alias("occupancy")
    )
    return out if with_ratio else out.select("flight_id", "occupancy")


def top_by_occupancy(occupancies: DataFrame, k: int = 10, extra: tuple[str, ...] = ()) -> DataFrame:
    """The ``k`` fullest flights with ``rank`` 1..k.

    ``occupancies`` has flight_id, occupancy and the unrounded ``ratio``; ties on
    the rounded value go by the ratio, then by flight id. Spark plans this as a
    per-task top-k followed by a merge of k rows per task.
    """
    order = [F.col("occupancy").desc(), F.col("ratio").desc(), F.col("flight_id").asc()]
    top = occupancies.orderBy(*order).limit(k)
    # The rank window runs over the k rows left after the top-k, not over the table.
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), "flight_id", *extra, "occupancy")


def airport_traffic(flights: DataFrame, airports: DataFrame, code_column: str, count_name: str) -> DataFrame:
    """Flights per airport on ``code_column``; airports without flights and unknown codes give no row."""
    counts = flights.groupBy(F.col(code_column).alias("iata_code")).agg(F.count(F.lit(1)).alias(count_name))
    return counts.join(airports.select("iata_code", "name"), "iata_code", "inner").select(
        "iata_code", "name", count_name
    )


def available_seats(flights: DataFrame, aircraft: DataFrame, bookings: DataFrame) -> DataFrame:
    """(flight_id, seat_number) for every free seat 1..capacity of every flight with a known aircraft.

    A seat is taken when any booking of the flight holds it, whatever its state.
    The seat range is at most the capacity of one aircraft per flight.
    """
    cap = flight_capacity(flights, aircraft)
    seats = cap.where(F.col("seats") >= 1).select(
        "flight_id", F.explode(F.sequence(F.lit(1), F.col("seats"))).alias("seat_number")
    )
    taken = bookings.select("flight_id", "seat_number").where(F.col("seat_number").isNotNull())
    return seats.join(taken, ["flight_id", "seat_number"], "left_anti")


def flights_per_brand(flights: DataFrame, aircraft: DataFrame) -> DataFrame:
    """(brand, flights): flights per aircraft brand, over brands that fly."""
    per_plane = flights.groupBy("aircraft_id").agg(F.count(F.lit(1)).alias("n"))
    planes = aircraft.select(F.col("id").alias("aircraft_id"), "brand")
    return per_plane.join(planes, "aircraft_id", "inner").groupBy("brand").agg(F.sum("n").alias("flights"))


def avg_aircraft_seats(aircraft: DataFrame) -> DataFrame:
    """One row: the mean seat count as a double, 0.0 when there is no aircraft."""
    return aircraft.agg(F.coalesce(F.avg(F.col("seats").cast("double")), F.lit(0.0)).alias("avg_seats"))


def distinct_brands(aircraft: DataFrame) -> DataFrame:
    return aircraft.select("brand").distinct()


def client_flights(bookings: DataFrame, flights: DataFrame) -> DataFrame:
    """Per booking on a known flight: the client and the flight's current row."""
    f = flights.select(
        F.col("id").alias("flight_id"), "datetime", "departure_iata_code", "arrival_iata_code", "aircraft_id"
    )
    return bookings.select("client_id", "flight_id").join(f, "flight_id", "inner").select(
        "client_id", "flight_id", "datetime", "departure_iata_code", "arrival_iata_code", "aircraft_id"
    )


def occupancy_from_seat_history(seat_history: DataFrame, flights: DataFrame, aircraft: DataFrame) -> DataFrame:
    """(flight_id, bookings, occupancy) with bookings = distinct clients in the seat history."""
    pairs = seat_history.select(
        F.col("booking_flight_id").alias("flight_id"), F.col("booking_client_id").alias("client_id")
    ).distinct()
    counts = pairs.groupBy("flight_id").agg(F.count("client_id").alias("bookings")).where(F.col("bookings") > 0)
    both = counts.join(flight_capacity(flights, aircraft), "flight_id", "inner")
    return both.select("flight_id", "bookings", rounded_ratio("bookings", "seats").alias("occupancy"))
