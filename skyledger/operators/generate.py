"""Seed-data generators: aircraft, flights and bookings drawn deterministically.

Every random choice is ``xxhash64(seed, row id, field)``, so the same seed gives
the same rows whatever the cluster layout or partitioning. Choices index into
reference tables numbered 1..n (``number_within_key``) and are resolved with
equi-joins; no table is collected to the driver. The only driver-side values are
scalar counts used as parameters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.columns import col_of
from skyledger.operators.analytics import flight_capacity
from skyledger.operators.ordering import number_within_key

QUARTER_HOURS = 15


def draw(seed: int, row: Column | str, field: str, modulus: Column | int) -> Column:
    """A deterministic draw in 0..modulus-1 for (seed, row, field)."""
    m = F.lit(modulus) if isinstance(modulus, int) else modulus
    return F.pmod(F.xxhash64(F.lit(seed), col_of(row), F.lit(field)), m)


def indexed(df: DataFrame, order: list[str], name: str = "_idx") -> DataFrame:
    """``df`` with ``name`` numbering its rows 0..n-1 in ``order``."""
    return number_within_key(df, [], order, name).withColumn(name, F.col(name) - 1)


def generate_aircraft(spark: SparkSession, brands: DataFrame, n: int = 50, min_seats: int = 50,
                      max_seats: int = 100, seed: int = 42) -> DataFrame:
    """(id, brand, seats) for ids 1..n: a uniformly drawn brand of ``brands`` (line_no, brand)
    and seats uniform in [min_seats, max_seats]."""
    table = indexed(brands.select("line_no", "brand"), ["line_no"])
    count = table.count()
    if count == 0:
        raise ValueError("the brand list is empty")
    picks = spark.range(1, n + 1).select(
        F.col("id"),
        draw(seed, "id", "brand", count).alias("_idx"),
        (F.lit(min_seats) + draw(seed, "id", "seats", max_seats - min_seats + 1)).cast("int").alias("seats"),
    )
    return picks.join(table.select("_idx", "brand"), "_idx").select("id", "brand", "seats")


def generate_flights(spark: SparkSession, airports: DataFrame, aircraft: DataFrame, n: int, seed: int = 42,
                     year: int = 2021, first_hour: int = 6, last_hour: int = 22) -> DataFrame:
    """(id, datetime, departure_iata_code, arrival_iata_code, aircraft_id) for ids 1..n.

    Departures fall on a day of ``year`` and a quarter-hour between ``first_hour``:00 and
    ``last_hour``:00 inclusive; arrival differs from departure; aircraft are drawn from
    ``aircraft``."""
    codes = indexed(airports.select("iata_code").distinct(), ["iata_code"])
    planes = indexed(aircraft.select(F.col("id").alias("aircraft_id")), ["aircraft_id"])
    n_codes, n_planes = codes.count(), planes.count()
    if n_codes < 2 or n_planes < 1:
        raise ValueError("flights need at least two airports and one aircraft")
    days = F.datediff(F.make_date(F.lit(year + 1), F.lit(1), F.lit(1)), F.make_date(F.lit(year), F.lit(1), F.lit(1)))
    slots = (last_hour - first_hour) * 60 // QUARTER_HOURS + 1
    base = spark.range(1, n + 1)
    dep = draw(seed, "id", "departure", n_codes)
    arr = F.pmod(dep + 1 + draw(seed, "id", "arrival", n_codes - 1), F.lit(n_codes))
    start = F.make_timestamp_ntz(F.lit(year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    when = F.timestamp_add(
        "MINUTE",
        draw(seed, "id", "day", days) * 1440 + F.lit(first_hour * 60) + draw(seed, "id", "slot", slots) * QUARTER_HOURS,
        start,
    )
    picks = base.select(
        "id", when.alias("datetime"), dep.alias("_dep"), arr.alias("_arr"),
        draw(seed, "id", "aircraft", n_planes).alias("_plane"),
    )
    d = codes.select(F.col("_idx").alias("_dep"), F.col("iata_code").alias("departure_iata_code"))
    a = codes.select(F.col("_idx").alias("_arr"), F.col("iata_code").alias("arrival_iata_code"))
    p = planes.select(F.col("_idx").alias("_plane"), "aircraft_id")
    return picks.join(d, "_dep").join(a, "_arr").join(p, "_plane").select(
        "id", "datetime", "departure_iata_code", "arrival_iata_code", "aircraft_id"
    )


def generate_bookings(flights: DataFrame, aircraft: DataFrame, clients: DataFrame, rate: float = 0.9,
                      seed: int = 42) -> DataFrame:
    """(flight_id, client_id, seat_number, state='pending'): floor(rate x seats) bookings per
    flight with a known aircraft, distinct seats in 1..seats and distinct clients.

    Seats are the lowest-ranked by a hash of (seed, flight, seat); clients are a
    run of consecutive client numbers starting at a hashed offset, so they are
    distinct as long as the flight needs no more clients than exist."""
    if not 0 < rate <= 1:
        raise ValueError("rate must be in (0, 1]")
    people = indexed(clients.select(F.col("id").alias("client_id")), ["client_id"])
    n_clients = people.count()
    cap = flight_capacity(flights, aircraft).withColumn("_k", F.floor(F.col("seats") * F.lit(rate)).cast("int"))
    need = cap.agg(F.max("_k")).first()[0] or 0
    if need > n_clients:
        raise ValueError(f"a flight needs {need} distinct clients but only {n_clients} exist")
    seats = cap.where(F.col("_k") > 0).select(
        "flight_id", "_k", F.explode(F.sequence(F.lit(1), F.col("seats"))).alias("seat_number")
    )
    # Rank a flight's seats by hash; a flight holds at most one aircraft's seats.
    rank = F.row_number().over(
        Window.partitionBy("flight_id").orderBy(F.xxhash64(F.lit(seed), "flight_id", "seat_number"), "seat_number")
    )
    chosen = seats.withColumn("_j", rank).where(F.col("_j") <= F.col("_k"))
    start = draw(seed, "flight_id", "clients", n_clients)
    chosen = chosen.withColumn("_idx", F.pmod(start + F.col("_j") - 1, F.lit(n_clients)))
    return chosen.join(people, "_idx").select(
        "flight_id", "client_id", F.col("seat_number").cast("int").alias("seat_number"), F.lit("pending").alias("state")
    )
