"""Jobs generating seed data and building a complete booking database from seed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import constraints as K
from skyledger.operators import generate as G
from skyledger.operators.ordering import latest_per_key
from skyledger.schemas import MAX_AIRPORT_NAME, MAX_TEXT
from skyledger.session import new_run_dir
from skyledger.sources import imports
from skyledger.sources.tables import read_table

SEED = 42


def generate_aircraft(spark: SparkSession, base_dir: str, n: int = 50, seed: int = SEED) -> DataFrame:
    """``n`` aircraft with brands from the folder's brand list and 50..100 seats."""
    brands = imports.brands_from_lines(read_table(spark, base_dir, "import_lines"))
    return G.generate_aircraft(spark, brands, n, 50, 100, seed)


def generate_flights(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """floor(clients / 10) flights in 2021 between the folder's airports, on its aircraft."""
    n = read_table(spark, base_dir, "client_snapshot").count() // 10
    return G.generate_flights(spark, read_table(spark, base_dir, "airport"), read_table(spark, base_dir, "aircraft"),
                              n, seed)


def generate_bookings(spark: SparkSession, base_dir: str, rate: float = 0.9, seed: int = SEED) -> DataFrame:
    """Pending bookings filling each live flight to ``rate`` of its capacity."""
    return G.generate_bookings(
        read_table(spark, base_dir, "flight_snapshot"), read_table(spark, base_dir, "aircraft"),
        read_table(spark, base_dir, "client_snapshot"), rate, seed,
    )


def _valid_airports(lines: DataFrame) -> DataFrame:
    """Imported airports usable as a table: 3-character codes, names within width, the
    first line of each code kept."""
    rows = imports.airports_from_lines(lines).where(
        (F.char_length("iata_code") == 3) & (F.char_length("name") <= MAX_AIRPORT_NAME) & ~F.col("name").contains("#")
    )
    neg = rows.withColumn("_neg", -F.col("line_no"))
    return latest_per_key(neg, ["iata_code"], ["_neg"], ["name"])


def _valid_clients(lines: DataFrame) -> DataFrame:
    """Imported clients that pass the row rules, the first client of each email kept."""
    rows = imports.clients_from_lines(lines)
    ok = rows.where(
        (F.char_length("firstname") <= MAX_TEXT) & (F.char_length("lastname") <= MAX_TEXT)
        & (F.char_length("email") <= MAX_TEXT)
        & ~(F.col("firstname").contains("#") | F.col("lastname").contains("#") | F.col("email").contains("#"))
    )
    first = ok.groupBy("email").agg(F.min("id").alias("id"))
    return ok.join(first, ["email", "id"], "left_semi").select("id", "firstname", "lastname", "email")


def seed_booking_database(spark: SparkSession, base_dir: str, seed: int = SEED, target: str | None = None) -> DataFrame:
    """Import the seed files, generate aircraft, flights and bookings, check every constraint
    and write the five tables; returns (table_name, row_count)."""
    target = target or new_run_dir(spark, "seed_booking_database")
    lines = read_table(spark, base_dir, "import_lines")
    stage = f"{target}/_staging"
    _valid_airports(lines).write.parquet(f"{stage}/airport")
    _valid_clients(lines).write.parquet(f"{stage}/client")
    airports = spark.read.parquet(f"{stage}/airport")
    clients = spark.read.parquet(f"{stage}/client")
    G.generate_aircraft(spark, imports.brands_from_lines(lines), 50, 50, 100, seed).write.parquet(f"{stage}/aircraft")
    aircraft = spark.read.parquet(f"{stage}/aircraft")
    G.generate_flights(spark, airports, aircraft, clients.count() // 10, seed).write.parquet(f"{stage}/flight")
    flights = spark.read.parquet(f"{stage}/flight")
    G.generate_bookings(flights, aircraft, clients, 0.9, seed).write.parquet(f"{stage}/booking")
    bookings = spark.read.parquet(f"{stage}/booking")
    broken = (
        K.check_unique(bookings, clients).select(F.lit("unique").alias("check"))
        .unionByName(K.check_foreign_keys(flights, bookings, clients, airports, aircraft).select(F.lit("foreign_key").alias("check")))
        .unionByName(K.check_rows(clients, flights, bookings).select(F.lit("row").alias("check")))
        .groupBy("check").count().collect()
    )
    if broken:
        raise ValueError(f"seed tables break constraints: {[(r['check'], r['count']) for r in broken]}")
    tables = {"airport": airports, "aircraft": aircraft, "client": clients, "flight": flights, "booking": bookings}
    counts = []
    for name, df in tables.items():
        df.write.parquet(f"{target}/{name}")
        counts.append((name, spark.read.parquet(f"{target}/{name}").count()))
    return spark.createDataFrame(counts, "table_name string, row_count long")
