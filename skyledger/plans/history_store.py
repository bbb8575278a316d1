"""Jobs over the history store: one timed table per attribute instead of current rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.history import attribute_histories, newest_values
from skyledger.operators.ordering import latest_per_key
from skyledger.plans.changelog import CDC_LOG_CTE, events_of, stored_change_log
from skyledger.plans.commands import apply_command_batch
from skyledger.schemas import ENTITY_KEYS, IMAGE_TYPES
from skyledger.session import new_run_dir
from skyledger.sources.tables import read_table
from skyledger.sources.versions import batch_name, publish_version, version_path

#: The attributes that the store keeps a history of; the others are fixed when a row is created.
TIMED_ATTRIBUTES = {"Client": ("firstname", "lastname", "email"), "Flight": ("datetime",), "Booking": ("seat_number", "state")}
_FIXED = {"Flight": ("departure_iata_code", "arrival_iata_code", "aircraft_id")}
_ROW = ("id", "flight_id", "client_id", "firstname", "lastname", "email", "datetime", "departure_iata_code", "arrival_iata_code",
        "aircraft_id", "seat_number", "state")


def write_attribute_histories(spark: SparkSession, log: DataFrame, root: str) -> None:
    """Write the history table of every timed attribute as ``<root>/<entity>_<attribute>``."""
    for entity, attributes in TIMED_ATTRIBUTES.items():
        tables = attribute_histories(events_of(spark, "", entity, log), list(ENTITY_KEYS[entity]), list(attributes))
        for name, table in tables.items():
            table.write.parquet(f"{root}/{entity.lower()}_{name}")


def rows_from_histories(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """The newest row of every key of ``entity``, from the histories written under ``root``."""
    tables = {name: spark.read.parquet(f"{root}/{entity.lower()}_{name}") for name in TIMED_ATTRIBUTES[entity]}
    return newest_values(tables, list(ENTITY_KEYS[entity]))


def rebuild_from_attribute_histories(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Rebuild the current clients, flights and bookings from their attribute histories.

    The histories are first written to ``target`` from the change log. The live tables tell
    only which keys are live, and the fixed attributes of flights; a live key that the
    log never saw has no history and gives no row."""
    root = target or new_run_dir(spark, "attribute_histories")
    write_attribute_histories(spark, stored_change_log(spark, base_dir), root)
    parts = []
    for entity in TIMED_ATTRIBUTES:
        keys, fixed = list(ENTITY_KEYS[entity]), _FIXED.get(entity, ())
        live = read_table(spark, base_dir, f"{entity.lower()}_snapshot").select(*keys, *fixed).dropDuplicates(keys)
        rows = rows_from_histories(spark, root, entity).join(live, keys)
        columns = [F.col(c) if c in rows.columns else F.lit(None).cast(IMAGE_TYPES[c]).alias(c) for c in _ROW]
        parts.append(rows.select(F.lit(entity).alias("entity"), *columns))
    return reduce(DataFrame.unionByName, parts)


def timed_values(accepted: DataFrame, history: DataFrame, keys: dict[str, str], value: str, sets: tuple[str, ...],
                 erases: dict[str, list[str]]) -> DataFrame:
    """``history`` after the ``accepted`` commands in ``cmd_seq`` order, with the same columns.

    ``keys`` maps its key columns to those of the commands. Commands in ``sets`` add a value at
    the second they were issued in, and replace one of that second. Those in ``erases`` remove all
    values that were there before them, of the keys that equal theirs in the listed columns."""
    names, time = list(keys), "timestamp"
    doing = F.col("command")
    added = accepted.where(doing.isin(*sets)).select(
        *[F.col(arg).alias(k) for k, arg in keys.items()], F.date_trunc("second", "issued_at").alias(time), value, "cmd_seq")
    rows = history.select(*names, time, value, F.lit(-1).cast("long").alias("cmd_seq")).unionByName(added)
    for command, scope in erases.items():
        gone = accepted.where(doing == command).groupBy(*[F.col(keys[k]).alias(k) for k in scope]).agg(F.max("cmd_seq").alias("erased"))
        rows = rows.join(gone, scope, "left").where("erased is null or cmd_seq > erased").drop("erased")
    return latest_per_key(rows, [*names, time], ["cmd_seq"], [value])


def apply_batch_to_history_store(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Apply the command batch to the email and seat histories: accepted commands add timed
    values, and deleting a booking or its flight erases the booking's past.

    Both histories are published under ``target`` as one version, the live tables under
    ``<target>/live``. Sending the same batch again changes nothing."""
    root = target or new_run_dir(spark, "history_store")
    commands = read_table(spark, base_dir, "command_batch")
    batch = batch_name(commands)
    path = version_path(spark, root, batch)
    if not path:
        decided = apply_command_batch(spark, base_dir, f"{root}/live")
        accepted = commands.join(decided.where("accepted"), "cmd_seq", "left_semi")
        stored = version_path(spark, root)
        current = lambda name: spark.read.parquet(f"{stored}/{name}") if stored else read_table(spark, base_dir, name)
        flight, client = "booking_flight_id", "booking_client_id"
        path = publish_version(spark, root, batch, {
            "client_email_history": timed_values(
                accepted, current("client_email_history"), {"client_id": "client_id"}, "email", ("create_client", "update_client_email"), {}),
            "booking_seat_history": timed_values(
                accepted, current("booking_seat_history"), {flight: "flight_id", client: "client_id"}, "seat_number",
                ("create_booking", "update_booking_seat"), {"delete_booking": [flight, client], "delete_flight": [flight]}),
        })
    emails, seats = spark.read.parquet(f"{path}/client_email_history"), spark.read.parquet(f"{path}/booking_seat_history")
    return emails.select(F.lit("email").alias("attribute"), F.lit(None).cast("long").alias("flight_id"), "client_id", "timestamp", F.col("email").alias("value")).unionByName(
        seats.select(F.lit("seat_number").alias("attribute"), F.col("booking_flight_id").alias("flight_id"), F.col("booking_client_id").alias("client_id"),
                     "timestamp", F.col("seat_number").cast("string").alias("value")))


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _rebuilt_sql(entity: str) -> str:
    keys, timed = ENTITY_KEYS[entity], TIMED_ATTRIBUTES[entity]
    order = 'event_ts, "partition", "offset"'
    key_list = ", ".join(keys)
    # The newest history value of an attribute is always that of the key's last create or update.
    columns = ", ".join(
        f"l.{c}" if c in (*keys, *timed) else f"s.{c}" if c in _FIXED.get(entity, ()) else f"NULL::{_SQL_TYPES.get(c, 'VARCHAR')} AS {c}"
        for c in _ROW)
    return f"""SELECT '{entity}' AS entity, {columns} FROM (
  SELECT *, row_number() OVER (PARTITION BY {key_list} ORDER BY {order.replace(",", " DESC,")} DESC) AS rn
  FROM log WHERE entity = '{entity}' AND op <> 'd') l
JOIN {entity.lower()}_snapshot s USING ({key_list}) WHERE rn = 1"""


_SQL_TYPES = {"id": "BIGINT", "flight_id": "BIGINT", "client_id": "BIGINT", "datetime": "TIMESTAMP", "aircraft_id": "BIGINT", "seat_number": "INTEGER"}

REBUILD_FROM_ATTRIBUTE_HISTORIES_SQL = "WITH " + CDC_LOG_CTE + "\n" + "\nUNION ALL\n".join(map(_rebuilt_sql, TIMED_ATTRIBUTES))
