"""Jobs that read and write the other wire formats: the delimited ledger, the JSON
streams and the seed files."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.columns import joined_key, ledger_datetime
from skyledger.schemas import ENTITY_COLUMNS, ENTITY_KEYS, LOG_COLUMNS
from skyledger.session import new_run_dir
from skyledger.sources import imports
from skyledger.sources.cdc import EVENT_ORDER
from skyledger.sources.ledger import decode_ledger, encode_ledger
from skyledger.sources.streams import decode_streams
from skyledger.sources.tables import read_table


def ledger_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decode the delimited event log into typed events; invalid records go to a quarantine
    with their raw value. Returns the valid events."""
    run = new_run_dir(spark, "ledger_ingest")
    decoded = decode_ledger(read_table(spark, base_dir, "log_records"))
    # One pass writes both sides: kind=event holds the typed log, kind=rejected the
    # quarantined raw records with their reason.
    kind = F.when(F.col("reason").isNull(), F.lit("event")).otherwise(F.lit("rejected"))
    decoded.records.withColumn("kind", kind).write.mode("overwrite").partitionBy("kind", "entity").parquet(
        f"{run}/records"
    )
    stored = spark.read.parquet(f"{run}/records")
    return stored.where(F.col("kind") == "event").select(
        "entity", "op", F.col("record_ts").alias("event_ts"), *LOG_COLUMNS[3:]
    )


def ledger_quarantine(spark: SparkSession, stored_records: str) -> DataFrame:
    """Quarantined records of a ``ledger_ingest`` output folder, with the raw value and reason."""
    return spark.read.parquet(stored_records).where(F.col("kind") == "rejected").select(
        "topic", "partition", "offset", "record_ts", "key", "value", "reason"
    )


def ledger_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode the live client, flight and booking tables as delimited create records.

    Rows that the format cannot hold are written to the ``rejected`` table of the run, with the reason."""
    ledger_encode_rejections(spark, base_dir).write.parquet(new_run_dir(spark, "ledger_encode") + "/rejected")
    parts = []
    for entity, table in (("Client", "client_snapshot"), ("Flight", "flight_snapshot"), ("Booking", "booking_snapshot")):
        parts.append(encode_ledger(read_table(spark, base_dir, table), entity).records)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ledger_encode_rejections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live rows that cannot be written to the delimited log, with the reason."""
    parts = []
    for entity, table in (("Client", "client_snapshot"), ("Flight", "flight_snapshot"), ("Booking", "booking_snapshot")):
        parts.append(encode_ledger(read_table(spark, base_dir, table), entity).rejected)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_records(log: DataFrame, entities: tuple[str, ...] = ("Client", "Flight", "Booking")) -> DataFrame:
    """Ledger records for the events of ``entities`` in a typed log:
    (topic, key, value, event_ts) plus the source position (entity, partition, offset).
    Events whose image holds '#' or a null cannot be written and are left out."""
    parts = [encode_with_position(log.where(F.col("entity") == e), e) for e in entities]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def encode_with_position(events: DataFrame, entity: str) -> DataFrame:
    """Encode typed events of ``entity`` as ledger records, keeping their source position."""
    cols = ENTITY_COLUMNS[entity]
    texts = [ledger_datetime(c) if c == "datetime" else F.col(c).cast("string") for c in cols]
    bad = None
    for c, t in zip(cols, texts):
        b = F.col(c).isNull() | F.coalesce(t.contains("#"), F.lit(False))
        bad = b if bad is None else bad | b
    return events.where(~bad).select(
        F.lit("ledger." + entity.lower()).alias("topic"),
        joined_key(*ENTITY_KEYS[entity]).alias("key"),
        F.concat_ws("#", F.col("op"), *texts).alias("value"),
        "event_ts", "entity", "partition", "offset",
    )


def publish_change_log(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Append the decoded CDC log to per-topic folders as delimited records, skipping
    events already published (by source position), so a rerun adds nothing twice.

    Records of one key are written sorted by event order. Returns what the topics hold."""
    from skyledger.plans.changelog import change_log

    target = target or new_run_dir(spark, "publish_change_log") + "/topics"
    records = publish_records(change_log(spark, base_dir))
    records = append_new_records(spark, records, target)
    return records


def append_new_records(spark: SparkSession, records: DataFrame, target: str) -> DataFrame:
    position = ["entity", "partition", "offset"]
    try:
        published = spark.read.parquet(target).select(*position)
        fresh = records.join(published, position, "left_anti")
    except AnalysisException:  # nothing published yet
        fresh = records
    # Files are numbered in the order of the ranges, so each key's records are in event
    # order across files, and a busy key is split over several writers.
    (
        fresh.repartitionByRange("topic", "key", *EVENT_ORDER)
        .sortWithinPartitions("topic", "key", *EVENT_ORDER)
        .write.mode("append")
        .partitionBy("topic")
        .parquet(target)
    )
    return spark.read.parquet(target).select("topic", "key", "value", "event_ts")


def json_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rows of the three JSON booking streams, nulls kept as sent."""
    return decode_streams(read_table(spark, base_dir, "stream_records"))


def airport_csv_import(spark: SparkSession, base_dir: str) -> DataFrame:
    return imports.airports_from_lines(read_table(spark, base_dir, "import_lines"))


def brand_list_import(spark: SparkSession, base_dir: str) -> DataFrame:
    return imports.brands_from_lines(read_table(spark, base_dir, "import_lines"))


def client_csv_import(spark: SparkSession, base_dir: str) -> DataFrame:
    """Client rows from the client CSV files, written as the client table."""
    run = new_run_dir(spark, "client_csv_import")
    clients = imports.clients_from_lines(read_table(spark, base_dir, "import_lines"))
    clients.write.mode("overwrite").parquet(f"{run}/client")
    return spark.read.parquet(f"{run}/client")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_INT = "'-?[0-9]+'"


def _ledger_branch(entity: str, topic: str, fields: list[tuple[str, str]]) -> str:
    """One entity's part of the ledger decoding statement; fields are (column, kind)."""
    n = len(fields) + 1
    checks = [f"len(p) = {n}"]
    selects = {}
    for i, (col, kind) in enumerate(fields, start=2):
        raw = f"p[{i}]"
        if kind in ("BIGINT", "INTEGER"):
            checks.append(f"regexp_full_match({raw}, {_INT}) AND try_cast({raw} AS {kind}) IS NOT NULL")
            selects[col] = f"try_cast({raw} AS {kind})"
        elif kind == "DATETIME":
            parsed = (f"coalesce(try_strptime({raw}, '%Y-%m-%dT%H:%M:%S'), try_strptime({raw}, '%Y-%m-%dT%H:%M'))")
            checks.append(f"regexp_full_match({raw}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}})?')"
                          f" AND {parsed} IS NOT NULL")
            selects[col] = f"{parsed}::TIMESTAMP"
        else:
            selects[col] = raw
    all_cols = [
        ("id", "BIGINT"), ("iata_code", "VARCHAR"), ("flight_id", "BIGINT"), ("client_id", "BIGINT"),
        ("firstname", "VARCHAR"), ("lastname", "VARCHAR"), ("email", "VARCHAR"), ("datetime", "TIMESTAMP"),
        ("departure_iata_code", "VARCHAR"), ("arrival_iata_code", "VARCHAR"), ("aircraft_id", "BIGINT"),
        ("seat_number", "INTEGER"), ("state", "VARCHAR"), ("brand", "VARCHAR"), ("seats", "INTEGER"),
        ("name", "VARCHAR"),
    ]
    cols = ", ".join(f"{selects.get(c, f'NULL::{t}')} AS {c}" for c, t in all_cols)
    return (
        f"SELECT '{entity}' AS entity, p[1] AS op, record_ts AS event_ts, \"partition\", \"offset\", {cols} "
        f"FROM (SELECT *, string_split(value, '#') AS p FROM log_records WHERE topic = '{topic}') "
        f"WHERE p[1] IN ('c', 'u', 'd') AND " + " AND ".join(checks)
    )


LEDGER_INGEST_SQL = " UNION ALL ".join(
    [
        _ledger_branch("Client", "ledger.client", [("id", "BIGINT"), ("firstname", "S"), ("lastname", "S"), ("email", "S")]),
        _ledger_branch("Flight", "ledger.flight", [("id", "BIGINT"), ("datetime", "DATETIME"),
                                                   ("departure_iata_code", "S"), ("arrival_iata_code", "S"),
                                                   ("aircraft_id", "BIGINT")]),
        _ledger_branch("Booking", "ledger.booking", [("flight_id", "BIGINT"), ("client_id", "BIGINT"),
                                                     ("seat_number", "INTEGER"), ("state", "S")]),
        _ledger_branch("Aircraft", "ledger.aircraft", [("id", "BIGINT"), ("brand", "S"), ("seats", "INTEGER")]),
        _ledger_branch("Airport", "ledger.airport", [("iata_code", "S"), ("name", "S")]),
    ]
)

_LEDGER_TIME = ("CASE WHEN second(datetime) = 0 THEN strftime(datetime, '%Y-%m-%dT%H:%M') "
                "ELSE strftime(datetime, '%Y-%m-%dT%H:%M:%S') END")

LEDGER_ENCODE_SQL = f"""
SELECT 'client' AS entity, id::VARCHAR AS key, concat_ws('#', 'c', id, firstname, lastname, email) AS value
FROM client_snapshot
WHERE NOT (contains(firstname, '#') OR contains(lastname, '#') OR contains(email, '#'))
UNION ALL
SELECT 'flight', id::VARCHAR, concat_ws('#', 'c', id, {_LEDGER_TIME}, departure_iata_code, arrival_iata_code, aircraft_id)
FROM flight_snapshot WHERE NOT (contains(departure_iata_code, '#') OR contains(arrival_iata_code, '#'))
UNION ALL
SELECT 'booking', flight_id || '#' || client_id, concat_ws('#', 'c', flight_id, client_id, seat_number, state)
FROM booking_snapshot WHERE NOT contains(state, '#')
"""

JSON_STREAM_INGEST_SQL = """
SELECT CASE topic WHEN 'air-clients' THEN 'clients' WHEN 'air-flights' THEN 'flights' ELSE 'bookings' END AS stream,
  json_extract_string(value, '$.OP') AS op, rowtime, "partition", "offset",
  CASE WHEN topic IN ('air-clients', 'air-flights') THEN json_extract(key, '$.ID')::BIGINT END AS id,
  CASE WHEN topic = 'air-bookings' THEN json_extract(key, '$.FLIGHT_ID')::BIGINT END AS flight_id,
  CASE WHEN topic = 'air-bookings' THEN json_extract(key, '$.CLIENT_ID')::BIGINT END AS client_id,
  CASE WHEN topic = 'air-clients' THEN json_extract_string(value, '$.FIRSTNAME') END AS firstname,
  CASE WHEN topic = 'air-clients' THEN json_extract_string(value, '$.LASTNAME') END AS lastname,
  CASE WHEN topic = 'air-clients' THEN json_extract_string(value, '$.EMAIL') END AS email,
  CASE WHEN topic = 'air-flights' THEN epoch_ms(json_extract(value, '$.DEPARTURE')::BIGINT) AT TIME ZONE 'UTC' END
    AS departure,
  CASE WHEN topic = 'air-bookings' THEN json_extract(value, '$.SEAT_NUMBER')::INTEGER END AS seat_number
FROM stream_records WHERE topic IN ('air-clients', 'air-flights', 'air-bookings')
"""

AIRPORT_CSV_IMPORT_SQL = """
SELECT line_no, f[2] AS iata_code, f[1] AS name FROM (
  SELECT line_no, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM import_lines WHERE file = 'airports.csv')
WHERE len(f) >= 2
"""

BRAND_LIST_IMPORT_SQL = "SELECT line_no, line AS brand FROM import_lines WHERE file = 'aircraft_brands.txt' AND line <> ''"

CLIENT_CSV_IMPORT_SQL = """
WITH c AS (
  SELECT file, line_no,
    string_split(regexp_replace(regexp_replace(regexp_replace(line, '\\r$', ''), '^\\x{FEFF}', ''), ',+$', ''), ',') AS f
  FROM import_lines WHERE starts_with(file, 'clients_')
)
SELECT row_number() OVER (ORDER BY file, line_no)::BIGINT AS id, f[1] AS firstname, f[2] AS lastname, f[3] AS email
FROM c WHERE len(f) >= 3
"""
