"""Live tables and stateless filters over the JSON booking streams.

``stream_latest_table`` keeps, per stream and key, the newest record by (partition,
offset) in a table of hash buckets. A micro-batch reads and rewrites only the buckets of
the keys it changes, and a lookup reads only the buckets of the keys it asks for. Deleted
keys stay in the table with their last record, so that late records do not revive them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.session import new_run_dir
from skyledger.sources.buckets import BucketedTable
from skyledger.sources.streams import decode_streams
from skyledger.sources.tables import read_table, read_table_stream
from skyledger.streaming.incremental import run_to_end

KEYS = ("stream", "id", "flight_id", "client_id")
FIELDS = ("firstname", "lastname", "email", "departure", "seat_number")


def latest_records(decoded: DataFrame) -> DataFrame:
    """Per (stream, key): the newest record, by (partition, offset)."""
    newest = F.max_by(F.struct("op", *FIELDS, "partition", "offset"), F.struct("partition", "offset"))
    return decoded.groupBy(*KEYS).agg(newest.alias("_last")).select(*KEYS, "_last.*")


def _kept(spark: SparkSession, root: str) -> BucketedTable:
    return BucketedTable(spark, f"{root}/latest", KEYS, part="stream")


def stream_latest_table(spark: SparkSession, base_dir: str, root: str | None = None,
                        max_files_per_trigger: int | None = None, source: DataFrame | None = None) -> DataFrame:
    """Keep the live table of the three streams; returns it once all available input is in.

    ``source`` is any stream of raw records to read instead of the folder's ``stream_records``."""
    root = root or new_run_dir(spark, "stream_latest_table")
    records = source if source is not None else read_table_stream(spark, base_dir, "stream_records", max_files_per_trigger)

    def step(batch: DataFrame, batch_id: int) -> None:
        _kept(batch.sparkSession, root).update(latest_records(decode_streams(batch)), latest_records)

    run_to_end(records, step, f"{root}/_checkpoint")
    return _kept(spark, root).rows().where("op != 'd'").select(*KEYS, *FIELDS)


def materialized_lookup(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Materialise the client stream as a keyed table and look up the client ids requested
    in the command batch; ids absent from the table give no row."""
    root = root or new_run_dir(spark, "materialized_lookup")
    stream_latest_table(spark, base_dir, root)
    none = F.lit(None).cast("long")
    wanted = read_table(spark, base_dir, "command_batch").where(F.col("client_id").isNotNull()).select(
        F.lit("clients").alias("stream"), F.col("client_id").alias("id"), none.alias("flight_id"), none.alias("client_id")
    )
    found = _kept(spark, root).rows(having=wanted).where("stream = 'clients' and op != 'd'")
    return found.join(wanted, "id", "left_semi").select("id", "firstname", "lastname", "email")


def _run_filter(spark: SparkSession, base_dir: str, job: str, rows: DataFrame, root: str | None) -> DataFrame:
    root = root or new_run_dir(spark, job)
    query = (
        rows.writeStream.format("parquet").option("path", f"{root}/out")
        .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{root}/out")


def stream_key_filter(spark: SparkSession, base_dir: str, client_id: int = 7, root: str | None = None,
                      source: DataFrame | None = None) -> DataFrame:
    """Follow one client's records live, with their record time (default: client 7)."""
    decoded = decode_streams(source if source is not None else read_table_stream(spark, base_dir, "stream_records"))
    rows = decoded.where((F.col("stream") == "clients") & (F.col("id") == client_id)).select(
        "partition", "offset", "rowtime", "op", "firstname", "lastname", "email"
    )
    return _run_filter(spark, base_dir, "stream_key_filter", rows, root)


def stream_prefix_filter(spark: SparkSession, base_dir: str, prefix: str = "A", root: str | None = None,
                         source: DataFrame | None = None) -> DataFrame:
    """Client records whose first name starts with ``prefix`` (case-sensitive)."""
    decoded = decode_streams(source if source is not None else read_table_stream(spark, base_dir, "stream_records"))
    rows = decoded.where(
        (F.col("stream") == "clients") & F.col("firstname").isNotNull() & F.col("firstname").startswith(prefix)
    ).select("partition", "offset", "id", "rowtime", "op", "firstname", "lastname", "email")
    return _run_filter(spark, base_dir, "stream_prefix_filter", rows, root)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_LATEST_PER_KEY = """
WITH d AS (
  SELECT CASE topic WHEN 'air-clients' THEN 'clients' WHEN 'air-flights' THEN 'flights' ELSE 'bookings' END AS stream,
    "partition", "offset",
    CASE WHEN topic <> 'air-bookings' THEN json_extract(key, '$.ID')::BIGINT END AS id,
    CASE WHEN topic = 'air-bookings' THEN json_extract(key, '$.FLIGHT_ID')::BIGINT END AS flight_id,
    CASE WHEN topic = 'air-bookings' THEN json_extract(key, '$.CLIENT_ID')::BIGINT END AS client_id,
    CASE WHEN topic = 'air-clients' THEN json_extract_string(value, '$.FIRSTNAME') END AS firstname,
    CASE WHEN topic = 'air-clients' THEN json_extract_string(value, '$.LASTNAME') END AS lastname,
    CASE WHEN topic = 'air-clients' THEN json_extract_string(value, '$.EMAIL') END AS email,
    CASE WHEN topic = 'air-flights' THEN epoch_ms(json_extract(value, '$.DEPARTURE')::BIGINT) AT TIME ZONE 'UTC' END
      AS departure,
    CASE WHEN topic = 'air-bookings' THEN json_extract(value, '$.SEAT_NUMBER')::INTEGER END AS seat_number,
    json_extract_string(value, '$.OP') AS op
  FROM stream_records WHERE topic IN ('air-clients', 'air-flights', 'air-bookings')
),
r AS (SELECT *, row_number() OVER (PARTITION BY stream, id, flight_id, client_id
                                   ORDER BY "partition" DESC, "offset" DESC) AS rn FROM d)
SELECT stream, id, flight_id, client_id, firstname, lastname, email, departure, seat_number
FROM r WHERE rn = 1 AND op IS DISTINCT FROM 'd'
"""

STREAM_LATEST_TABLE_SQL = _LATEST_PER_KEY

MATERIALIZED_LOOKUP_SQL = (
    "SELECT id, firstname, lastname, email FROM (" + _LATEST_PER_KEY + ") WHERE stream = 'clients' AND id IN "
    "(SELECT client_id FROM command_batch WHERE client_id IS NOT NULL)"
)

STREAM_KEY_FILTER_SQL = """
SELECT "partition", "offset", rowtime, json_extract_string(value, '$.OP') AS op,
  json_extract_string(value, '$.FIRSTNAME') AS firstname, json_extract_string(value, '$.LASTNAME') AS lastname,
  json_extract_string(value, '$.EMAIL') AS email
FROM stream_records WHERE topic = 'air-clients' AND json_extract(key, '$.ID')::BIGINT = 7
"""

STREAM_PREFIX_FILTER_SQL = """
SELECT "partition", "offset", json_extract(key, '$.ID')::BIGINT AS id, rowtime, json_extract_string(value, '$.OP') AS op,
  json_extract_string(value, '$.FIRSTNAME') AS firstname, json_extract_string(value, '$.LASTNAME') AS lastname,
  json_extract_string(value, '$.EMAIL') AS email
FROM stream_records
WHERE topic = 'air-clients' AND starts_with(json_extract_string(value, '$.FIRSTNAME'), 'A')
"""
