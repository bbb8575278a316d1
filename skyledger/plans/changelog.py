"""Jobs over the change-data-capture export: decoding, state, history and status.

The CDC log of a data folder is its ``cdc_records`` table decoded by
``skyledger.sources.cdc``: repeats of (topic, key, value) count once, snapshot
reads count as creates, and a key's events are ordered by (event time,
partition, offset).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.functions.columns import joined_key, wallclock_to_epoch_ms
from skyledger.operators.asof import asof_latest
from skyledger.operators.ordering import latest_per_key, number_within_key, with_previous
from skyledger.operators.state import (
    create_only_state,
    latest_state,
    live_rows,
    newest_events,
    reconcile_status,
    version_history,
)
from skyledger.schemas import ENTITY_COLUMNS, ENTITY_KEYS, IMAGE_COLUMNS, LOG_COLUMNS
from skyledger.session import new_run_dir
from skyledger.sources.buckets import BucketedTable
from skyledger.sources.cdc import EVENT_ORDER, cdc_log, decode_cdc, decode_records, entity_events
from skyledger.sources.tables import read_table


def _values(entity: str) -> list[str]:
    return [c for c in ENTITY_COLUMNS[entity] if c not in ENTITY_KEYS[entity]]


def change_log(spark: SparkSession, base_dir: str, with_before: bool = False) -> DataFrame:
    """The typed CDC log of the folder's ``cdc_records``."""
    return cdc_log(read_table(spark, base_dir, "cdc_records"), with_before)


def stored_change_log(spark: SparkSession, base_dir: str, with_before: bool = False, entity: str | None = None) -> DataFrame:
    """Decode the folder's CDC export once, write the typed log (partitioned by entity) to
    the work folder and return the stored copy, of one ``entity`` only if given.

    Jobs that read the log in several branches use this, so the JSON is parsed
    once and every branch scans compact, column-pruned parquet instead."""
    path = new_run_dir(spark, "change_log")
    log = change_log(spark, base_dir, with_before)
    if entity:
        log = log.where(F.col("entity") == entity)
    log.write.partitionBy("entity").parquet(path)
    return spark.read.schema(log.schema).parquet(path)  # an empty log has no file to tell its columns


def events_of(spark: SparkSession, base_dir: str, entity: str, log: DataFrame | None = None) -> DataFrame:
    """Events of ``entity``, from ``log`` when given, else decoded from the raw export."""
    return entity_events(log if log is not None else change_log(spark, base_dir), entity)


# ---------------------------------------------------------------- decoding


def write_decoded(records: DataFrame, path: str) -> None:
    """Write decoded records in one pass: the typed log under kind=event, partitioned by
    entity and UTC event date (for pruning by both), the quarantine under kind=rejected.

    The rebalance hint groups rows by folder but lets adaptive execution split a
    folder that holds a large share of the rows over several writer tasks."""
    rejected = F.col("reason").isNotNull()
    day = F.date_from_unix_date(F.floor(F.unix_seconds("event_ts") / 86400).cast("int"))
    (
        records.withColumn("kind", F.when(rejected, "rejected").otherwise("event"))
        .withColumn("event_date", F.when(~rejected, day))
        .hint("rebalance", "kind", "entity", "event_date")
        .write.partitionBy("kind", "entity", "event_date")
        .parquet(path)
    )


def cdc_ingest(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Decode the CDC export into the typed, deduplicated change log; write it and the quarantine
    to the new folder ``target``. Returns the written log (one row per event, r reported as c)."""
    target = target or new_run_dir(spark, "cdc_ingest") + "/records"
    records = decode_records(read_table(spark, base_dir, "cdc_records"))
    write_decoded(records, target)
    return _stored(spark, target, records.schema).where(F.col("kind") == "event").select(*LOG_COLUMNS)


def _stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    # An empty export leaves no file to tell the columns.
    return spark.read.schema(T.StructType([*schema, T.StructField("kind", T.StringType())])).parquet(path)


def stored_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The quarantined records that ``cdc_ingest`` wrote to ``path``, with the reason."""
    return spark.read.parquet(path).where(F.col("kind") == "rejected").select("topic", "partition", "offset", "reason")


def cdc_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw CDC records that are neither tombstones nor decodable, with the reason."""
    return decode_cdc(read_table(spark, base_dir, "cdc_records")).quarantine


def cdc_rekey_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Client events re-keyed as (id, flat JSON of the event image) for key-value consumers."""
    ev = events_of(spark, base_dir, "Client")
    image = F.struct("id", "firstname", "lastname", "email")
    return ev.select(
        "partition", "offset", "id", "op", F.to_json(image, {"ignoreNullFields": "false"}).alias("image_json")
    )


# ---------------------------------------------------------------- state


def latest_client_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_state(events_of(spark, base_dir, "Client"), ["id"], _values("Client"))


def latest_flight_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_state(events_of(spark, base_dir, "Flight"), ["id"], _values("Flight"))


def latest_booking_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_state(events_of(spark, base_dir, "Booking"), ["flight_id", "client_id"], _values("Booking"))


def airport_state_from_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return create_only_state(events_of(spark, base_dir, "Airport"), ["iata_code"], ["name"])


def aircraft_state_from_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return create_only_state(events_of(spark, base_dir, "Aircraft"), ["id"], ["brand", "seats"])


def current_clients(spark: SparkSession, base_dir: str) -> DataFrame:
    return live_rows(events_of(spark, base_dir, "Client"), ["id"], _values("Client"))


def current_flights(spark: SparkSession, base_dir: str) -> DataFrame:
    return live_rows(events_of(spark, base_dir, "Flight"), ["id"], _values("Flight"))


# ---------------------------------------------------------------- history


def client_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return version_history(events_of(spark, base_dir, "Client"), ["id"], _values("Client"))


def flight_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return version_history(events_of(spark, base_dir, "Flight"), ["id"], _values("Flight"))


def booking_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return version_history(events_of(spark, base_dir, "Booking"), ["flight_id", "client_id"], _values("Booking"))


def _requested_history(spark: SparkSession, base_dir: str, entity: str, requested: DataFrame, snapshot: str) -> DataFrame:
    """All versions of the ``requested`` keys only: other keys' events are dropped before
    any numbering. A key without events gives one row with status NEVER_PRESENT."""
    keys, values = list(ENTITY_KEYS[entity]), _values(entity)
    events = events_of(spark, base_dir, entity).join(requested, keys, "left_semi")
    versions = number_within_key(events.select(*keys, *values, *EVENT_ORDER, "op"), keys, EVENT_ORDER, "version")
    live = read_table(spark, base_dir, snapshot).select(*keys).distinct().withColumn("_live", F.lit(True))
    status = F.when(F.col("version").isNull(), "NEVER_PRESENT").when(F.col("_live"), "PRESENT").otherwise("DELETED")
    return requested.join(versions, keys, "left").join(live, keys, "left").select(
        *keys, F.col("version").cast("int").alias("version"), status.alias("status"), "op", "event_ts", *values
    )


def client_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of the clients that the command batch names, with their status."""
    requested = _requested(spark, base_dir, "client_id").withColumnRenamed("client_id", "id")
    return _requested_history(spark, base_dir, "Client", requested, "client_snapshot")


def flight_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of the flights that the command batch names, with their status."""
    requested = _requested(spark, base_dir, "flight_id").withColumnRenamed("flight_id", "id")
    return _requested_history(spark, base_dir, "Flight", requested, "flight_snapshot")


def booking_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of the bookings that the command batch names, with their status."""
    requested = _requested(spark, base_dir, "flight_id", "client_id")
    return _requested_history(spark, base_dir, "Booking", requested, "booking_snapshot")


def seat_index(booking_events: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Booking events indexed by seat: 'occupied' for the after image's seat of c/u,
    'vacated' for the before seat of a d or of a u that moved seats.

    ``booking_events`` carry the image columns and ``before_seat_number``; ``extra``
    columns are carried along."""
    occupied = booking_events.where(F.col("op").isin("c", "u")).select(
        "flight_id", "seat_number", "partition", "offset", "client_id", F.lit("occupied").alias("change"), "event_ts",
        *extra,
    )
    moved = (F.col("op") == "u") & ~F.col("before_seat_number").eqNullSafe(F.col("seat_number"))
    vacated = booking_events.where((F.col("op") == "d") | moved).select(
        "flight_id",
        F.when(F.col("op") == "d", F.col("seat_number")).otherwise(F.col("before_seat_number")).alias("seat_number"),
        "partition",
        "offset",
        "client_id",
        F.lit("vacated").alias("change"),
        "event_ts",
        *extra,
    )
    return occupied.unionByName(vacated)


def booking_events_with_before(spark: SparkSession, base_dir: str, log: DataFrame | None = None) -> DataFrame:
    """Booking events with the before image's seat (from ``log`` when given, which must
    carry ``before_seat_number``)."""
    log = (log if log is not None else change_log(spark, base_dir, with_before=True)).where(F.col("entity") == "Booking")
    return log.select("op", "event_ts", "partition", "offset", *ENTITY_COLUMNS["Booking"], "before_seat_number")


def seat_occupancy_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return seat_index(booking_events_with_before(spark, base_dir))


# ---------------------------------------------------------------- lookups and status


def _requested(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    cb = read_table(spark, base_dir, "command_batch")
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return cb.where(cond).select(*cols).distinct()


def client_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requested client ids (from the command batch): live values and status."""
    keys = _requested(spark, base_dir, "client_id").withColumnRenamed("client_id", "id")
    snapshot = read_table(spark, base_dir, "client_snapshot")
    return reconcile_status(keys, ["id"], snapshot, latest_client_state(spark, base_dir), _values("Client"))


def flight_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requested flight ids: live row and status."""
    keys = _requested(spark, base_dir, "flight_id").withColumnRenamed("flight_id", "id")
    snapshot = read_table(spark, base_dir, "flight_snapshot")
    return reconcile_status(keys, ["id"], snapshot, latest_flight_state(spark, base_dir), _values("Flight"))


def seat_of_client(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requested (flight, client) pairs: booked seat and status."""
    keys = _requested(spark, base_dir, "flight_id", "client_id")
    snapshot = read_table(spark, base_dir, "booking_snapshot")
    out = reconcile_status(
        keys, ["flight_id", "client_id"], snapshot, latest_booking_state(spark, base_dir), ["seat_number"]
    )
    return out.select("flight_id", "client_id", "seat_number", "status")


def reconcile_client_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every client known to the live table, the log or the command batch, with one status.

    versions counts the key's logged events."""
    snapshot = read_table(spark, base_dir, "client_snapshot")
    events = events_of(spark, base_dir, "Client", stored_change_log(spark, base_dir, entity="Client"))
    counts = events.groupBy("id").agg(F.count(F.lit(1)).alias("versions"))
    keys = (
        snapshot.select("id")
        .unionByName(events.select("id"))
        .unionByName(_requested(spark, base_dir, "client_id").withColumnRenamed("client_id", "id"))
        .where(F.col("id").isNotNull())
        .distinct()
    )
    status = reconcile_status(keys, ["id"], snapshot, latest_state(events, ["id"], _values("Client")), _values("Client"))
    return status.join(counts, "id", "left").select(
        "id", "status", "firstname", "lastname", "email", F.coalesce("versions", F.lit(0)).cast("long").alias("versions")
    )


def seat_occupant(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requested (flight, seat) pairs: who sits there now, or who last sat there."""
    keys = _requested(spark, base_dir, "flight_id", "seat_number")
    live = read_table(spark, base_dir, "booking_snapshot").select(
        "flight_id", "seat_number", F.col("client_id").alias("_live_client")
    )
    live = latest_per_key(live, ["flight_id", "seat_number"], ["_live_client"], ["_live_client"])
    log = stored_change_log(spark, base_dir, with_before=True)
    index = seat_index(booking_events_with_before(spark, base_dir, log))
    last_occupied = latest_per_key(
        index.where(F.col("change") == "occupied"), ["flight_id", "seat_number"], EVENT_ORDER, ["client_id"],
        prefix="_past_",
    )
    indexed = index.select("flight_id", "seat_number").distinct().withColumn("_indexed", F.lit(True))
    j = (
        keys.join(live, ["flight_id", "seat_number"], "left")
        .join(indexed, ["flight_id", "seat_number"], "left")
        .join(last_occupied, ["flight_id", "seat_number"], "left")
    )
    client = F.when(F.col("_live_client").isNotNull(), F.col("_live_client")).when(
        F.col("_indexed"), F.col("_past_client_id")
    )
    status = (
        F.when(F.col("_live_client").isNotNull(), F.lit("PRESENT"))
        .when(F.col("_indexed"), F.lit("DELETED"))
        .otherwise(F.lit("NEVER_PRESENT"))
    )
    seated = j.select("flight_id", "seat_number", client.alias("client_id"), status.alias("status"))
    snap = read_table(spark, base_dir, "client_snapshot").select(
        F.col("id").alias("client_id"), *[F.col(c).alias("_s_" + c) for c in _values("Client")]
    ).withColumn("_in_s", F.lit(True))
    logged = latest_state(events_of(spark, base_dir, "Client", log), ["id"], _values("Client")).select(
        F.col("id").alias("client_id"), *[F.col(c).alias("_l_" + c) for c in _values("Client")]
    )
    named = seated.join(snap, "client_id", "left").join(logged, "client_id", "left")
    names = [F.when(F.col("_in_s"), F.col("_s_" + c)).otherwise(F.col("_l_" + c)).alias(c) for c in _values("Client")]
    return named.select("flight_id", "seat_number", "client_id", "status", *names)


# ---------------------------------------------------------------- snapshot comparison


def snapshot_log_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys where a live snapshot and the newest logged image disagree, per entity."""
    log = stored_change_log(spark, base_dir)
    parts = []
    for entity, table in (("Client", "client_snapshot"), ("Flight", "flight_snapshot"), ("Booking", "booking_snapshot")):
        keys = list(ENTITY_KEYS[entity])
        values = _values(entity)
        snap = read_table(spark, base_dir, table).select(
            *keys, *[F.col(v).alias("_s_" + v) for v in values]
        ).withColumn("_in_s", F.lit(True))
        logged = latest_state(events_of(spark, base_dir, entity, log), keys, values).select(
            *keys, *[F.col(v).alias("_l_" + v) for v in values], "status"
        )
        j = snap.join(logged, keys, "full_outer")
        differs = None
        for v in values:
            d = ~F.col("_s_" + v).eqNullSafe(F.col("_l_" + v))
            differs = d if differs is None else differs | d
        in_s = F.coalesce(F.col("_in_s"), F.lit(False))
        log_live = F.coalesce(F.col("status") == "PRESENT", F.lit(False))
        kind = (
            F.when(in_s & ~log_live, F.lit("missing_in_log"))
            .when(~in_s & log_live, F.lit("missing_in_snapshot"))
            .when(in_s & log_live & differs, F.lit("value_mismatch"))
        )
        parts.append(
            j.select(F.lit(entity).alias("entity"), joined_key(*keys).alias("row_key"), kind.alias("kind")).where(
                F.col("kind").isNotNull()
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CUTOFF_MS = 1625097600000  # 2021-07-01 00:00 UTC, the split point of the two-version jobs


def snapshot_to_changes(spark: SparkSession, base_dir: str, cutoff_ms: int = CUTOFF_MS) -> DataFrame:
    """The c/u/d events turning the clients live before the cutoff (from the log) into the
    client snapshot, as a capture service would emit them."""
    events = events_of(spark, base_dir, "Client").where(F.col("event_ts") < F.timestamp_millis(F.lit(cutoff_ms)))
    old = live_rows(events, ["id"], _values("Client"))
    new = read_table(spark, base_dir, "client_snapshot").select("id", *_values("Client"))
    return changes_between(old, new, ["id"], _values("Client"))


def changes_between(old: DataFrame, new: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Net change events between two versions of a table (full outer join on the key)."""
    o = old.select(*keys, *[F.col(v).alias("before_" + v) for v in values]).withColumn("_o", F.lit(True))
    n = new.select(*keys, *[F.col(v).alias("after_" + v) for v in values]).withColumn("_n", F.lit(True))
    j = o.join(n, keys, "full_outer")
    differs = None
    for v in values:
        d = ~F.col("before_" + v).eqNullSafe(F.col("after_" + v))
        differs = d if differs is None else differs | d
    op = (
        F.when(F.col("_o").isNull(), F.lit("c"))
        .when(F.col("_n").isNull(), F.lit("d"))
        .when(differs, F.lit("u"))
    )
    return j.select(*keys, op.alias("op"), *[f"before_{v}" for v in values], *[f"after_{v}" for v in values]).where(
        F.col("op").isNotNull()
    )


# ---------------------------------------------------------------- log-only analytics


def top_occupancy_from_log(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k fullest flights from the booking and flight change logs alone."""
    log = stored_change_log(spark, base_dir)
    bookings = live_rows(entity_events(log, "Booking"), ["flight_id", "client_id"], _values("Booking"))
    flights = live_rows(entity_events(log, "Flight"), ["id"], _values("Flight"))
    aircraft = read_table(spark, base_dir, "aircraft").select(F.col("id").alias("aircraft_id"), "seats")
    counts = bookings.groupBy("flight_id").agg(F.count(F.lit(1)).alias("bookings"))
    cap = flights.select(F.col("id").alias("flight_id"), "aircraft_id").join(aircraft, "aircraft_id", "inner")
    both = counts.join(cap, "flight_id", "inner")
    ratio = F.try_divide(F.col("bookings").cast("double"), F.col("seats").cast("double"))
    occ = both.select("flight_id", "bookings", ratio.alias("ratio"), F.round(ratio, 4).alias("occupancy"))
    order = [F.col("ratio").desc(), F.col("flight_id").asc()]
    top = occ.orderBy(*order).limit(k)
    # The rank window runs over the k rows left after the top-k.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "flight_id", "bookings", "occupancy"
    )


def client_change_bursts_log(spark: SparkSession, base_dir: str, window: str = "30 seconds",
                             min_events: int = 3) -> DataFrame:
    """Bursts of at least ``min_events`` Client events in one tumbling window of the log.

    A grouped aggregate per (client, window): a busy client is combined map-side."""
    ev = events_of(spark, base_dir, "Client")
    last = F.max_by(F.struct("firstname", "lastname", "email"), F.struct(*EVENT_ORDER))
    agg = ev.groupBy("id", F.window("event_ts", window).alias("w")).agg(
        F.count(F.lit(1)).alias("c"), last.alias("last")
    )
    return agg.where(F.col("c") >= min_events).select(
        "id",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "c",
        F.col("last.firstname").alias("last_firstname"),
        F.col("last.lastname").alias("last_lastname"),
        F.col("last.email").alias("last_email"),
    )


def pre_departure_updates_log(spark: SparkSession, base_dir: str, horizon_ms: int = 86_400_000) -> DataFrame:
    """Booking updates within ``horizon_ms`` before (or any time after) the departure the
    flight had at that moment, by an as-of join on the flight's log."""
    log = stored_change_log(spark, base_dir)
    updates = entity_events(log, "Booking").where(F.col("op") == "u").select(
        "partition", "offset", "flight_id", "client_id", "event_ts"
    )
    flights = entity_events(log, "Flight").select(
        F.col("id").alias("flight_id"), "event_ts", "partition", "offset", "op", "datetime"
    )
    matched = asof_latest(
        updates, flights, key="flight_id", order=list(EVENT_ORDER), carry=["op", "datetime"], inclusive=False
    )
    departure = F.when(F.col("_asof_op") != "d", F.col("_asof_datetime"))
    diff = wallclock_to_epoch_ms(departure) - F.unix_millis("event_ts")
    out = matched.select(
        "partition", "offset", "flight_id", "client_id", "event_ts", departure.alias("departure"), diff.alias("diff")
    )
    return out.where(F.col("diff") <= horizon_ms)



# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each statement reads the folder's tables as views named after them. ``log`` is the
# typed CDC log: one row per unique (topic, key, value) at its lowest (partition,
# offset), with op r reported as c, the image (after for c/u, before for d) and the
# before image's seat for bookings.

CDC_LOG_CTE = """
uniq AS (
  SELECT topic, "partition", "offset", key, value FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, key, value ORDER BY "partition", "offset") AS rn
    FROM cdc_records) WHERE rn = 1
),
parsed AS (
  SELECT *,
    split_part(try(json_extract_string(key, '$.schema.name')), '.', 3) AS entity,
    try(json_extract(value, '$.payload')) AS payload
  FROM uniq WHERE value IS NOT NULL
),
good AS (
  SELECT *, json_extract_string(payload, '$.op') AS raw_op FROM parsed
  WHERE entity IN ('Client', 'Flight', 'Booking', 'Aircraft', 'Airport')
    AND json_type(payload) = 'OBJECT'
    AND json_extract_string(payload, '$.op') IN ('c', 'r', 'u', 'd')
),
imaged AS (
  SELECT *, CASE WHEN raw_op = 'd' THEN json_extract(payload, '$.before') ELSE json_extract(payload, '$.after') END AS img
  FROM good
),
log AS (
  SELECT entity,
    CASE WHEN raw_op = 'r' THEN 'c' ELSE raw_op END AS op,
    epoch_ms(json_extract(payload, '$.ts_ms')::BIGINT) AT TIME ZONE 'UTC' AS event_ts,
    "partition", "offset",
    CASE WHEN entity IN ('Client', 'Flight', 'Aircraft') THEN json_extract(img, '$.id')::BIGINT END AS id,
    CASE WHEN entity = 'Airport' THEN json_extract_string(img, '$.iata_code') END AS iata_code,
    CASE WHEN entity = 'Booking' THEN json_extract(img, '$.flight_id')::BIGINT END AS flight_id,
    CASE WHEN entity = 'Booking' THEN json_extract(img, '$.client_id')::BIGINT END AS client_id,
    CASE WHEN entity = 'Client' THEN json_extract_string(img, '$.firstname') END AS firstname,
    CASE WHEN entity = 'Client' THEN json_extract_string(img, '$.lastname') END AS lastname,
    CASE WHEN entity = 'Client' THEN json_extract_string(img, '$.email') END AS email,
    CASE WHEN entity = 'Flight' THEN epoch_ms(json_extract(img, '$.datetime')::BIGINT) END AS datetime,
    CASE WHEN entity = 'Flight' THEN json_extract_string(img, '$.departure_iata_code') END AS departure_iata_code,
    CASE WHEN entity = 'Flight' THEN json_extract_string(img, '$.arrival_iata_code') END AS arrival_iata_code,
    CASE WHEN entity = 'Flight' THEN json_extract(img, '$.aircraft_id')::BIGINT END AS aircraft_id,
    CASE WHEN entity = 'Booking' THEN json_extract(img, '$.seat_number')::INTEGER END AS seat_number,
    CASE WHEN entity = 'Booking' THEN json_extract_string(img, '$.state') END AS state,
    CASE WHEN entity = 'Aircraft' THEN json_extract_string(img, '$.brand') END AS brand,
    CASE WHEN entity = 'Aircraft' THEN json_extract(img, '$.seats')::INTEGER END AS seats,
    CASE WHEN entity = 'Airport' THEN json_extract_string(img, '$.name') END AS name,
    CASE WHEN entity = 'Booking' THEN json_extract(payload, '$.before.seat_number')::INTEGER END AS before_seat_number
  FROM imaged
)
"""

CDC_INGEST_SQL = "WITH " + CDC_LOG_CTE + """
SELECT entity, op, event_ts, "partition", "offset", id, iata_code, flight_id, client_id, firstname, lastname,
       email, datetime, departure_iata_code, arrival_iata_code, aircraft_id, seat_number, state, brand, seats, name
FROM log
"""

CDC_QUARANTINE_SQL = """
WITH uniq AS (
  SELECT topic, "partition", "offset", key, value FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, key, value ORDER BY "partition", "offset") AS rn
    FROM cdc_records) WHERE rn = 1
),
parsed AS (
  SELECT *, split_part(try(json_extract_string(key, '$.schema.name')), '.', 3) AS entity,
         try(json_extract(value, '$.payload')) AS payload
  FROM uniq WHERE value IS NOT NULL
)
SELECT topic, "partition", "offset",
  CASE WHEN entity IS NULL OR entity NOT IN ('Client', 'Flight', 'Booking', 'Aircraft', 'Airport') THEN 'unknown_table'
       WHEN payload IS NULL OR json_type(payload) <> 'OBJECT' THEN 'bad_json'
       ELSE 'bad_op' END AS reason
FROM parsed
WHERE entity IS NULL OR entity NOT IN ('Client', 'Flight', 'Booking', 'Aircraft', 'Airport')
   OR payload IS NULL OR json_type(payload) <> 'OBJECT'
   OR coalesce(json_extract_string(payload, '$.op') NOT IN ('c', 'r', 'u', 'd'), true)
"""


def _latest_sql(entity: str, keys: str, values: str) -> str:
    return "WITH " + CDC_LOG_CTE + f"""
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY event_ts DESC, "partition" DESC, "offset" DESC) AS rn
  FROM log WHERE entity = '{entity}'
)
SELECT {keys}, {values}, CASE WHEN op = 'd' THEN 'DELETED' ELSE 'PRESENT' END AS status,
       op AS last_op, event_ts AS last_event_ts
FROM ranked WHERE rn = 1
"""


LATEST_CLIENT_STATE_SQL = _latest_sql("Client", "id", "firstname, lastname, email")
LATEST_FLIGHT_STATE_SQL = _latest_sql(
    "Flight", "id", "datetime, departure_iata_code, arrival_iata_code, aircraft_id"
)
LATEST_BOOKING_STATE_SQL = _latest_sql("Booking", "flight_id, client_id", "seat_number, state")


def _history_sql(entity: str, keys: str, values: str) -> str:
    return "WITH " + CDC_LOG_CTE + f"""
, ev AS (SELECT * FROM log WHERE entity = '{entity}'),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY event_ts, "partition", "offset")::INTEGER AS version,
         last_value(op) OVER (PARTITION BY {keys} ORDER BY event_ts, "partition", "offset"
                              ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_op
  FROM ev
)
SELECT {keys}, version, op, event_ts, {values}, CASE WHEN last_op = 'd' THEN 'DELETED' ELSE 'PRESENT' END AS status
FROM numbered
"""


CLIENT_VERSION_HISTORY_SQL = _history_sql("Client", "id", "firstname, lastname, email")
FLIGHT_VERSION_HISTORY_SQL = _history_sql(
    "Flight", "id", "datetime, departure_iata_code, arrival_iata_code, aircraft_id"
)
BOOKING_VERSION_HISTORY_SQL = _history_sql("Booking", "flight_id, client_id", "seat_number, state")


def _requested_history_sql(entity: str, keys: str, requested: str, values: str) -> str:
    return "WITH " + CDC_LOG_CTE + f"""
, asked AS (SELECT DISTINCT {requested} FROM command_batch),
versions AS (
  SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY event_ts, "partition", "offset")::INTEGER AS version
  FROM log WHERE entity = '{entity}'),
live AS (SELECT DISTINCT {keys}, true AS is_live FROM {entity.lower()}_snapshot)
SELECT {keys}, version, CASE WHEN version IS NULL THEN 'NEVER_PRESENT' WHEN is_live THEN 'PRESENT' ELSE 'DELETED' END AS status,
       op, event_ts, {values}
FROM (SELECT * FROM asked WHERE ({keys}) IS NOT NULL) LEFT JOIN (SELECT {keys}, version, op, event_ts, {values} FROM versions) USING ({keys})
LEFT JOIN live USING ({keys})
"""


CLIENT_HISTORY_SQL = _requested_history_sql("Client", "id", "client_id AS id", "firstname, lastname, email")
FLIGHT_HISTORY_SQL = _requested_history_sql(
    "Flight", "id", "flight_id AS id", "datetime, departure_iata_code, arrival_iata_code, aircraft_id"
)
BOOKING_HISTORY_SQL = _requested_history_sql(
    "Booking", "flight_id, client_id", "flight_id, client_id", "seat_number, state"
).replace("(flight_id, client_id) IS NOT NULL", "flight_id IS NOT NULL AND client_id IS NOT NULL")

CURRENT_CLIENTS_SQL = (
    "SELECT id, firstname, lastname, email FROM ("
    + LATEST_CLIENT_STATE_SQL
    + ") WHERE status = 'PRESENT'"
)
CURRENT_FLIGHTS_SQL = (
    "SELECT id, datetime, departure_iata_code, arrival_iata_code, aircraft_id FROM ("
    + LATEST_FLIGHT_STATE_SQL
    + ") WHERE status = 'PRESENT'"
)

AIRPORT_STATE_FROM_LOG_SQL = "WITH " + CDC_LOG_CTE + """
SELECT iata_code, name FROM (
  SELECT *, row_number() OVER (PARTITION BY iata_code ORDER BY event_ts DESC, "partition" DESC, "offset" DESC) rn
  FROM log WHERE entity = 'Airport' AND op = 'c') WHERE rn = 1
"""

AIRCRAFT_STATE_FROM_LOG_SQL = "WITH " + CDC_LOG_CTE + """
SELECT id, brand, seats FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY event_ts DESC, "partition" DESC, "offset" DESC) rn
  FROM log WHERE entity = 'Aircraft' AND op = 'c') WHERE rn = 1
"""

SEAT_OCCUPANCY_HISTORY_SQL = "WITH " + CDC_LOG_CTE + """
, b AS (SELECT * FROM log WHERE entity = 'Booking')
SELECT flight_id, seat_number, "partition", "offset", client_id, 'occupied' AS change, event_ts FROM b WHERE op IN ('c', 'u')
UNION ALL
SELECT flight_id, CASE WHEN op = 'd' THEN seat_number ELSE before_seat_number END, "partition", "offset", client_id,
       'vacated', event_ts
FROM b WHERE op = 'd' OR (op = 'u' AND before_seat_number IS DISTINCT FROM seat_number)
"""

CLIENT_CHANGE_BURSTS_LOG_SQL = "WITH " + CDC_LOG_CTE + """
, ev AS (
  SELECT *, to_timestamp(floor(epoch_us(event_ts) / 30000000) * 30) AS window_start FROM log WHERE entity = 'Client'
),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY id, window_start) AS c,
         row_number() OVER (PARTITION BY id, window_start ORDER BY event_ts DESC, "partition" DESC, "offset" DESC) AS rn
  FROM ev
)
SELECT id, window_start, window_start + INTERVAL 30 SECOND AS window_end, c,
       firstname AS last_firstname, lastname AS last_lastname, email AS last_email
FROM ranked WHERE rn = 1 AND c >= 3
"""

TOP_OCCUPANCY_FROM_LOG_SQL = """
WITH b AS (SELECT * FROM (""" + LATEST_BOOKING_STATE_SQL + """) WHERE status = 'PRESENT'),
f AS (SELECT * FROM (""" + LATEST_FLIGHT_STATE_SQL + """) WHERE status = 'PRESENT'),
counts AS (SELECT flight_id, count(*) AS bookings FROM b GROUP BY flight_id),
occ AS (
  SELECT c.flight_id, c.bookings, c.bookings::DOUBLE / a.seats AS ratio
  FROM counts c JOIN f ON f.id = c.flight_id JOIN aircraft a ON a.id = f.aircraft_id
)
SELECT (row_number() OVER (ORDER BY ratio DESC, flight_id))::INTEGER AS rank, flight_id, bookings,
       round(ratio, 4) AS occupancy
FROM occ ORDER BY ratio DESC, flight_id LIMIT 10
"""


# ---------------------------------------------------------------- attribute history


def _written_by_attribute(spark: SparkSession, changes: DataFrame, job: str) -> DataFrame:
    """Write one table per attribute (folders ``attribute=<name>``) and return all of them as stored."""
    path = new_run_dir(spark, job)
    changes.write.partitionBy("attribute").parquet(path)
    return spark.read.schema(changes.schema).parquet(path).select(changes.columns)


def split_attribute_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Client changes fanned out to one timestamped history table per attribute."""
    from skyledger.operators.history import attribute_changes

    ev = events_of(spark, base_dir, "Client", stored_change_log(spark, base_dir, entity="Client"))
    return _written_by_attribute(spark, attribute_changes(ev, ["id"], ["firstname", "lastname", "email"]), "client_attributes")


def booking_attribute_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Booking changes fanned out to a seat and a state history table."""
    from skyledger.operators.history import attribute_changes

    ev = events_of(spark, base_dir, "Booking", stored_change_log(spark, base_dir, entity="Booking"))
    return _written_by_attribute(spark, attribute_changes(ev, ["flight_id", "client_id"], ["seat_number", "state"]), "booking_attributes")


def attribute_change_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per client version, when each attribute last really changed."""
    from skyledger.operators.history import attribute_change_times as change_times

    ev = events_of(spark, base_dir, "Client", stored_change_log(spark, base_dir, entity="Client"))
    return change_times(ev, ["id"], ["firstname", "lastname", "email"])


def _attribute_split_sql(entity: str, keys: str, attributes: list[str]) -> str:
    lags = ", ".join(
        f"lag({a}) OVER (PARTITION BY {keys} ORDER BY event_ts, \"partition\", \"offset\") AS prev_{a}" for a in attributes
    )
    branches = " UNION ALL ".join(
        f"SELECT {keys}, '{a}' AS attribute, event_ts AS changed_at, {a}::VARCHAR AS value, rn FROM ev "
        f"WHERE op IN ('c', 'u') AND (op = 'c' OR {a} IS DISTINCT FROM prev_{a})"
        for a in attributes
    )
    return "WITH " + CDC_LOG_CTE + f"""
, ev AS (SELECT *, {lags},
           row_number() OVER (PARTITION BY {keys} ORDER BY event_ts, "partition", "offset") AS rn
         FROM log WHERE entity = '{entity}'),
rows AS ({branches})
SELECT {keys}, attribute, changed_at, value FROM (
  SELECT *, row_number() OVER (PARTITION BY {keys}, attribute, changed_at ORDER BY rn DESC) AS k FROM rows) WHERE k = 1
"""


SPLIT_ATTRIBUTE_HISTORY_SQL = _attribute_split_sql("Client", "id", ["firstname", "lastname", "email"])
BOOKING_ATTRIBUTE_SPLIT_SQL = _attribute_split_sql("Booking", "flight_id, client_id", ["seat_number", "state"])

ATTRIBUTE_CHANGE_TIMES_SQL = "WITH " + CDC_LOG_CTE + """
, ev AS (
  SELECT *, row_number() OVER w AS version,
    lag(firstname) OVER w AS pf, lag(lastname) OVER w AS pl, lag(email) OVER w AS pe
  FROM log WHERE entity = 'Client'
  WINDOW w AS (PARTITION BY id ORDER BY event_ts, "partition", "offset")
),
marks AS (
  SELECT *,
    CASE WHEN version = 1 OR firstname IS DISTINCT FROM pf THEN event_ts END AS mf,
    CASE WHEN version = 1 OR lastname IS DISTINCT FROM pl THEN event_ts END AS ml,
    CASE WHEN version = 1 OR email IS DISTINCT FROM pe THEN event_ts END AS me
  FROM ev
)
SELECT id, version::INTEGER AS version, firstname, lastname, email,
  max(mf) OVER w AS firstname_since, max(ml) OVER w AS lastname_since, max(me) OVER w AS email_since
FROM marks
WINDOW w AS (PARTITION BY id ORDER BY version ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

CLIENT_LOOKUP_SQL = """
WITH k AS (SELECT DISTINCT client_id AS id FROM command_batch WHERE client_id IS NOT NULL),
l AS (""" + LATEST_CLIENT_STATE_SQL + """)
SELECT k.id,
  CASE WHEN s.id IS NOT NULL THEN 'PRESENT' WHEN l.id IS NOT NULL THEN 'DELETED' ELSE 'NEVER_PRESENT' END AS status,
  CASE WHEN s.id IS NOT NULL THEN s.firstname ELSE l.firstname END AS firstname,
  CASE WHEN s.id IS NOT NULL THEN s.lastname ELSE l.lastname END AS lastname,
  CASE WHEN s.id IS NOT NULL THEN s.email ELSE l.email END AS email
FROM k LEFT JOIN client_snapshot s ON s.id = k.id LEFT JOIN l ON l.id = k.id
"""

FLIGHT_LOOKUP_SQL = """
WITH k AS (SELECT DISTINCT flight_id AS id FROM command_batch WHERE flight_id IS NOT NULL),
l AS (""" + LATEST_FLIGHT_STATE_SQL + """)
SELECT k.id,
  CASE WHEN s.id IS NOT NULL THEN 'PRESENT' WHEN l.id IS NOT NULL THEN 'DELETED' ELSE 'NEVER_PRESENT' END AS status,
  CASE WHEN s.id IS NOT NULL THEN s.datetime ELSE l.datetime END AS datetime,
  CASE WHEN s.id IS NOT NULL THEN s.departure_iata_code ELSE l.departure_iata_code END AS departure_iata_code,
  CASE WHEN s.id IS NOT NULL THEN s.arrival_iata_code ELSE l.arrival_iata_code END AS arrival_iata_code,
  CASE WHEN s.id IS NOT NULL THEN s.aircraft_id ELSE l.aircraft_id END AS aircraft_id
FROM k LEFT JOIN flight_snapshot s ON s.id = k.id LEFT JOIN l ON l.id = k.id
"""

SEAT_OF_CLIENT_SQL = """
WITH k AS (SELECT DISTINCT flight_id, client_id FROM command_batch WHERE flight_id IS NOT NULL AND client_id IS NOT NULL),
l AS (""" + LATEST_BOOKING_STATE_SQL + """)
SELECT k.flight_id, k.client_id,
  CASE WHEN s.flight_id IS NOT NULL THEN s.seat_number ELSE l.seat_number END AS seat_number,
  CASE WHEN s.flight_id IS NOT NULL THEN 'PRESENT' WHEN l.flight_id IS NOT NULL THEN 'DELETED' ELSE 'NEVER_PRESENT' END
    AS status
FROM k LEFT JOIN booking_snapshot s ON s.flight_id = k.flight_id AND s.client_id = k.client_id
LEFT JOIN l ON l.flight_id = k.flight_id AND l.client_id = k.client_id
"""

RECONCILE_CLIENT_STATUS_SQL = "WITH " + CDC_LOG_CTE + """
, ev AS (SELECT * FROM log WHERE entity = 'Client'),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY event_ts DESC, "partition" DESC,
         "offset" DESC) AS rn FROM ev) WHERE rn = 1),
cnt AS (SELECT id, count(*) AS versions FROM ev GROUP BY id),
k AS (SELECT id FROM client_snapshot UNION SELECT id FROM ev
      UNION SELECT client_id FROM command_batch WHERE client_id IS NOT NULL)
SELECT k.id,
  CASE WHEN s.id IS NOT NULL THEN 'PRESENT' WHEN last.id IS NOT NULL THEN 'DELETED' ELSE 'NEVER_PRESENT' END AS status,
  CASE WHEN s.id IS NOT NULL THEN s.firstname ELSE last.firstname END AS firstname,
  CASE WHEN s.id IS NOT NULL THEN s.lastname ELSE last.lastname END AS lastname,
  CASE WHEN s.id IS NOT NULL THEN s.email ELSE last.email END AS email,
  coalesce(cnt.versions, 0) AS versions
FROM k LEFT JOIN client_snapshot s ON s.id = k.id LEFT JOIN last ON last.id = k.id LEFT JOIN cnt ON cnt.id = k.id
WHERE k.id IS NOT NULL
"""

SEAT_OCCUPANT_SQL = "WITH " + CDC_LOG_CTE + """
, b AS (SELECT * FROM log WHERE entity = 'Booking'),
idx AS (
  SELECT flight_id, seat_number, "partition", "offset", client_id, 'occupied' AS change, event_ts FROM b
  WHERE op IN ('c', 'u')
  UNION ALL
  SELECT flight_id, CASE WHEN op = 'd' THEN seat_number ELSE before_seat_number END, "partition", "offset",
         client_id, 'vacated', event_ts
  FROM b WHERE op = 'd' OR (op = 'u' AND before_seat_number IS DISTINCT FROM seat_number)),
past AS (SELECT flight_id, seat_number, client_id FROM (
  SELECT *, row_number() OVER (PARTITION BY flight_id, seat_number ORDER BY event_ts DESC, "partition" DESC,
         "offset" DESC) rn FROM idx WHERE change = 'occupied') WHERE rn = 1),
indexed AS (SELECT DISTINCT flight_id, seat_number FROM idx),
lc AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY event_ts DESC, "partition" DESC,
       "offset" DESC) rn FROM log WHERE entity = 'Client') WHERE rn = 1),
k AS (SELECT DISTINCT flight_id, seat_number FROM command_batch WHERE flight_id IS NOT NULL AND seat_number IS NOT NULL),
seated AS (
  SELECT k.flight_id, k.seat_number,
    CASE WHEN s.client_id IS NOT NULL THEN s.client_id WHEN i.flight_id IS NOT NULL THEN p.client_id END AS client_id,
    CASE WHEN s.client_id IS NOT NULL THEN 'PRESENT' WHEN i.flight_id IS NOT NULL THEN 'DELETED'
         ELSE 'NEVER_PRESENT' END AS status
  FROM k
  LEFT JOIN booking_snapshot s ON s.flight_id = k.flight_id AND s.seat_number = k.seat_number
  LEFT JOIN indexed i ON i.flight_id = k.flight_id AND i.seat_number = k.seat_number
  LEFT JOIN past p ON p.flight_id = k.flight_id AND p.seat_number = k.seat_number)
SELECT seated.flight_id, seated.seat_number, seated.client_id, seated.status,
  CASE WHEN c.id IS NOT NULL THEN c.firstname ELSE lc.firstname END AS firstname,
  CASE WHEN c.id IS NOT NULL THEN c.lastname ELSE lc.lastname END AS lastname,
  CASE WHEN c.id IS NOT NULL THEN c.email ELSE lc.email END AS email
FROM seated LEFT JOIN client_snapshot c ON c.id = seated.client_id LEFT JOIN lc ON lc.id = seated.client_id
"""

SNAPSHOT_TO_CHANGES_SQL = "WITH " + CDC_LOG_CTE + """
, old AS (
  SELECT id, firstname, lastname, email FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY event_ts DESC, "partition" DESC, "offset" DESC) rn
    FROM log WHERE entity = 'Client' AND event_ts < TIMESTAMPTZ '2021-07-01 00:00:00+00') WHERE rn = 1 AND op <> 'd'),
new AS (SELECT id, firstname, lastname, email FROM client_snapshot)
SELECT coalesce(o.id, n.id) AS id,
  CASE WHEN o.id IS NULL THEN 'c' WHEN n.id IS NULL THEN 'd' ELSE 'u' END AS op,
  o.firstname AS before_firstname, o.lastname AS before_lastname, o.email AS before_email,
  n.firstname AS after_firstname, n.lastname AS after_lastname, n.email AS after_email
FROM old o FULL OUTER JOIN new n ON o.id = n.id
WHERE o.id IS NULL OR n.id IS NULL OR o.firstname IS DISTINCT FROM n.firstname
   OR o.lastname IS DISTINCT FROM n.lastname OR o.email IS DISTINCT FROM n.email
"""

PRE_DEPARTURE_UPDATES_LOG_SQL = "WITH " + CDC_LOG_CTE + """
, u AS (SELECT * FROM log WHERE entity = 'Booking' AND op = 'u'),
f AS (SELECT * FROM log WHERE entity = 'Flight'),
m AS (
  SELECT u."partition", u."offset", u.flight_id, u.client_id, u.event_ts, f.op AS f_op, f.datetime AS f_dt,
    row_number() OVER (PARTITION BY u."partition", u."offset"
                       ORDER BY f.event_ts DESC, f."partition" DESC, f."offset" DESC) AS rn
  FROM u JOIN f ON f.id = u.flight_id
   AND (f.event_ts, f."partition", f."offset") < (u.event_ts, u."partition", u."offset")
)
SELECT "partition", "offset", flight_id, client_id, event_ts, f_dt AS departure,
  epoch_ms(f_dt) - epoch_ms(event_ts) AS diff
FROM m WHERE rn = 1 AND f_op <> 'd' AND epoch_ms(f_dt) - epoch_ms(event_ts) <= 86400000
"""

MERGE_CHANGES_INTO_STATE_SQL = "WITH " + CDC_LOG_CTE + """
, b AS (SELECT * FROM log WHERE entity = 'Booking'),
before_split AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY flight_id, client_id
                 ORDER BY event_ts DESC, "partition" DESC, "offset" DESC) rn FROM b
                 WHERE event_ts < TIMESTAMPTZ '2021-07-01 00:00:00+00') WHERE rn = 1 AND op <> 'd'),
batch AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY flight_id, client_id
          ORDER BY event_ts DESC, "partition" DESC, "offset" DESC) rn FROM b
          WHERE event_ts >= TIMESTAMPTZ '2021-07-01 00:00:00+00') WHERE rn = 1)
SELECT flight_id, client_id, seat_number, state FROM before_split s
WHERE NOT EXISTS (SELECT 1 FROM batch x WHERE x.flight_id = s.flight_id AND x.client_id = s.client_id)
UNION ALL
SELECT flight_id, client_id, seat_number, state FROM batch WHERE op <> 'd'
"""


def _drift_sql(entity: str, table: str, keys: list[str], values: list[str]) -> str:
    on = " AND ".join(f"s.{k} = l.{k}" for k in keys)
    differs = " OR ".join(f"s.{v} IS DISTINCT FROM l.{v}" for v in values)
    key_text = " || '#' || ".join(f"coalesce(s.{k}, l.{k})::VARCHAR" for k in keys)
    return f"""
SELECT '{entity}' AS entity, {key_text} AS row_key,
  CASE WHEN l.status IS DISTINCT FROM 'PRESENT' THEN 'missing_in_log'
       WHEN s.{keys[0]} IS NULL THEN 'missing_in_snapshot' ELSE 'value_mismatch' END AS kind
FROM {table} s FULL OUTER JOIN lat_{entity} l ON {on}
WHERE (s.{keys[0]} IS NOT NULL AND l.status IS DISTINCT FROM 'PRESENT')
   OR (s.{keys[0]} IS NULL AND l.status = 'PRESENT')
   OR (s.{keys[0]} IS NOT NULL AND l.status = 'PRESENT' AND ({differs}))
"""


def _latest_cte(entity: str, keys: str, values: str) -> str:
    return f"""lat_{entity} AS (
  SELECT {keys}, {values}, CASE WHEN op = 'd' THEN 'DELETED' ELSE 'PRESENT' END AS status FROM (
    SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY event_ts DESC, "partition" DESC, "offset" DESC) rn
    FROM log WHERE entity = '{entity}') WHERE rn = 1)"""


SNAPSHOT_LOG_DRIFT_SQL = (
    "WITH " + CDC_LOG_CTE + ", "
    + _latest_cte("Client", "id", "firstname, lastname, email") + ", "
    + _latest_cte("Flight", "id", "datetime, departure_iata_code, arrival_iata_code, aircraft_id") + ", "
    + _latest_cte("Booking", "flight_id, client_id", "seat_number, state")
    + _drift_sql("Client", "client_snapshot", ["id"], ["firstname", "lastname", "email"])
    + " UNION ALL "
    + _drift_sql("Flight", "flight_snapshot", ["id"], ["datetime", "departure_iata_code", "arrival_iata_code",
                                                       "aircraft_id"])
    + " UNION ALL "
    + _drift_sql("Booking", "booking_snapshot", ["flight_id", "client_id"], ["seat_number", "state"])
)


def booking_state_history_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many milliseconds each booking spent in each state.

    A state lasts until the booking's next event; the last one, unless it is a delete,
    until the newest booking event in the log."""
    keys = ["flight_id", "client_id"]
    events = events_of(spark, base_dir, "Booking", stored_change_log(spark, base_dir, entity="Booking")).select(
        *keys, "state", "op", *EVENT_ORDER, F.unix_millis("event_ts").alias("at")
    )
    end = events.agg(F.max("at")).first()[0]
    versions = with_previous(number_within_key(events, keys, EVENT_ORDER, "version"), keys, "version", ["state", "op", "at"])
    ended = versions.select(*keys, F.col("prev_state").alias("state"), F.col("prev_op").alias("op"),
                            (F.col("at") - F.col("prev_at")).alias("ms"))
    last = latest_per_key(events, keys, EVENT_ORDER, ["state", "op", "at"])
    stays = ended.unionByName(last.select(*keys, "state", "op", (F.lit(end).cast("long") - F.col("at")).alias("ms")))
    spent = stays.where(F.col("op").isin("c", "u")).groupBy(*keys, "state").agg(F.sum("ms").alias("spent_ms"))
    return spent.where("spent_ms > 0")


BOOKING_STATE_HISTORY_REPORT_SQL = "WITH " + CDC_LOG_CTE + """
, ev AS (
  SELECT *, lead(event_ts) OVER (PARTITION BY flight_id, client_id ORDER BY event_ts, "partition", "offset") AS until
  FROM log WHERE entity = 'Booking')
SELECT flight_id, client_id, state,
       sum(epoch_ms(coalesce(until, (SELECT max(event_ts) FROM ev))) - epoch_ms(event_ts))::BIGINT AS spent_ms
FROM ev WHERE op <> 'd' GROUP BY flight_id, client_id, state HAVING spent_ms > 0
"""


def flight_attribute_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flight changes fanned out to the departure-time history of the history store:
    (id, attribute='datetime', changed_at, value as yyyy-MM-dd HH:mm:ss text)."""
    from skyledger.operators.history import attribute_changes

    ev = events_of(spark, base_dir, "Flight", stored_change_log(spark, base_dir, entity="Flight"))
    return attribute_changes(ev, ["id"], ["datetime"])


FLIGHT_ATTRIBUTE_SPLIT_SQL = _attribute_split_sql("Flight", "id", ["datetime"]).replace(
    "datetime::VARCHAR AS value", "strftime(datetime, '%Y-%m-%d %H:%M:%S') AS value"
)


def restore_database_as_of(spark: SparkSession, base_dir: str, moment_ms: int = CUTOFF_MS) -> DataFrame:
    """The five tables as they stood just before a past moment, from the change log alone.

    Writes one table per entity and returns all their rows (columns of other entities null)."""
    run = new_run_dir(spark, "restore_database_as_of")
    keys = ["entity", *dict.fromkeys(k for e in ENTITY_KEYS.values() for k in e)]
    past = change_log(spark, base_dir).where(F.col("event_ts") < F.timestamp_millis(F.lit(moment_ms)))
    rows = live_rows(past, keys, [c for c in IMAGE_COLUMNS if c not in keys]).select("entity", *IMAGE_COLUMNS)
    rows.write.parquet(f"{run}/all")
    restored = spark.read.parquet(f"{run}/all")
    for entity, columns in ENTITY_COLUMNS.items():
        restored.where(F.col("entity") == entity).select(*columns).write.parquet(f"{run}/{entity.lower()}")
    return restored


RESTORE_DATABASE_AS_OF_SQL = "WITH " + CDC_LOG_CTE + f"""
SELECT entity, {", ".join(IMAGE_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY entity, id, iata_code, flight_id, client_id
                               ORDER BY event_ts DESC, "partition" DESC, "offset" DESC) AS rn
  FROM log WHERE event_ts < TIMESTAMPTZ '2021-07-01 00:00:00+00')
WHERE rn = 1 AND op <> 'd'
"""


def _current_tables(spark: SparkSession, root: str) -> BucketedTable:
    return BucketedTable(spark, root, ["entity", *dict.fromkeys(k for keys in ENTITY_KEYS.values() for k in keys)], part="entity")


def current_table(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """The current rows of ``entity`` from the tables that ``cdc_merge_current_tables`` keeps under ``root``."""
    return _current_tables(spark, root).rows(entity).where("newest and op != 'd'").select(*ENTITY_COLUMNS[entity])


def merge_into_current_tables(spark: SparkSession, root: str, records: DataFrame) -> list[str]:
    """Bring the current tables under ``root`` up to date with raw CDC ``records``.

    Deleted keys are remembered with the place of their last event, so records that arrive
    late or again change nothing that a newer event decided. Returns the rewritten buckets."""
    tables = _current_tables(spark, root)
    events = decode_records(records).where("reason is null").select("fingerprint", *LOG_COLUMNS)
    newest = lambda rows: newest_events(rows, tables.keys)
    return tables.update(newest(events).drop("newest"), newest)


def cdc_merge_current_tables(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Maintain the five current tables under ``target`` from the change log: per key the newest
    event decides (c/u: the key is live with that image, d: the key is removed).

    All five change together. Running the job again, or after a stop, yields the same
    tables (see ``current_table``). Returns (entity, live, deleted) per entity present in the log."""
    root = target or new_run_dir(spark, "cdc_merge_current_tables")
    merge_into_current_tables(spark, root, read_table(spark, base_dir, "cdc_records"))
    deleted = F.col("op") == "d"
    return _current_tables(spark, root).rows().where("newest").groupBy("entity").agg(
        F.count_if(~deleted).alias("live"), F.count_if(deleted).alias("deleted"))


CDC_MERGE_CURRENT_TABLES_SQL = "WITH " + CDC_LOG_CTE + """
, last AS (
  SELECT entity, op FROM (
    SELECT *, row_number() OVER (PARTITION BY entity, id, iata_code, flight_id, client_id
                                 ORDER BY event_ts DESC, "partition" DESC, "offset" DESC) AS rn FROM log)
  WHERE rn = 1)
SELECT entity, sum(CASE WHEN op <> 'd' THEN 1 ELSE 0 END)::BIGINT AS live,
       sum(CASE WHEN op = 'd' THEN 1 ELSE 0 END)::BIGINT AS deleted
FROM last GROUP BY entity
"""

_LEDGER_TIME_SQL = ("CASE WHEN second(datetime) = 0 THEN strftime(datetime, '%Y-%m-%dT%H:%M') "
                    "ELSE strftime(datetime, '%Y-%m-%dT%H:%M:%S') END")

PUBLISH_CHANGE_LOG_SQL = "WITH " + CDC_LOG_CTE + f"""
SELECT 'ledger.client' AS topic, id::VARCHAR AS key, concat_ws('#', op, id, firstname, lastname, email) AS value,
       event_ts
FROM log WHERE entity = 'Client' AND id IS NOT NULL AND firstname IS NOT NULL AND lastname IS NOT NULL
  AND email IS NOT NULL AND NOT (contains(firstname, '#') OR contains(lastname, '#') OR contains(email, '#'))
UNION ALL
SELECT 'ledger.flight', id::VARCHAR,
       concat_ws('#', op, id, {_LEDGER_TIME_SQL}, departure_iata_code, arrival_iata_code, aircraft_id), event_ts
FROM log WHERE entity = 'Flight' AND id IS NOT NULL AND datetime IS NOT NULL AND departure_iata_code IS NOT NULL
  AND arrival_iata_code IS NOT NULL AND aircraft_id IS NOT NULL
  AND NOT (contains(departure_iata_code, '#') OR contains(arrival_iata_code, '#'))
UNION ALL
SELECT 'ledger.booking', flight_id || '#' || client_id, concat_ws('#', op, flight_id, client_id, seat_number, state),
       event_ts
FROM log WHERE entity = 'Booking' AND flight_id IS NOT NULL AND client_id IS NOT NULL AND seat_number IS NOT NULL
  AND state IS NOT NULL AND NOT contains(state, '#')
"""
