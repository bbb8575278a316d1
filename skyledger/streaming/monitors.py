"""Live monitors over the JSON booking streams: change bursts and pre-departure updates.

Bursts count records per key in tumbling windows of record time. A record is
late, and left out, when its window ended a full retention period (one day) or
more before the greatest record time already seen at lower offsets of its topic
partition. That high-water mark is kept per topic partition: inside a
micro-batch it is a running maximum over offsets (bucketed, so a busy partition
is spread over many tasks) and across micro-batches it is a small state table
with one row per topic partition.

Each micro-batch stores partial aggregates per (key, window) and emits the
windows it touched with their merged counts; the final rows are the merge of all
partials.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.asof import asof_latest
from skyledger.operators.ordering import running_max_by_position
from skyledger.session import new_run_dir
from skyledger.sources.buckets import BucketedTable
from skyledger.sources.streams import decode_streams
from skyledger.sources.tables import read_table_stream
from skyledger.streaming.incremental import read_batches, run_to_end, write_batch

DAY_MS = 86_400_000


def mark_late(records: DataFrame, previous_marks: DataFrame | None, window: str, retention: str) -> DataFrame:
    """Add ``window_start``, ``window_end`` and ``late`` to decoded stream rows.

    ``previous_marks`` holds (topic, partition, high_water) from earlier micro-batches."""
    w = F.window("rowtime", window)
    with_w = records.withColumn("window_start", w.start).withColumn("window_end", w.end)
    ran = running_max_by_position(with_w, ["topic", "partition"], "offset", "rowtime", "_seen")
    if previous_marks is not None:
        ran = ran.join(previous_marks.select("topic", "partition", "high_water"), ["topic", "partition"], "left")
        seen = F.greatest(F.col("_seen"), F.col("high_water"))
    else:
        seen = F.col("_seen")
    late = F.coalesce(F.col("window_end") + F.expr(f"INTERVAL {retention}") <= seen, F.lit(False))
    cols = [c for c in with_w.columns]
    return ran.select(*cols, late.alias("late"))


def high_water(records: DataFrame, previous_marks: DataFrame | None) -> DataFrame:
    """(topic, partition, high_water) after this micro-batch."""
    now = records.groupBy("topic", "partition").agg(F.max("rowtime").alias("high_water"))
    if previous_marks is None:
        return now
    both = now.unionByName(previous_marks.select("topic", "partition", "high_water"))
    return both.groupBy("topic", "partition").agg(F.max("high_water").alias("high_water"))


def _newest_non_null(field: str) -> Column:
    return F.max(F.when(F.col(field).isNotNull(), F.struct("partition", "offset", F.col(field).alias("v"))))


def window_partials(marked: DataFrame, keys: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Per (key, window): count of non-late records and, per field, the newest non-null value
    with its position."""
    kept = marked.where(~F.col("late"))
    return kept.groupBy(*keys, "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("c"), *[_newest_non_null(f).alias(f"_last_{f}") for f in fields]
    )


def merge_partials(partials: DataFrame, keys: Sequence[str], fields: Sequence[str], outputs: Sequence[str]) -> DataFrame:
    merged = partials.groupBy(*keys, "window_start", "window_end").agg(
        F.sum("c").alias("c"), *[F.max(f"_last_{f}").alias(f"_last_{f}") for f in fields]
    )
    return merged.select(
        *keys, "window_start", "window_end", F.col("c").cast("long").alias("c"),
        *[F.col(f"_last_{f}.v").alias(o) for f, o in zip(fields, outputs)],
    )


def _latest_batch(df: DataFrame | None) -> DataFrame | None:
    """Rows of the highest batch id in ``df`` (the state left by the last micro-batch)."""
    if df is None:
        return None
    last = df.groupBy().agg(F.max("batch_id").alias("batch_id"))
    return df.join(last, "batch_id", "left_semi").drop("batch_id")


def burst_step(root: str, topic: str, keys: Sequence[str], fields: Sequence[str], outputs: Sequence[str],
               window: str, retention: str, min_count: int):
    """Micro-batch step of a burst monitor.

    State between micro-batches is two small tables written per batch id: the
    high-water mark of each topic partition, and the partial counts of the windows
    that can still change ("open"). A window closes once its end plus the
    retention is at or before the lowest high-water mark of the topic's
    partitions seen so far. It then leaves the state for "closed", with its partial
    counts: a partition seen later may still add to it, and results merge both. Each micro-batch therefore reads only the
    open windows, not the whole history.
    """

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The micro-batch is read twice (lateness and high-water marks); keep it for the step.
        decoded = decode_streams(batch.where(F.col("topic") == topic)).withColumn("topic", F.lit(topic)).persist()
        marks = _latest_batch(read_batches(spark, root, "high_water", before=batch_id))
        open_before = _latest_batch(read_batches(spark, root, "open", before=batch_id))
        write_batch(high_water(decoded, marks), root, "high_water", batch_id)
        # The lowest high-water mark over the topic's partitions (one value per batch).
        lowest = read_batches(spark, root, "high_water").where(F.col("batch_id") == batch_id).agg(
            F.min("high_water")
        ).first()[0]
        fresh = window_partials(mark_late(decoded, marks, window, retention), keys, fields).withColumn(
            "_touched", F.lit(True)
        )
        if open_before is not None:
            fresh = fresh.unionByName(open_before.withColumn("_touched", F.lit(False)))
        low = F.lit(lowest).cast("timestamp")
        merged = fresh.groupBy(*keys, "window_start", "window_end").agg(
            F.sum("c").alias("c"), *[F.max(f"_last_{f}").alias(f"_last_{f}") for f in fields],
            F.max("_touched").alias("_touched"),
        ).withColumn(
            "_closed", F.coalesce(F.col("window_end") + F.expr(f"INTERVAL {retention}") <= low, F.lit(False))
        )
        write_batch(merged, root, "windows", batch_id)
        decoded.unpersist()
        windows = read_batches(spark, root, "windows").where(F.col("batch_id") == batch_id).drop("batch_id")
        write_batch(windows.where(~F.col("_closed")).drop("_touched", "_closed"), root, "open", batch_id)
        # A partition that starts late can still add to a closed window: keep its partial counts whole.
        closed_before = read_batches(spark, root, "closed", before=batch_id)
        write_batch(windows.where(F.col("_closed")).drop("_touched", "_closed"), root, "closed", batch_id)
        # Emit the windows this micro-batch touched, with their counts so far.
        touched = windows.where(F.col("_touched")).drop("_touched")
        if closed_before is not None:
            late = touched.where(F.col("_closed")).select(*keys, "window_start")
            touched = touched.drop("_closed").unionByName(closed_before.drop("batch_id").join(late, [*keys, "window_start"], "left_semi"))
        current = merge_partials(touched, keys, fields, outputs)
        write_batch(current.where(F.col("c") >= min_count), root, "updates", batch_id)

    return step


def burst_result(spark: SparkSession, root: str, keys: Sequence[str], fields: Sequence[str],
                 outputs: Sequence[str], min_count: int) -> DataFrame:
    """Final rows of a burst monitor: the partial counts of closed and still-open windows, added up."""
    closed = read_batches(spark, root, "closed").drop("batch_id")
    still_open = _latest_batch(read_batches(spark, root, "open"))
    return merge_partials(closed.unionByName(still_open), keys, fields, outputs).where(F.col("c") >= min_count)


def run_bursts(spark: SparkSession, base_dir: str, topic: str, keys: Sequence[str], fields: Sequence[str],
               outputs: Sequence[str], window: str, retention: str, min_count: int, job: str,
               root: str | None = None, max_files_per_trigger: int | None = None, source: DataFrame | None = None) -> DataFrame:
    root = root or new_run_dir(spark, job)
    records = source if source is not None else read_table_stream(spark, base_dir, "stream_records", max_files_per_trigger)
    run_to_end(records, burst_step(root, topic, keys, fields, outputs, window, retention, min_count),
               f"{root}/_checkpoint")
    return burst_result(spark, root, keys, fields, outputs, min_count)


def client_change_bursts(spark: SparkSession, base_dir: str, window: str = "30 seconds", retention: str = "1 day",
                         min_count: int = 3, root: str | None = None,
                         max_files_per_trigger: int | None = None, source: DataFrame | None = None) -> DataFrame:
    """Clients with at least ``min_count`` profile records in one tumbling window, with the
    newest non-null first name, last name and email of the window. ``source`` is any stream of
    raw records to read instead of the folder's ``stream_records``; the other monitors take it too."""
    return run_bursts(
        spark, base_dir, "air-clients", ["id"], ["firstname", "lastname", "email"],
        ["last_firstname", "last_lastname", "last_email"], window, retention, min_count, "client_change_bursts",
        root, max_files_per_trigger, source,
    )


def seat_change_bursts(spark: SparkSession, base_dir: str, window: str = "30 seconds", retention: str = "1 day",
                       min_count: int = 3, root: str | None = None,
                       max_files_per_trigger: int | None = None, source: DataFrame | None = None) -> DataFrame:
    """Bookings with at least ``min_count`` records in one tumbling window (same-seat records
    and deletes included), with the newest non-null seat."""
    return run_bursts(
        spark, base_dir, "air-bookings", ["flight_id", "client_id"], ["seat_number"], ["seat"],
        window, retention, min_count, "seat_change_bursts", root, max_files_per_trigger, source,
    )


# ---------------------------------------------------------------- pre-departure updates


def pre_departure_matches(updates: DataFrame, flights: DataFrame, horizon_ms: int = DAY_MS) -> DataFrame:
    """Booking updates within ``horizon_ms`` before (or any time after) the departure known at
    their record time: the newest flight record at or before it (ties by partition,
    offset); no match when that record is a delete or has no departure."""
    u = updates.select("partition", "offset", "flight_id", "client_id", "seat_number", "rowtime")
    f = flights.select(F.col("id").alias("flight_id"), "rowtime", "partition", "offset", "op", "departure")
    m = asof_latest(u, f, key="flight_id", order=["rowtime"], carry=["op", "departure"], inclusive=True,
                    right_tiebreak=["partition", "offset"])
    departure = F.when(F.col("_asof_op") != "d", F.col("_asof_departure"))
    diff = F.unix_millis(departure) - F.unix_millis("rowtime")
    out = m.select("partition", "offset", "flight_id", "client_id", "seat_number", "rowtime",
                   departure.alias("departure"), diff.alias("diff"))
    return out.where(F.col("diff") <= horizon_ms)


def pre_departure_step(root: str, horizon_ms: int):
    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        decoded = decode_streams(batch)
        flights = BucketedTable(spark, f"{root}/flights", ["id"])
        flights.update(decoded.where(F.col("stream") == "flights"), lambda rows: rows.dropDuplicates(["partition", "offset"]))
        write_batch(decoded.where((F.col("stream") == "bookings") & (F.col("op") == "u")), root, "updates", batch_id)
        mine = read_batches(spark, root, "updates").where(F.col("batch_id") == batch_id)
        known = flights.rows(having=mine.select(F.col("flight_id").alias("id")))
        write_batch(pre_departure_matches(mine, known, horizon_ms), root, "alerts", batch_id)

    return step


def pre_departure_updates(spark: SparkSession, base_dir: str, horizon_ms: int = DAY_MS, root: str | None = None,
                          max_files_per_trigger: int | None = None, source: DataFrame | None = None) -> DataFrame:
    """Flag booking updates made within a day before, or after, the flight's departure.

    Each micro-batch emits alerts against the flight records seen so far, of which it reads
    only the buckets of its own flights; the
    returned result re-evaluates all updates against all flight records, so a flight
    record that arrives late is still taken into account."""
    root = root or new_run_dir(spark, "pre_departure_updates")
    records = source if source is not None else read_table_stream(spark, base_dir, "stream_records", max_files_per_trigger)
    run_to_end(records, pre_departure_step(root, horizon_ms), f"{root}/_checkpoint")
    updates = read_batches(spark, root, "updates")
    flights = BucketedTable(spark, f"{root}/flights", ["id"]).rows()
    return pre_departure_matches(updates, flights, horizon_ms)



# ---------------------------------------------------------------- reference SQL (DuckDB)
# The final rows the monitors must reach, stated over the whole stream table.

_DECODED_STREAM = """
SELECT topic, "partition", "offset", rowtime,
  json_extract(key, '$.ID')::BIGINT AS id,
  json_extract(key, '$.FLIGHT_ID')::BIGINT AS flight_id,
  json_extract(key, '$.CLIENT_ID')::BIGINT AS client_id,
  json_extract_string(value, '$.FIRSTNAME') AS firstname,
  json_extract_string(value, '$.LASTNAME') AS lastname,
  json_extract_string(value, '$.EMAIL') AS email,
  json_extract(value, '$.SEAT_NUMBER')::INTEGER AS seat_number,
  json_extract(value, '$.DEPARTURE')::BIGINT AS departure_ms,
  json_extract_string(value, '$.OP') AS op
FROM stream_records
"""


def _bursts_sql(topic: str, keys: str, fields: list[tuple[str, str]]) -> str:
    pos = '"partition"::BIGINT * 10000000000 + "offset"'
    lasts = ", ".join(f"arg_max({f}, {pos}) FILTER (WHERE {f} IS NOT NULL) AS {o}" for f, o in fields)
    return f"""
WITH d AS ({_DECODED_STREAM}),
t AS (
  SELECT *, to_timestamp(floor(epoch_us(rowtime) / 30000000) * 30) AS window_start,
    max(rowtime) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM d WHERE topic = '{topic}'
),
kept AS (SELECT * FROM t WHERE seen IS NULL OR window_start + INTERVAL 30 SECOND + INTERVAL 1 DAY > seen)
SELECT {keys}, window_start, window_start + INTERVAL 30 SECOND AS window_end, count(*) AS c, {lasts}
FROM kept GROUP BY {keys}, window_start HAVING count(*) >= 3
"""


CLIENT_CHANGE_BURSTS_SQL = _bursts_sql(
    "air-clients", "id", [("firstname", "last_firstname"), ("lastname", "last_lastname"), ("email", "last_email")]
)
SEAT_CHANGE_BURSTS_SQL = _bursts_sql("air-bookings", "flight_id, client_id", [("seat_number", "seat")])

PRE_DEPARTURE_UPDATES_SQL = f"""
WITH d AS ({_DECODED_STREAM}),
u AS (SELECT * FROM d WHERE topic = 'air-bookings' AND op = 'u'),
f AS (SELECT * FROM d WHERE topic = 'air-flights'),
m AS (
  SELECT u."partition", u."offset", u.flight_id, u.client_id, u.seat_number, u.rowtime, f.op AS f_op,
    f.departure_ms,
    row_number() OVER (PARTITION BY u."partition", u."offset"
                       ORDER BY f.rowtime DESC, f."partition" DESC, f."offset" DESC) AS rn
  FROM u JOIN f ON f.id = u.flight_id AND f.rowtime <= u.rowtime
)
SELECT "partition", "offset", flight_id, client_id, seat_number, rowtime,
  epoch_ms(departure_ms) AT TIME ZONE 'UTC' AS departure, departure_ms - epoch_ms(rowtime) AS diff
FROM m WHERE rn = 1 AND f_op <> 'd' AND departure_ms IS NOT NULL AND departure_ms - epoch_ms(rowtime) <= 86400000
"""
