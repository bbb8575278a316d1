"""Jobs applying the command batch of a data folder to its live tables.

Every job writes its outputs (new tables, change events, refusals) as a new
version under the shared work folder and returns its per-request or per-key
result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import analytics as A
from skyledger.operators import command_batch as B
from skyledger.operators import commands as C
from skyledger.operators.command_events import apply_events
from skyledger.operators.state import live_rows
from skyledger.plans.changelog import events_of
from skyledger.session import new_run_dir
from skyledger.sources.cdc import EVENT_ORDER
from skyledger.sources.tables import read_table
from skyledger.sources.versions import batch_name, publish_version, version_path


def _commands(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, "command_batch").where(F.col("command") == name)


def ordered_booking_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create-booking requests decided in order per flight, one booking per client and per seat.

    Writes the accepted bookings (state 'pending') appended to the live table and
    the refused requests with their reason."""
    run = new_run_dir(spark, "ordered_booking_requests")
    requests = _commands(spark, base_dir, "create_booking").select("cmd_seq", "flight_id", "client_id", "seat_number")
    bookings = read_table(spark, base_dir, "booking_snapshot")
    decided = C.ordered_booking_requests(
        requests, read_table(spark, base_dir, "flight_snapshot"), read_table(spark, base_dir, "client_snapshot"), bookings
    )
    decided.write.mode("overwrite").parquet(f"{run}/decisions")
    decided = spark.read.parquet(f"{run}/decisions")
    new_rows = decided.where("accepted").select("flight_id", "client_id", "seat_number", F.lit("pending").alias("state"))
    bookings.select("flight_id", "client_id", "seat_number", "state").unionByName(new_rows).write.parquet(
        f"{run}/booking"
    )
    decided.where(~F.col("accepted")).select("cmd_seq", "reason").write.parquet(f"{run}/refused")
    return decided.select("cmd_seq", "accepted")


def update_client_emails(spark: SparkSession, base_dir: str) -> DataFrame:
    """Email changes applied while keeping emails unique; writes the new client table
    and one update event per real change."""
    run = new_run_dir(spark, "update_client_emails")
    requests = _commands(spark, base_dir, "update_client_email").select("cmd_seq", "client_id", "email")
    clients = read_table(spark, base_dir, "client_snapshot")
    decided = C.update_client_emails(requests, clients)
    decided.write.parquet(f"{run}/decisions")
    decided = spark.read.parquet(f"{run}/decisions")
    final = decided.where("accepted").select("client_id", "new_email").distinct()
    j = clients.join(final, clients["id"] == final["client_id"], "left")
    changed = F.col("new_email").isNotNull() & ~F.col("new_email").eqNullSafe(F.col("email"))
    j.select("id", "firstname", "lastname", F.when(changed, F.col("new_email")).otherwise(F.col("email")).alias("email")) \
        .write.parquet(f"{run}/client")
    j.where(changed).select(
        F.lit("u").alias("op"), "id", "firstname", "lastname", F.col("email").alias("before_email"),
        F.col("new_email").alias("email"),
    ).write.parquet(f"{run}/events")
    return decided


def reschedule_flights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Departure-time changes, the last request per live flight winning; writes the updated
    flight table and one update event per changed flight."""
    run = new_run_dir(spark, "reschedule_flights")
    requests = _commands(spark, base_dir, "update_flight_datetime").where(
        F.col("flight_id").isNotNull() & F.col("datetime").isNotNull()
    ).select("cmd_seq", "flight_id", "datetime")
    flights = read_table(spark, base_dir, "flight_snapshot")
    changes = C.reschedule(requests, flights)
    changes.write.parquet(f"{run}/changes")
    changes = spark.read.parquet(f"{run}/changes")
    j = flights.join(changes.select(F.col("id"), "new_datetime"), "id", "left")
    j.select("id", F.coalesce("new_datetime", "datetime").alias("datetime"), "departure_iata_code",
             "arrival_iata_code", "aircraft_id").write.parquet(f"{run}/flight")
    changes.select(F.lit("u").alias("op"), "id", "old_datetime", "new_datetime").write.parquet(f"{run}/events")
    return changes


def _current(spark: SparkSession, base_dir: str, root: str, name: str, source: str) -> DataFrame:
    """Table ``name`` of the newest version under ``root``, or the stored table ``source`` before the first."""
    path = version_path(spark, root)
    return spark.read.parquet(f"{path}/{name}") if path else read_table(spark, base_dir, source)


def delete_flights_cascade(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Delete requested flights with all their bookings; returns the delete events.

    Both tables and the events are published under ``target`` as one version, so no reader
    sees a booking without its flight. Sending the same requests again changes nothing."""
    root = target or new_run_dir(spark, "delete_flights_cascade")
    requests = _commands(spark, base_dir, "delete_flight").where(F.col("flight_id").isNotNull())
    batch = batch_name(requests)
    path = version_path(spark, root, batch)
    if not path:
        flights = _current(spark, base_dir, root, "flight", "flight_snapshot")
        bookings = _current(spark, base_dir, root, "booking", "booking_snapshot")
        ids = requests.select("flight_id").distinct()
        gone = flights.select(F.col("id").alias("flight_id")).join(ids, "flight_id", "left_semi")
        path = publish_version(spark, root, batch, {
            "events": C.cascade_flight_deletes(ids, flights, bookings),
            "flight": flights.join(ids.withColumnRenamed("flight_id", "id"), "id", "left_anti"),
            "booking": bookings.join(gone, "flight_id", "left_anti"),
        })
    return spark.read.parquet(f"{path}/events")


def assign_free_seats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Book the lowest free seat, as pending, for each create-booking request in order;
    appends the seated requests to the booking table."""
    run = new_run_dir(spark, "assign_free_seats")
    requests = _commands(spark, base_dir, "create_booking").where(
        F.col("flight_id").isNotNull() & F.col("client_id").isNotNull()
    ).select("cmd_seq", "flight_id", "client_id")
    asked = requests.select("flight_id").distinct()  # seats of other flights are not numbered
    flights = read_table(spark, base_dir, "flight_snapshot").join(asked.withColumnRenamed("flight_id", "id"), "id", "left_semi")
    aircraft = read_table(spark, base_dir, "aircraft")
    bookings = read_table(spark, base_dir, "booking_snapshot")
    free = A.available_seats(flights, aircraft, bookings)
    seated_flights = A.flight_capacity(flights, aircraft)
    out = C.assign_free_seats(requests, free, seated_flights, bookings)
    out.write.parquet(f"{run}/assignments")
    out = spark.read.parquet(f"{run}/assignments")
    bookings.select("flight_id", "client_id", "seat_number", "state").unionByName(
        out.where(F.col("seat_number").isNotNull()).select("flight_id", "client_id", "seat_number", "state")
    ).write.parquet(f"{run}/booking")
    return out


SPLIT_MS = 1625097600000  # 2021-07-01 00:00 UTC: end of the stored state, start of the change batch


def merge_changes_into_state(spark: SparkSession, base_dir: str, split_ms: int = SPLIT_MS,
                             target: str | None = None) -> DataFrame:
    """Merge the booking events from ``split_ms`` on into the booking table stored under ``target``.

    Where nothing is stored yet, the table is first made from the events before
    ``split_ms``. Merging the same events again changes nothing."""
    root = target or new_run_dir(spark, "merge_changes_into_state")
    keys, values = ["flight_id", "client_id"], ["seat_number", "state"]
    events = events_of(spark, base_dir, "Booking")
    split = F.timestamp_millis(F.lit(split_ms))
    stored = version_path(spark, root) or publish_version(
        spark, root, "initial", {"booking": live_rows(events.where(F.col("event_ts") < split), keys, values)}
    )
    changes = events.where(F.col("event_ts") >= split)
    merged = C.merge_changes(spark.read.parquet(f"{stored}/booking"), changes, keys, values, EVENT_ORDER)
    publish_version(spark, root, batch_name(changes), {"booking": merged})
    return spark.read.parquet(f"{version_path(spark, root)}/booking").select(*keys, *values)


# ---------------------------------------------------------------- reference SQL (DuckDB)

UPDATE_CLIENT_EMAILS_SQL = """
WITH r AS (SELECT cmd_seq, client_id, email FROM command_batch WHERE command = 'update_client_email'),
ok AS (
  SELECT r.*, c.email AS current_email,
    (c.id IS NOT NULL AND r.email IS NOT NULL AND length(r.email) <= 45 AND NOT contains(r.email, '#')
     AND NOT EXISTS (SELECT 1 FROM client_snapshot o WHERE o.email = r.email AND o.id <> r.client_id)) AS ok
  FROM r LEFT JOIN client_snapshot c ON c.id = r.client_id
),
owner AS (SELECT email, arg_min(client_id, cmd_seq) AS owner FROM ok WHERE ok GROUP BY email),
acc AS (SELECT ok.*, coalesce(ok.ok AND owner.owner = ok.client_id, false) AS accepted
        FROM ok LEFT JOIN owner USING (email)),
fin AS (SELECT client_id, arg_max(email, cmd_seq) AS final FROM acc WHERE accepted GROUP BY client_id)
SELECT acc.cmd_seq, acc.client_id, acc.accepted,
  CASE WHEN acc.accepted THEN coalesce(fin.final, acc.current_email) END AS new_email
FROM acc LEFT JOIN fin USING (client_id)
"""

RESCHEDULE_FLIGHTS_SQL = """
WITH r AS (SELECT flight_id, arg_max(datetime, cmd_seq) AS new_datetime FROM command_batch
           WHERE command = 'update_flight_datetime' AND flight_id IS NOT NULL AND datetime IS NOT NULL
           GROUP BY flight_id)
SELECT f.id, f.datetime AS old_datetime, r.new_datetime
FROM r JOIN flight_snapshot f ON f.id = r.flight_id WHERE f.datetime IS DISTINCT FROM r.new_datetime
"""

DELETE_FLIGHTS_CASCADE_SQL = """
WITH d AS (SELECT DISTINCT c.flight_id FROM command_batch c JOIN flight_snapshot f ON f.id = c.flight_id
           WHERE c.command = 'delete_flight')
SELECT 'Booking' AS entity, b.flight_id, b.client_id, 'd' AS op FROM booking_snapshot b JOIN d USING (flight_id)
UNION ALL
SELECT 'Flight', flight_id, NULL::BIGINT, 'd' FROM d
"""

ASSIGN_FREE_SEATS_SQL = """
WITH r AS (SELECT cmd_seq, flight_id, client_id FROM command_batch
           WHERE command = 'create_booking' AND flight_id IS NOT NULL AND client_id IS NOT NULL),
cap AS (SELECT f.id AS flight_id, a.seats FROM flight_snapshot f JOIN aircraft a ON a.id = f.aircraft_id),
free AS (
  SELECT flight_id, seat_number, row_number() OVER (PARTITION BY flight_id ORDER BY seat_number) AS k FROM (
    SELECT flight_id, unnest(generate_series(1, seats))::INTEGER AS seat_number FROM cap WHERE seats >= 1) s
  WHERE NOT EXISTS (SELECT 1 FROM booking_snapshot b WHERE b.flight_id = s.flight_id AND b.seat_number = s.seat_number)),
eligible AS (
  SELECT cmd_seq, flight_id, client_id, row_number() OVER (PARTITION BY flight_id ORDER BY cmd_seq) AS k
  FROM r
  WHERE cmd_seq = (SELECT min(cmd_seq) FROM r r2 WHERE r2.flight_id = r.flight_id AND r2.client_id = r.client_id)
    AND NOT EXISTS (SELECT 1 FROM booking_snapshot b WHERE b.flight_id = r.flight_id AND b.client_id = r.client_id)
    AND flight_id IN (SELECT flight_id FROM cap))
SELECT r.cmd_seq, r.flight_id, r.client_id, free.seat_number,
  CASE WHEN free.seat_number IS NOT NULL THEN 'pending' END AS state
FROM r LEFT JOIN eligible e USING (cmd_seq) LEFT JOIN free ON free.flight_id = e.flight_id AND free.k = e.k
"""


_LIVE_TABLES = {"client": "client_snapshot", "flight": "flight_snapshot", "booking": "booking_snapshot", "aircraft": "aircraft",
                "airport": "airport"}


def apply_command_batch(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Apply the whole command batch in cmd_seq order with every constraint checked.

    Publishes the new live tables, the change events of accepted commands and the
    refused commands with their reasons under ``target`` as one version; sending the
    same batch again changes nothing. Returns (cmd_seq, accepted, reason)."""
    root = target or new_run_dir(spark, "apply_command_batch")
    commands = read_table(spark, base_dir, "command_batch")
    batch = batch_name(commands)
    path = version_path(spark, root, batch)
    if not path:
        tables = {name: _current(spark, base_dir, root, name, source) for name, source in _LIVE_TABLES.items()}
        decided = B.apply_in_order(commands, tables)
        new_tables, events = B.outputs(commands, decided, tables)
        refused = commands.join(decided.where(~F.col("accepted")), "cmd_seq")
        path = publish_version(
            spark, root, batch, {"decisions": decided, **new_tables, "events": events, "rejected": refused}
        )
    return spark.read.parquet(f"{path}/decisions")


def capture_command_batch(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """The change events of the command batch, with the rows before and after each command.

    The batch is applied and published under ``target``. The stored events are then replayed
    on a copy of the old tables, written as ``<target>/replayed/<table>``, which brings the copy
    up to date without deciding any command again."""
    root = target or new_run_dir(spark, "capture_command_batch")
    apply_command_batch(spark, base_dir, root)
    events = spark.read.parquet(f"{version_path(spark, root, batch_name(read_table(spark, base_dir, 'command_batch')))}/events")
    old = {name: read_table(spark, base_dir, source) for name, source in _LIVE_TABLES.items()}
    for name, table in apply_events(old, events).items():
        table.write.mode("overwrite").parquet(f"{root}/replayed/{name}")
    return events
