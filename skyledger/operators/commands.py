"""Constraint-checked bulk changes to the live tables.

Each operator maps (state, requests) to accepted and refused requests, and the
jobs in ``skyledger.plans.commands`` write the new state and change events.
Requests are ordered by a sequence column and decided in sets, so one busy flight,
client or email does not pull its requests into one task; only what is left of long
chains of booking requests is streamed flight by flight.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.ordering import latest_per_key, number_within_key
from skyledger.schemas import MAX_TEXT
from skyledger.session import work_root


def _frozen(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder, cutting its lineage."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _asked_for(rows: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The distinct ``keys`` of ``rows`` that ``wanted`` has too.

    Tasks hold keys of ``wanted`` in memory, never those of ``rows``, which may be a whole live table."""
    asked = wanted.select(*keys).distinct()
    return rows.select(*keys).join(asked.hint("shuffle_hash"), list(keys), "left_semi").distinct()


def first_come_matching(requests: DataFrame, group: str, left: str, right: str, order: str,
                        held_left: DataFrame, held_right: DataFrame, rounds: int = 2) -> DataFrame:
    """Accept requests in ``order`` when neither their (group, left) nor their (group, right)
    is held by ``held_*`` or by an earlier accepted request. Refused requests hold nothing.

    Returns the accepted requests. A pending request that is the earliest for both its
    ``left`` and its ``right`` value is accepted, and the requests it blocks are refused;
    ``rounds`` such rounds decide nearly all of a long queue, however many requests
    want the same value. Only chains, where each request waits for the one before it, are left: they
    are streamed group by group in order, past the values taken so far.
    """
    cols = [order, group, left, right]
    pending = _frozen(
        requests.select(*cols)
        .join(_asked_for(held_left, requests, [group, left]), [group, left], "left_anti")
        .join(_asked_for(held_right, requests, [group, right]), [group, right], "left_anti")
        .select(*cols)
    )
    accepted = []
    for _ in range(rounds):
        by_left = pending.groupBy(group, left).agg(F.min(order).alias("_l"))
        by_right = pending.groupBy(group, right).agg(F.min(order).alias("_r"))
        winners = _frozen(
            pending.join(by_left, [group, left]).join(by_right, [group, right])
            .where((F.col(order) == F.col("_l")) & (F.col(order) == F.col("_r")))
            .select(*cols)
        )
        accepted.append(winners)
        pending = _frozen(
            pending.join(winners.select(group, left), [group, left], "left_anti")
            .join(winners.select(group, right), [group, right], "left_anti")
            .select(*cols)
        )
    chains = pending.repartition(group).sortWithinPartitions(group, order).mapInArrow(_first_come, pending.schema)
    return reduce(DataFrame.unionByName, accepted, chains)


def _first_come(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows (order, group, left, right), sorted by group and order, those whose values no kept row of the group has."""
    current, lefts, rights = None, set(), set()
    for batch in batches:
        kept = []
        for group, left, right in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3)), strict=True):
            if group != current:
                current, lefts, rights = group, set(), set()
            free = left not in lefts and right not in rights
            if free:
                lefts.add(left)
                rights.add(right)
            kept.append(free)
        yield batch.filter(pa.array(kept, pa.bool_()))


def ordered_booking_requests(requests: DataFrame, flights: DataFrame, clients: DataFrame,
                             bookings: DataFrame) -> DataFrame:
    """Decide create-booking requests (cmd_seq, flight_id, client_id, seat_number) in order.

    Accepted when the flight and client exist, the seat is a positive number, and
    neither the seat nor the client is already booked on that flight by a live
    booking or an earlier accepted request. Seats above capacity are allowed.
    Returns every request with ``accepted`` and, when refused, ``reason``.
    """
    live_f = _asked_for(flights.withColumnRenamed("id", "flight_id"), requests, ["flight_id"]).withColumn("_f", F.lit(True))
    live_c = _asked_for(clients.withColumnRenamed("id", "client_id"), requests, ["client_id"]).withColumn("_c", F.lit(True))
    checked = requests.join(live_f, "flight_id", "left").join(live_c, "client_id", "left")
    basic = (
        F.when(F.col("_f").isNull(), F.lit("unknown_flight"))
        .when(F.col("_c").isNull(), F.lit("unknown_client"))
        .when(F.col("seat_number").isNull() | (F.col("seat_number") < 1), F.lit("bad_seat"))
    )
    checked = checked.withColumn("_basic", basic)
    candidates = checked.where(F.col("_basic").isNull()).select("cmd_seq", "flight_id", "client_id", "seat_number")
    won = first_come_matching(
        candidates, "flight_id", "seat_number", "client_id", "cmd_seq", bookings, bookings
    ).select("cmd_seq", F.lit(True).alias("_won"))
    out = checked.join(won, "cmd_seq", "left")
    seat_taken = out.alias("r").join(
        _asked_for(bookings, requests, ["flight_id", "seat_number"]).withColumn("_held", F.lit(True)),
        ["flight_id", "seat_number"], "left",
    )
    reason = (
        F.when(F.col("_won"), F.lit(None).cast("string"))
        .when(F.col("_basic").isNotNull(), F.col("_basic"))
        .when(F.col("_held"), F.lit("seat_taken"))
        .otherwise(F.lit("seat_or_client_taken"))
    )
    return seat_taken.select(
        *requests.columns, F.coalesce(F.col("_won"), F.lit(False)).alias("accepted"), reason.alias("reason")
    )


def valid_text(c: str, limit: int = MAX_TEXT):
    """Non-null, at most ``limit`` characters and free of '#'."""
    col = F.col(c)
    return col.isNotNull() & (F.char_length(col) <= limit) & ~col.contains("#")


def update_client_emails(requests: DataFrame, clients: DataFrame) -> DataFrame:
    """Decide email changes (cmd_seq, client_id, email) against the pre-batch clients.

    Refused: unknown client, invalid email, an email another client holds now, or an
    email already accepted in this batch for another client (the lowest cmd_seq
    wins). Returns (cmd_seq, client_id, accepted, new_email) where new_email is the
    client's email after the whole batch, null when refused.
    """
    cur = clients.select(F.col("id").alias("client_id"), F.col("email").alias("_current"))
    holders = clients.where(F.col("email").isNotNull()).groupBy("email").agg(
        F.min("id").alias("_h_lo"), F.max("id").alias("_h_hi")
    )
    r = requests.join(cur.withColumn("_known", F.lit(True)), "client_id", "left")
    r = r.join(holders, "email", "left")
    held_by_other = F.col("_h_lo").isNotNull() & (
        (F.col("_h_lo") != F.col("client_id")) | (F.col("_h_hi") != F.col("client_id"))
    )
    basic_ok = F.col("_known").isNotNull() & valid_text("email") & ~held_by_other
    r = r.withColumn("_ok", F.coalesce(basic_ok, F.lit(False)))
    owner = r.where("_ok").groupBy("email").agg(F.min_by("client_id", "cmd_seq").alias("_owner"))
    r = r.join(owner, "email", "left")
    accepted = F.col("_ok") & (F.col("_owner") == F.col("client_id"))
    r = r.withColumn("accepted", F.coalesce(accepted, F.lit(False)))
    final = r.where("accepted").groupBy("client_id").agg(F.max_by("email", "cmd_seq").alias("_final"))
    r = r.join(final, "client_id", "left")
    new_email = F.when(F.col("accepted"), F.coalesce(F.col("_final"), F.col("_current")))
    return r.select("cmd_seq", "client_id", "accepted", new_email.alias("new_email"))


def reschedule(requests: DataFrame, flights: DataFrame) -> DataFrame:
    """Departure changes (cmd_seq, flight_id, datetime): the last request per live flight wins.

    Returns (id, old_datetime, new_datetime) for flights whose time really changes."""
    last = latest_per_key(requests, ["flight_id"], ["cmd_seq"], ["datetime"])
    cur = flights.select(F.col("id").alias("flight_id"), F.col("datetime").alias("old_datetime"))
    j = last.join(cur, "flight_id", "inner")
    return j.where(~F.col("old_datetime").eqNullSafe(F.col("datetime"))).select(
        F.col("flight_id").alias("id"), "old_datetime", F.col("datetime").alias("new_datetime")
    )


def cascade_flight_deletes(flight_ids: DataFrame, flights: DataFrame, bookings: DataFrame) -> DataFrame:
    """Delete events for requested live flights and all their bookings:
    (entity, flight_id, client_id, op='d')."""
    live = flights.select(F.col("id").alias("flight_id")).join(flight_ids.select("flight_id").distinct(), "flight_id")
    booking_deletes = bookings.join(live, "flight_id", "left_semi").select(
        F.lit("Booking").alias("entity"), "flight_id", "client_id", F.lit("d").alias("op")
    )
    flight_deletes = live.select(
        F.lit("Flight").alias("entity"), "flight_id", F.lit(None).cast("long").alias("client_id"), F.lit("d").alias("op")
    )
    return booking_deletes.unionByName(flight_deletes)


def assign_free_seats(requests: DataFrame, free_seats: DataFrame, seated_flights: DataFrame,
                      bookings: DataFrame) -> DataFrame:
    """Give each booking request (cmd_seq, flight_id, client_id) the lowest free seat in order.

    Per flight, the k-th eligible request (by cmd_seq) takes the k-th free seat
    (ascending). A request is not eligible when its flight has no known aircraft
    (``seated_flights`` lists those that have one), when its (flight, client)
    already has a booking or an earlier request. Returns every request with
    seat_number and state ('pending'), both null when unseated.
    """
    first = requests.groupBy("flight_id", "client_id").agg(F.min("cmd_seq").alias("_first"))
    eligible = (
        requests.join(first, ["flight_id", "client_id"])
        .where(F.col("cmd_seq") == F.col("_first"))
        .join(bookings.select("flight_id", "client_id"), ["flight_id", "client_id"], "left_anti")
        .join(seated_flights.select("flight_id"), "flight_id", "left_semi")
        .select("cmd_seq", "flight_id", "client_id")
    )
    ranked = number_within_key(eligible, ["flight_id"], ["cmd_seq"], "_k")
    seats = number_within_key(free_seats.select("flight_id", "seat_number"), ["flight_id"], ["seat_number"], "_k")
    seated = ranked.join(seats, ["flight_id", "_k"], "inner").select("cmd_seq", "seat_number")
    out = requests.join(seated, "cmd_seq", "left")
    return out.select(
        "cmd_seq", "flight_id", "client_id", "seat_number",
        F.when(F.col("seat_number").isNotNull(), F.lit("pending")).alias("state"),
    )


def merge_changes(stored: DataFrame, changes: DataFrame, keys: Sequence[str], values: Sequence[str],
                  order: Sequence[str]) -> DataFrame:
    """Bring ``stored`` (one row per live key) up to date with a batch of change events:
    the newest event per key decides (c/u writes its image, d removes the key); keys
    without events keep their row."""
    last = latest_per_key(changes, keys, order, [*values, "op"])
    kept = stored.join(last.select(*keys), list(keys), "left_anti").select(*keys, *values)
    upserts = last.where(F.col("op") != "d").select(*keys, *values)
    return kept.unionByName(upserts)
