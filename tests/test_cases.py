"""Hand-written cases for the behaviours the jobs must get right.

All records below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from skyledger.operators import analytics as A
from skyledger.operators import commands as C
from skyledger.operators.ordering import latest_per_key, number_within_key, running_max_within_key, with_previous
from skyledger.operators.state import latest_state, reconcile_status, version_history
from skyledger.plans.changelog import changes_between, seat_index
from skyledger.sources.cdc import decode_cdc
from skyledger.sources.ledger import decode_ledger, encode_ledger
from skyledger.streaming.monitors import pre_departure_matches

UTC = dt.timezone.utc
T0 = dt.datetime(2021, 3, 1, 12, 0, tzinfo=UTC)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


# ---------------------------------------------------------------- analytics


def _fleet(spark, seats):
    flights = spark.createDataFrame(
        [(i + 1, dt.datetime(2021, 5, 1, 8, 0), "AAA", "BBB", i + 1) for i in range(len(seats))],
        "id long, datetime timestamp_ntz, departure_iata_code string, arrival_iata_code string, aircraft_id long",
    )
    aircraft = spark.createDataFrame([(i + 1, "Brand", s) for i, s in enumerate(seats)], "id long, brand string, seats int")
    return flights, aircraft


def test_occupancy_and_free_seats(spark):
    flights, aircraft = _fleet(spark, [3])
    bookings = spark.createDataFrame([(1, 10, 1, "pending"), (1, 11, 3, "confirmed")],
                                     "flight_id long, client_id long, seat_number int, state string")
    assert rows(A.flight_occupancies(bookings, flights, aircraft), "flight_id", "occupancy") == [(1, 0.6667)]
    assert rows(A.available_seats(flights, aircraft, bookings), "flight_id", "seat_number") == [(1, 2)]


def test_empty_flights(spark):
    flights, aircraft = _fleet(spark, [3, 0])
    none = spark.createDataFrame([], "flight_id long, client_id long, seat_number int, state string")
    assert rows(A.available_seats(flights, aircraft, none), "flight_id", "seat_number") == [(1, 1), (1, 2), (1, 3)]
    assert A.flight_occupancies(none, flights, aircraft).count() == 0


def test_mean_seats(spark):
    _, aircraft = _fleet(spark, [50, 51])
    assert A.avg_aircraft_seats(aircraft).first()[0] == 50.5
    assert A.avg_aircraft_seats(aircraft.limit(0)).first()[0] == 0.0


def test_free_plus_taken_equals_capacity(spark):
    flights, aircraft = _fleet(spark, [7, 5])
    bookings = spark.createDataFrame([(1, 1, 2, "x"), (1, 2, 7, "x"), (2, 3, 1, "x"), (2, 4, 9, "x")],
                                     "flight_id long, client_id long, seat_number int, state string")
    free = A.available_seats(flights, aircraft, bookings).groupBy("flight_id").count()
    taken_in_range = {1: 2, 2: 1}
    for r in free.collect():
        assert r["count"] + taken_in_range[r["flight_id"]] == {1: 7, 2: 5}[r["flight_id"]]


# ---------------------------------------------------------------- change-data-capture decoding


def _cdc(table, op, before, after, ts_ms, partition=0, offset=0, value=True):
    key = json.dumps({"schema": {"name": f"srv.db.{table}.Key"}, "payload": {"id": (after or before or {}).get("id")}})
    envelope = {"schema": {}, "payload": {"before": before, "after": after, "op": op, "ts_ms": ts_ms,
                                          "source": {"table": table, "ts_ms": ts_ms}}}
    return (f"srv.db.{table}", partition, offset, T0, key, json.dumps(envelope) if value else None)


CDC_SCHEMA = "topic string, partition int, offset long, record_ts timestamp, key string, value string"


def test_bad_records_are_quarantined(spark):
    good = _cdc("Client", "r", None, {"id": 1, "firstname": "A", "lastname": "B", "email": "e"}, 1000, offset=1)
    tomb = _cdc("Client", "d", None, None, 1000, offset=2, value=False)
    broken = ("srv.db.Client", 0, 3, T0, good[4], good[5][:40])
    bad_op = _cdc("Client", "x", None, {"id": 2, "firstname": "A", "lastname": "B", "email": "f"}, 1000, offset=4)
    heartbeat = ("srv.heartbeat", 0, 5, T0, json.dumps({"schema": {"name": "io.heartbeat.Key"}}), "{}")
    decoded = decode_cdc(spark.createDataFrame([good, good, tomb, broken, bad_op, heartbeat], CDC_SCHEMA))
    assert rows(decoded.events, "entity", "op", "id") == [("Client", "c", 1)]
    assert rows(decoded.quarantine, "offset", "reason") == [(3, "bad_json"), (4, "bad_op"), (5, "unknown_table")]


def test_flight_departure_is_wall_clock(spark):
    img = {"id": 7, "datetime": 1614805200000, "departure_iata_code": "DHU", "arrival_iata_code": "SGY",
           "aircraft_id": 82}
    ev = decode_cdc(spark.createDataFrame([_cdc("Flight", "c", None, img, 1000)], CDC_SCHEMA)).events
    assert ev.first()["datetime"] == dt.datetime(2021, 3, 3, 21, 0)


# ---------------------------------------------------------------- state and history


def _client_events(spark, data):
    return spark.createDataFrame(
        data, "id long, op string, event_ts timestamp, partition int, offset long, firstname string, "
              "lastname string, email string")


def test_status_and_versions(spark):
    t = [T0 + dt.timedelta(seconds=s) for s in range(3)]
    ev = _client_events(spark, [
        (1, "c", t[0], 0, 1, "A", "B", "a@x"), (1, "u", t[1], 0, 2, "A2", "B", "a@x"), (1, "d", t[2], 0, 3, "A2", "B", "a@x"),
        (2, "c", t[0], 0, 4, "C", "D", "c@x"), (2, "d", t[1], 0, 5, "C", "D", "c@x"), (2, "c", t[2], 0, 6, "C", "D", "c@x"),
    ])
    vals = ["firstname", "lastname", "email"]
    hist = version_history(ev, ["id"], vals)
    assert rows(hist.where("id = 1"), "version", "op", "status") == [(1, "c", "DELETED"), (2, "u", "DELETED"),
                                                                     (3, "d", "DELETED")]
    state = latest_state(ev, ["id"], vals)
    assert rows(state, "id", "status", "firstname") == [(1, "DELETED", "A2"), (2, "PRESENT", "C")]
    keys = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    snap = spark.createDataFrame([(2, "C", "D", "c@x")], "id long, firstname string, lastname string, email string")
    assert rows(reconcile_status(keys, ["id"], snap, state, vals), "id", "status") == [
        (1, "DELETED"), (2, "PRESENT"), (3, "NEVER_PRESENT")]


def test_tied_times_go_by_position(spark):
    ev = _client_events(spark, [(1, "u", T0, 0, 8, "late", "x", "e"), (1, "u", T0, 0, 5, "early", "x", "e")])
    assert latest_state(ev, ["id"], ["firstname", "lastname", "email"]).first()["firstname"] == "late"


def test_seat_move_indexes_both_seats(spark):
    ev = spark.createDataFrame(
        [("c", T0, 0, 1, 1, 1, 4, "pending", None), ("u", T0 + dt.timedelta(seconds=1), 0, 2, 1, 1, 5, "pending", 4)],
        "op string, event_ts timestamp, partition int, offset long, flight_id long, client_id long, "
        "seat_number int, state string, before_seat_number int")
    assert rows(seat_index(ev), "seat_number", "change", "offset") == [(4, "occupied", 1), (4, "vacated", 2),
                                                                       (5, "occupied", 2)]


def test_numbering_spreads_a_hot_key(spark):
    rng = random.Random(7)
    data = [(0 if rng.random() < 0.6 else rng.randint(1, 20), rng.randint(0, 10_000), i) for i in range(3000)]
    df = spark.createDataFrame(data, "k long, ts long, pos long")
    got = {(r["k"], r["pos"]): r["v"] for r in number_within_key(df, ["k"], ["ts", "pos"], "v", 16).collect()}
    expected = {}
    for k in {d[0] for d in data}:
        ordered = sorted((d for d in data if d[0] == k), key=lambda d: (d[1], d[2]))
        expected.update({(k, d[2]): i + 1 for i, d in enumerate(ordered)})
    assert got == expected


def test_previous_and_running_max(spark):
    df = spark.createDataFrame([(1, v, x) for v, x in [(1, 5), (2, None), (3, 7), (4, 2)]], "k long, v int, x int")
    prev = with_previous(df, ["k"], "v", ["x"])
    assert rows(prev, "v", "prev_x") == [(1, None), (2, 5), (3, None), (4, 7)]
    ran = running_max_within_key(df, ["k"], "v", {"m": F.col("x")}, bucket_rows=2)
    assert rows(ran, "v", "m") == [(1, 5), (2, 5), (3, 7), (4, 7)]


def test_latest_per_key(spark):
    h = spark.createDataFrame([(1, 1, 2, T0), (1, 1, 9, T0 + dt.timedelta(days=1))],
                              "f long, c long, seat int, ts timestamp")
    assert latest_per_key(h, ["f", "c"], ["ts"], ["seat"]).first()["seat"] == 9


# ---------------------------------------------------------------- commands


def test_ordered_requests_honour_both_constraints(spark):
    flights, _ = _fleet(spark, [50])
    clients = spark.createDataFrame([(1, "a", "b", "x"), (2, "c", "d", "y")], "id long, firstname string, lastname string, email string")
    none = spark.createDataFrame([], "flight_id long, client_id long, seat_number int, state string")
    req = spark.createDataFrame([(1, 1, 1, 1), (2, 1, 2, 1), (3, 1, 2, 2)],
                                "cmd_seq long, flight_id long, client_id long, seat_number int")
    out = C.ordered_booking_requests(req, flights, clients, none)
    assert rows(out, "cmd_seq", "accepted") == [(1, True), (2, False), (3, True)]


def test_booking_requests_hold_only_requested_keys_in_memory(spark):
    """Live tables are cut to the keys that requests name before they are grouped or joined."""
    flights, clients = (spark.range(1, n).toDF("id") for n in (500, 9000))
    bookings = spark.range(20_000).selectExpr("id % 400 + 1 flight_id", "id client_id", "cast(id div 400 + 1 as int) seat_number")
    req = spark.createDataFrame([(1, 1, 1, 1), (2, 1, 2, 90), (3, 1, 400, 91), (4, 700, 2, 1), (5, None, 2, 1)],
                                "cmd_seq long, flight_id long, client_id long, seat_number int")
    out = C.ordered_booking_requests(req, flights, clients, bookings)
    assert rows(out, "cmd_seq", "accepted") == [(1, False), (2, True), (3, False), (4, False), (5, False)]
    assert out._jdf.queryExecution().optimizedPlan().toString().count("Join LeftSemi") == 3  # flights, clients and seats


def _fold(requests, held_seats, held_clients):
    seats, clients, accepted = set(held_seats), set(held_clients), set()
    for seq, f, c, s in sorted(requests):
        if (f, s) not in seats and (f, c) not in clients:
            seats.add((f, s))
            clients.add((f, c))
            accepted.add(seq)
    return accepted


def test_first_come_matching_equals_sequential_fold(spark):
    rng = random.Random(11)
    reqs = [(i, rng.randint(1, 3), rng.randint(1, 12), rng.randint(1, 6)) for i in range(1, 160)]
    held = [(1, 1, 3), (2, 5, 2)]
    df = spark.createDataFrame(reqs, "seq long, f long, c long, s long")
    held_df = spark.createDataFrame(held, "f long, c long, s long")
    got = {r["seq"] for r in C.first_come_matching(df, "f", "s", "c", "seq", held_df, held_df).collect()}
    assert got == _fold(reqs, {(f, s) for f, c, s in held}, {(f, c) for f, c, s in held})


def test_long_chains_of_requests_take_no_more_jobs(spark):
    # Request n wants the seat of n - 1 or its client, so each waits for the one before.
    chain = lambda n: [(i, 1, (i + 1) // 2, i // 2) for i in range(1, n + 1)] + [(i + n, 2, i % 5, i % 7) for i in range(1, 40)]
    none = spark.createDataFrame([], "f long, c long, s long")
    jobs = []
    for n in (20, 400):
        spark.sparkContext.setJobGroup(f"chain {n}", "")
        got = C.first_come_matching(spark.createDataFrame(chain(n), "seq long, f long, c long, s long"), "f", "s", "c", "seq", none, none).collect()
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"chain {n}")))
        assert {r["seq"] for r in got} == _fold(chain(n), set(), set())
    assert jobs[1] <= jobs[0] + 2


def test_cascade_deletes_bookings_with_the_flight(spark):
    flights, _ = _fleet(spark, [50, 50])
    bookings = spark.createDataFrame([(1, 10, 1, "p"), (1, 11, 2, "p"), (2, 12, 1, "p")],
                                     "flight_id long, client_id long, seat_number int, state string")
    ids = spark.createDataFrame([(1,), (1,), (9,)], "flight_id long")
    ev = C.cascade_flight_deletes(ids, flights, bookings)
    assert rows(ev, "entity", "flight_id", "client_id") == sorted(
        [("Booking", 1, 10), ("Booking", 1, 11), ("Flight", 1, None)], key=lambda r: (r[0], r[1], r[2] or 0))


def test_email_changes_keep_emails_unique(spark):
    clients = spark.createDataFrame([(1, "a", "b", "one@x"), (2, "c", "d", "two@x")],
                                    "id long, firstname string, lastname string, email string")
    req = spark.createDataFrame([(1, 1, "two@x"), (2, 1, "new@x"), (3, 2, "new@x"), (4, 2, "two@x"), (5, 9, "z@x")],
                                "cmd_seq long, client_id long, email string")
    out = C.update_client_emails(req, clients)
    assert rows(out, "cmd_seq", "accepted", "new_email") == [
        (1, False, None), (2, True, "new@x"), (3, False, None), (4, True, "two@x"), (5, False, None)]


def test_changes_between_versions_replay(spark):
    old = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id long, v string")
    new = spark.createDataFrame([(2, "b"), (3, "C"), (4, "d")], "id long, v string")
    ch = changes_between(old, new, ["id"], ["v"])
    assert rows(ch, "id", "op") == [(1, "d"), (3, "u"), (4, "c")]
    replay = {r["id"]: r["v"] for r in old.collect()}
    for r in ch.collect():
        if r["op"] == "d":
            replay.pop(r["id"])
        else:
            replay[r["id"]] = r["after_v"]
    assert replay == {r["id"]: r["v"] for r in new.collect()}


# ---------------------------------------------------------------- delimited log


def test_ledger_round_trip(spark):
    flights = spark.createDataFrame(
        [(1, dt.datetime(2021, 3, 3, 21, 0), "AAA", "BBB", 4), (2, dt.datetime(2021, 3, 3, 21, 0, 7), "A#A", "B", 5)],
        "id long, datetime timestamp_ntz, departure_iata_code string, arrival_iata_code string, aircraft_id long")
    enc = encode_ledger(flights, "Flight")
    assert rows(enc.records, "key", "value") == [("1", "c#1#2021-03-03T21:00#AAA#BBB#4")]
    assert rows(enc.rejected, "key", "reason") == [("2", "hash_in_value")]
    records = enc.records.select(
        F.concat(F.lit("ledger."), "entity").alias("topic"), F.lit(0).alias("partition"),
        F.lit(0).cast("long").alias("offset"), F.lit(T0).alias("record_ts"), "key", "value")
    back = decode_ledger(records).events
    assert rows(back, "id", "datetime", "departure_iata_code", "aircraft_id") == [
        (1, dt.datetime(2021, 3, 3, 21, 0), "AAA", 4)]


def test_ledger_rejects_malformed(spark):
    recs = spark.createDataFrame(
        [("ledger.booking", 0, 1, T0, "1#2", v) for v in
         ["u#1#2#3#pending", "u#1#2#3#pen#ding", "u#1#2#3", "u#x#2#3#pending", "q#1#2#3#pending"]],
        CDC_SCHEMA)
    decoded = decode_ledger(recs)
    assert decoded.events.count() == 1
    assert sorted(r["reason"] for r in decoded.rejected.collect()) == ["bad_fields", "bad_fields", "bad_fields", "bad_op"]


# ---------------------------------------------------------------- monitors


def test_pre_departure_window(spark):
    dep = dt.datetime(2021, 6, 2, 12, 0, tzinfo=UTC)
    flights = spark.createDataFrame([(1, T0, 0, 1, "c", dep)],
                                    "id long, rowtime timestamp, partition int, offset long, op string, departure timestamp")
    day = dt.timedelta(days=1)
    updates = spark.createDataFrame(
        [(0, 1, 1, 5, 3, dep - day), (0, 2, 1, 6, 3, dep - day - dt.timedelta(milliseconds=1)),
         (0, 3, 1, 7, 3, dep + day)],
        "partition int, offset long, flight_id long, client_id long, seat_number int, rowtime timestamp")
    assert rows(pre_departure_matches(updates, flights), "offset", "diff") == [(1, 86_400_000), (3, -86_400_000)]


def test_rekeyed_images_are_flat_json(spark):
    from skyledger.plans.changelog import cdc_rekey_json
    from tests.compare import data_dir

    rows = cdc_rekey_json(spark, data_dir("sf0.001")).collect()
    assert rows
    for r in rows:
        image = json.loads(r["image_json"])
        assert set(image) == {"id", "firstname", "lastname", "email"} and image["id"] == r["id"]
        assert r["op"] in ("c", "u", "d")


def test_avro_wire_header_is_split(spark):
    from skyledger.sources.avro import body, schema_id

    # Made-up framed values: magic byte 0, schema id 298, then a body; the second has a bad magic byte.
    framed = spark.createDataFrame([(bytearray(b"\x00\x00\x00\x01\x2aabc"),), (bytearray(b"\x01\x00\x00\x00\x01x"),)],
                                   "value binary")
    got = [(r["sid"], bytes(r["b"])) for r in framed.select(schema_id("value").alias("sid"), body("value").alias("b")).collect()]
    assert got == [(298, b"abc"), (None, b"x")]
