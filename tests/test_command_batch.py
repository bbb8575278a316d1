"""The batch of mixed commands equals a plain sequential simulation of the same rules."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from skyledger.operators import command_batch as B
from skyledger.operators.command_events import OLD_COLUMNS, apply_events, inverted
from skyledger.plans import commands as commands_plans
from skyledger.plans import history_store
from skyledger.schemas import ENTITY_COLUMNS, ENTITY_KEYS
from skyledger.sources.tables import read_table
from skyledger.sources.versions import version_path
from tests.compare import data_dir

LIMIT, NAME_LIMIT = 45, 100


def _v(x):
    if x is None:
        return None
    if isinstance(x, float) and math.isnan(x):
        return None
    if x is pd.NaT or x is pd.NA:
        return None
    return x


def rows_by_key(table: pd.DataFrame, entity: str) -> dict[tuple, dict]:
    """Plain rows of a table by key."""
    rows = [{c: _v(x) for c, x in zip(table.columns, r, strict=True)} for r in table.itertuples(index=False, name=None)]
    return {tuple(r[k] for k in ENTITY_KEYS[entity]): {c: r[c] for c in ENTITY_COLUMNS[entity]} for r in rows}


def replay(commands: pd.DataFrame, reasons: dict[int, str | None], tables: dict[str, pd.DataFrame]):
    """Apply accepted commands one by one to whole rows and to histories of emails and seats.

    Returns the tables, one (cmd_seq, entity, op, before, after) per changed row, and the histories."""
    rows = {e: rows_by_key(tables[e.lower()], e) for e in ENTITY_KEYS}
    events = []
    emails = {(r.client_id, r.timestamp): r.email for r in tables["emails"].itertuples()}
    seats = {(r.booking_flight_id, r.booking_client_id, r.timestamp): r.seat_number for r in tables["seats"].itertuples()}
    for row in commands.sort_values("cmd_seq").itertuples():
        if reasons[row.cmd_seq] is not None:
            continue
        r = {k: _v(getattr(row, k)) for k in commands.columns}
        verb, entity = r["command"].split("_")[0], r["command"].split("_")[1].capitalize()
        r["id"] = r.get(f"{entity.lower()}_id")
        key, second = tuple(r[k] for k in ENTITY_KEYS[entity]), row.issued_at.floor("s")
        old = rows[entity].get(key)
        if verb == "create":
            rows[entity][key] = {c: r[c] for c in ENTITY_COLUMNS[entity]}
            events.append((r["cmd_seq"], entity, "c", None, rows[entity][key]))
        elif verb == "update":
            column = {"seat": "seat_number"}.get(r["command"].split("_")[2], r["command"].split("_")[2])
            rows[entity][key] = old | {column: r[column]}
            if rows[entity][key] != old:
                events.append((r["cmd_seq"], entity, "u", old, rows[entity][key]))
        else:
            for k in [k for k in rows["Booking"] if entity == "Flight" and k[0] == key[0]]:
                events.append((r["cmd_seq"], "Booking", "d", rows["Booking"].pop(k), None))
            events.append((r["cmd_seq"], entity, "d", rows[entity].pop(key), None))
            seats = {k: v for k, v in seats.items() if k[:len(key)] != key}
        if r["command"] in ("create_client", "update_client_email"):
            emails[(r["client_id"], second)] = r["email"]
        if r["command"] in ("create_booking", "update_booking_seat"):
            seats[(r["flight_id"], r["client_id"], second)] = r["seat_number"]
    return rows, events, emails, seats


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_events_and_histories_equal_a_sequential_replay(spark, tmp_root, folder):
    base = data_dir(folder)
    stored = {**commands_plans._LIVE_TABLES, "emails": "client_email_history", "seats": "booking_seat_history"}
    tables = {name: read_table(spark, base, source).toPandas() for name, source in stored.items()}
    commands = read_table(spark, base, "command_batch").toPandas()
    history = history_store.apply_batch_to_history_store(spark, base, tmp_root).collect()
    captured = commands_plans.capture_command_batch(spark, base, f"{tmp_root}/live")  # the batch is known there, and not decided again
    decided = commands_plans.apply_command_batch(spark, base, f"{tmp_root}/live").collect()
    rows, events, emails, seats = replay(commands, {r.cmd_seq: r.reason for r in decided}, tables)

    found = []
    for e in captured.toPandas().itertuples():
        image = {c: _v(getattr(e, c)) for c in ENTITY_COLUMNS[e.entity]}
        old = {c: _v(getattr(e, f"old_{c}")) for c in OLD_COLUMNS if c in image}
        assert e.op == "u" or not any(v is not None for v in old.values())
        before = image if e.op == "d" else image | old if e.op == "u" else None
        found.append((e.cmd_seq, e.entity, e.op, before, None if e.op == "d" else image))
    by_key = lambda e: (*e[:2], [(e[3] or e[4])[k] for k in ENTITY_KEYS[e[1]]])
    assert sorted(found, key=by_key) == sorted(events, key=by_key) and found

    live = version_path(spark, f"{tmp_root}/live")
    current = {name: spark.read.parquet(f"{live}/{name}") for name in commands_plans._LIVE_TABLES}
    undone = apply_events(current, inverted(captured))
    for entity in ENTITY_KEYS:
        name = entity.lower()
        assert rows_by_key(current[name].toPandas(), entity) == rows[entity]
        assert rows_by_key(spark.read.parquet(f"{tmp_root}/live/replayed/{name}").toPandas(), entity) == rows[entity]
        assert rows_by_key(undone[name].toPandas(), entity) == rows_by_key(tables[name], entity)

    at = lambda t: pd.Timestamp(t)
    assert {(r.client_id, at(r.timestamp)): r.value for r in history if r.attribute == "email"} == emails
    assert {(r.flight_id, r.client_id, at(r.timestamp)): r.value for r in history if r.attribute == "seat_number"} == {k: str(int(v)) for k, v in seats.items()}
    assert len(history) == len(emails) + len(seats)


def simulate(commands: pd.DataFrame, t: dict[str, pd.DataFrame]) -> dict[int, str | None]:
    """Apply the commands one by one to in-memory tables; cmd_seq -> reason (None = accepted)."""
    clients = {r.id: r.email for r in t["client"].itertuples()}
    flights = {r.id for r in t["flight"].itertuples()}
    bookings = {(r.flight_id, r.client_id): r.seat_number for r in t["booking"].itertuples()}
    aircraft = {r.id for r in t["aircraft"].itertuples()}
    airports = {r.iata_code for r in t["airport"].itertuples()}
    out = {}
    for row in commands.sort_values("cmd_seq").itertuples():
        r = {k: _v(getattr(row, k)) for k in commands.columns}
        name = r["command"]
        reason = None
        if name not in B.KNOWN_COMMANDS:
            reason = "unknown_command"
        elif any(r[a] is None for a in B.KNOWN_COMMANDS[name]):
            reason = "missing_argument"
        else:
            for a in B.TEXT_ARGS:
                if a in B.KNOWN_COMMANDS[name]:
                    v = r[a]
                    if len(v) > (NAME_LIMIT if a == "name" else LIMIT) or "#" in v:
                        reason = "bad_text"
        c, f, s = r["client_id"], r["flight_id"], r["seat_number"]

        def email_taken():
            return any(e == r["email"] and k != c for k, e in clients.items())

        def seat_taken():
            return any(fk == f and seat == s and ck != c for (fk, ck), seat in bookings.items())

        if reason is None:
            if name == "create_client":
                reason = "exists" if c in clients else ("email_taken" if email_taken() else None)
            elif name in ("update_client_firstname", "update_client_lastname"):
                reason = None if c in clients else "missing"
            elif name == "update_client_email":
                reason = "missing" if c not in clients else ("email_taken" if email_taken() else None)
            elif name == "create_flight":
                if f in flights:
                    reason = "exists"
                elif r["departure_iata_code"] not in airports or r["arrival_iata_code"] not in airports:
                    reason = "unknown_airport"
                elif r["departure_iata_code"] == r["arrival_iata_code"]:
                    reason = "same_airports"
                elif r["aircraft_id"] not in aircraft:
                    reason = "unknown_aircraft"
            elif name in ("update_flight_datetime", "delete_flight"):
                reason = None if f in flights else "missing"
            elif name == "create_booking":
                if (f, c) in bookings:
                    reason = "exists"
                elif f not in flights:
                    reason = "missing_flight"
                elif c not in clients:
                    reason = "missing_client"
                elif seat_taken():
                    reason = "seat_taken"
            elif name in ("update_booking_seat", "update_booking_state", "delete_booking"):
                if (f, c) not in bookings:
                    reason = "missing"
                elif name == "update_booking_seat" and seat_taken():
                    reason = "seat_taken"
            elif name == "create_aircraft":
                reason = "exists" if r["aircraft_id"] in aircraft else None
            elif name == "create_airport":
                reason = "exists" if r["iata_code"] in airports else None
        out[r["cmd_seq"]] = reason
        if reason is not None:
            continue
        if name == "create_client":
            clients[c] = r["email"]
        elif name == "update_client_email":
            clients[c] = r["email"]
        elif name == "create_flight":
            flights.add(f)
        elif name == "delete_flight":
            flights.discard(f)
            for key in [k for k in bookings if k[0] == f]:
                del bookings[key]
        elif name == "create_booking":
            bookings[(f, c)] = s
        elif name == "update_booking_seat":
            bookings[(f, c)] = s
        elif name == "delete_booking":
            del bookings[(f, c)]
        elif name == "create_aircraft":
            aircraft.add(r["aircraft_id"])
        elif name == "create_airport":
            airports.add(r["iata_code"])
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_batch_equals_sequential_simulation(spark, folder):
    base = data_dir(folder)
    names = {"client": "client_snapshot", "flight": "flight_snapshot", "booking": "booking_snapshot",
             "aircraft": "aircraft", "airport": "airport"}
    tables = {k: read_table(spark, base, v) for k, v in names.items()}
    commands = read_table(spark, base, "command_batch")
    got = {r["cmd_seq"]: r["reason"] for r in B.apply_in_order(commands, tables).collect()}
    expected = simulate(commands.toPandas(), {k: v.toPandas() for k, v in tables.items()})
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ordered_booking_requests_equal_sequential_rule(spark, folder):
    from skyledger.plans.commands import ordered_booking_requests

    base = data_dir(folder)
    cmds = read_table(spark, base, "command_batch").where("command = 'create_booking'").toPandas()
    flights = {r for r in read_table(spark, base, "flight_snapshot").toPandas()["id"].dropna()}
    clients = {r for r in read_table(spark, base, "client_snapshot").toPandas()["id"].dropna()}
    live = read_table(spark, base, "booking_snapshot").toPandas()
    seats = {(r.flight_id, r.seat_number) for r in live.itertuples()}
    holders = {(r.flight_id, r.client_id) for r in live.itertuples()}
    expected = {}
    for r in cmds.sort_values("cmd_seq").itertuples():
        f, c, s = _v(r.flight_id), _v(r.client_id), _v(r.seat_number)
        ok = (f in flights and c in clients and s is not None and s >= 1
              and (f, s) not in seats and (f, c) not in holders)
        if ok:
            seats.add((f, s))
            holders.add((f, c))
        expected[r.cmd_seq] = ok
    got = {r["cmd_seq"]: r["accepted"] for r in ordered_booking_requests(spark, base).collect()}
    assert got == expected
