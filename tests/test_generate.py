"""Laws of the seed-data generators (their values are not fixed, their shape is)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from skyledger.plans import seed
from skyledger.sources.tables import read_table
from tests.compare import data_dir


def test_aircraft_laws_and_determinism(spark):
    base = data_dir("sf0.001")
    a = seed.generate_aircraft(spark, base)
    rows = a.collect()
    brands = {r["line"] for r in read_table(spark, base, "import_lines")
              .where("file = 'aircraft_brands.txt' AND line <> ''").collect()}
    assert sorted(r["id"] for r in rows) == list(range(1, 51))
    assert all(50 <= r["seats"] <= 100 and r["brand"] in brands for r in rows)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, seed.generate_aircraft(spark, base).collect()))


def test_flight_laws(spark):
    base = data_dir("sf0.001")
    f = seed.generate_flights(spark, base).collect()
    codes = {r["iata_code"] for r in read_table(spark, base, "airport").collect()}
    planes = {r["id"] for r in read_table(spark, base, "aircraft").collect()}
    assert len(f) == read_table(spark, base, "client_snapshot").count() // 10
    for r in f:
        t = r["datetime"]
        assert dt.datetime(2021, 1, 1) <= t <= dt.datetime(2021, 12, 31, 22, 0)
        assert t.minute % 15 == 0 and t.second == 0 and (6 <= t.hour < 22 or (t.hour == 22 and t.minute == 0))
        assert r["departure_iata_code"] != r["arrival_iata_code"]
        assert {r["departure_iata_code"], r["arrival_iata_code"]} <= codes and r["aircraft_id"] in planes


def test_booking_laws(spark):
    base = data_dir("sf0.01")
    b = seed.generate_bookings(spark, base)
    cap = (read_table(spark, base, "flight_snapshot").join(
        read_table(spark, base, "aircraft").select(F.col("id").alias("aircraft_id"), "seats"), "aircraft_id"))
    per = b.groupBy("flight_id").agg(F.count("*").alias("n"), F.countDistinct("seat_number").alias("s"),
                                     F.countDistinct("client_id").alias("c"), F.max("seat_number").alias("hi"),
                                     F.min("seat_number").alias("lo"))
    j = cap.join(per, cap["id"] == per["flight_id"], "left").collect()
    for r in j:
        expected = int(r["seats"] * 0.9)
        assert (r["n"] or 0) == expected
        if expected:
            assert r["s"] == r["c"] == expected and 1 <= r["lo"] and r["hi"] <= r["seats"]
    assert b.where("state <> 'pending'").count() == 0


def test_seed_database_refuses_too_few_clients(spark, tmp_root):
    import pytest

    with pytest.raises(ValueError, match="distinct clients"):
        seed.seed_booking_database(spark, data_dir("sf0.001"), target=tmp_root + "/db")


def test_seed_database_passes_constraints(spark, tmp_root):
    out = seed.seed_booking_database(spark, data_dir("sf0.01"), target=tmp_root + "/db")
    counts = {r["table_name"]: r["row_count"] for r in out.collect()}
    assert set(counts) == {"airport", "aircraft", "client", "flight", "booking"}
    assert counts["aircraft"] == 50 and counts["flight"] == counts["client"] // 10
