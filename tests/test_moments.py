"""Questions about a past moment: who held what then. All rows are made up for the tests."""

from __future__ import annotations

import os
import random
import shutil

import pyarrow.parquet as pq
import pytest

from skyledger.operators.history import attribute_histories, newest_values
from skyledger.operators.intervals import holding_at, validity
from skyledger.plans import changelog
from tests.compare import TABLES, assert_same_rows, data_dir, duckdb_frame


@pytest.mark.parametrize("rows_per_part", [200_000, 10])
def test_all_rows_that_held_at_a_moment(spark, rows_per_part):
    """One key has most rows; with ten rows a part it is dealt over many."""
    rng = random.Random(5)
    events = [(rng.choice([1, 1, 1, 2, None]), rng.randrange(40), rng.randrange(50), n, rng.choice("cud")) for n in range(600)]
    moments = [(rng.choice([1, 1, 2, 3, None]), rng.randrange(-2, 55), n) for n in range(30)]
    held = validity(spark.createDataFrame(events, "flight long, client long, time long, place long, op string"),
                    ["flight", "client"], ["time", "place"], ["op", "place"]).where("op != 'd'")
    found = holding_at(spark.createDataFrame(moments, "flight long, at long, n long"), "at", held, "flight", rows_per_part)
    expected = []
    for flight, at, n in moments:
        last = {}
        for f, c, t, place, op in sorted(events, key=lambda e: e[2:4]):
            if f == flight and f is not None and t <= at:
                last[c] = (op, place)
        expected += [(n, c, place) for c, (op, place) in last.items() if op != "d"]
    assert sorted((r.n, r.client, r.place) for r in found.collect()) == sorted(expected) and len(expected) > 100


def test_an_occupant_known_only_to_the_log_has_a_name(spark, tmp_root):
    base = data_dir("sf0.001")
    for name in TABLES:
        shutil.copy(f"{base}/{name}.parquet", tmp_root)
    os.chmod(f"{tmp_root}/client_snapshot.parquet", 0o644)
    pq.write_table(pq.read_table(f"{base}/client_snapshot.parquet").slice(0, 0), f"{tmp_root}/client_snapshot.parquet")
    found = changelog.seat_occupant(spark, tmp_root)
    assert_same_rows(found, duckdb_frame(tmp_root, changelog.SEAT_OCCUPANT_SQL))
    assert found.where("client_id is not null and email is not null").count() > 0


def test_histories_keep_real_changes_only(spark):
    rows = [(1, 1, "c", "a", None), (1, 2, "u", "a", None), (1, 3, "u", "b", "x"), (1, 3, "u", "c", "x"), (1, 4, "d", "z", "z"), (1, 5, "u", "c", "y"),
            (2, 1, "u", None, None), (3, 1, "d", "q", "q")]
    events = spark.createDataFrame([(*r, n) for n, r in enumerate(rows)], "id long, at long, op string, p string, q string, n long")
    tables = attribute_histories(events, ["id"], ["p", "q"], ["at", "n"])
    history = lambda name: sorted((r.id, r.changed_at, r[name]) for r in tables[name].collect())
    assert history("p") == [(1, 1, "a"), (1, 3, "c"), (2, 1, None)] and history("q") == [(1, 1, None), (1, 3, "x"), (1, 5, "y"), (2, 1, None)]
    assert sorted(tuple(r) for r in newest_values(tables, ["id"]).collect()) == [(1, "c", "y"), (2, None, None)]
