"""Names compared without case and accents, and the laws of a compacted log. Names are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from skyledger.operators.constraints import LOOSE_TEXT, check_unique, duplicate_clients
from skyledger.operators.state import live_rows
from skyledger.plans.changelog import CUTOFF_MS, change_log
from skyledger.plans.compaction import _KEYS, compact
from skyledger.schemas import IMAGE_COLUMNS
from tests.compare import data_dir, normalized_rows


def test_case_accents_and_trailing_spaces_do_not_matter(spark):
    names = [(4, "Élan ", "O'Ry"), (2, "elan", "o'ry"), (3, "ELAN", "O'RY  "), (5, "elan", "ory"), (6, "e-lan", "o'ry"), (7, " elan", "o'ry"), (8, None, "x"), (9, None, "x")]
    clients = spark.createDataFrame(names, "id long, firstname string, lastname string")
    found = sorted(tuple(r) for r in duplicate_clients(clients).collect())
    assert found == [(2, "elan", "o'ry", 2, 3), (3, "ELAN", "O'RY  ", 2, 3), (4, "Élan ", "O'Ry", 2, 3)]


def test_emails_are_compared_byte_for_byte_unless_told(spark):
    clients = spark.createDataFrame([(1, "é@x"), (2, "E@x"), (3, "f@x")], "id long, email string")
    bookings = spark.createDataFrame([], "flight_id long, client_id long, seat_number int")
    assert check_unique(bookings, clients).count() == 0
    assert sorted((r.row_key, r.value) for r in check_unique(bookings, clients, LOOSE_TEXT).collect()) == [("1", "é@x"), ("2", "E@x")]


def test_a_compacted_log_gives_every_later_state(spark):
    log = change_log(spark, data_dir("sf0.001")).checkpoint()
    short = compact(log, CUTOFF_MS).checkpoint()
    assert short.count() < log.count()
    assert normalized_rows(compact(short, CUTOFF_MS).toPandas()) == normalized_rows(short.toPandas())
    values = [c for c in IMAGE_COLUMNS if c not in _KEYS]
    for days in (0, 40, 400):
        until = F.col("event_ts") < F.timestamp_millis(F.lit(CUTOFF_MS + days * 86_400_000))
        full, compacted = (normalized_rows(live_rows(x.where(until), _KEYS, values).toPandas()) for x in (log, short))
        assert full == compacted != []
