"""Every job with a reference statement returns exactly the statement's rows.

Runs on the smallest data folder and on the folder of odd rows (nulls, repeated
rows, repeated keys)."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, data_dir, duckdb_frame
from tests.registry import WITH_SQL


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(WITH_SQL))
def test_matches_reference(spark, folder, name):
    job, sql = WITH_SQL[name]
    base = data_dir(folder)
    assert_same_rows(job(spark, base), duckdb_frame(base, sql))
