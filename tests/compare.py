"""Helpers for tests: run reference SQL in DuckDB over a data folder and compare results."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = (
    "airport", "aircraft", "client_snapshot", "flight_snapshot", "booking_snapshot", "cdc_records",
    "stream_records", "log_records", "client_email_history", "booking_seat_history", "command_batch",
    "import_lines",
)


def data_dir(folder: str) -> str:
    """A data folder under TEST_DATA_DIR: sf0.001, sf0.01, sf0.1 or odd (the odd-rows copy)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def duckdb_frame(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer():
            return int(v)
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm_value(v.item())
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat() if not hasattr(v, "tzinfo") or v.tzinfo is None else \
            pd.Timestamp(v).tz_convert("UTC").tz_localize(None).isoformat()
    return v


def normalized_rows(frame: pd.DataFrame) -> list[tuple]:
    rows = []
    for rec in frame.itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(v) for v in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_frame(df) -> pd.DataFrame:
    return df.toPandas()


def assert_same_rows(spark_df, expected: pd.DataFrame) -> None:
    got = spark_frame(spark_df)
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = normalized_rows(got), normalized_rows(expected)
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(
            f"{len(a)} rows vs {len(b)} expected; only in result: {sorted(sa - sb, key=str)[:5]}; "
            f"only expected: {sorted(sb - sa, key=str)[:5]}"
        )
