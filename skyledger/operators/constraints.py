"""Constraints as table checks: each returns the rows that break a rule.

Duplicate detection counts per value with a grouped aggregate (combined map-side)
and joins the offending values back, so a value shared by very many rows never
gathers those rows in one task. Foreign keys are anti-joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import joined_key
from skyledger.schemas import MAX_TEXT


#: Text that compares equal when it differs only in case, accents or trailing spaces.
LOOSE_TEXT = "UNICODE_CI_AI_RTRIM"


def duplicated_rows(df: DataFrame, columns: Sequence[str], collation: str | None = None,
                    aggregates: dict[str, Column] | None = None) -> DataFrame:
    """Rows of ``df`` whose ``columns`` value (all non-null) is shared with another row.

    Text compares byte for byte, or by the rules of ``collation``. ``aggregates`` are computed
    over all rows that share the value and added to each."""
    added = aggregates or {}
    keys = {f"_k{i}": F.collate(c, collation) if collation else F.col(c) for i, c in enumerate(columns)}
    present = df.dropna(subset=list(columns)).withColumns(keys)
    shared = present.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), *[e.alias(name) for name, e in added.items()]).where("_n > 1")
    return present.join(shared.drop("_n"), list(keys), "inner" if added else "left_semi").drop(*keys)


def duplicate_clients(clients: DataFrame, collation: str = LOOSE_TEXT) -> DataFrame:
    """Clients whose first and last names both equal those of another client, with the lowest
    id of that name and the number of clients who have it."""
    facts = {"first_id": F.min("id"), "clients": F.count(F.lit(1))}
    return duplicated_rows(clients, ["firstname", "lastname"], collation, facts).select("id", "firstname", "lastname", *facts)


def check_unique(bookings: DataFrame, clients: DataFrame, email_collation: str | None = None) -> DataFrame:
    """(constraint, row_key, value) for bookings sharing a (flight, seat) and clients sharing an
    email, compared byte for byte or by ``email_collation``."""
    seat = duplicated_rows(bookings, ["flight_id", "seat_number"]).select(
        F.lit("booking_seat").alias("constraint"),
        joined_key("flight_id", "client_id").alias("row_key"),
        joined_key("flight_id", "seat_number").alias("value"),
    )
    email = duplicated_rows(clients, ["email"], email_collation).select(
        F.lit("client_email").alias("constraint"), F.col("id").cast("string").alias("row_key"),
        F.col("email").alias("value"),
    )
    return seat.unionByName(email).distinct()


def broken_references(rows: DataFrame, column: str, target: DataFrame, target_column: str, relation: str,
                      row_key: Column) -> DataFrame:
    """(relation, row_key, missing) for non-null ``column`` values absent from ``target``."""
    refs = rows.where(F.col(column).isNotNull()).select(row_key.alias("row_key"), F.col(column).alias("_ref"))
    known = target.select(F.col(target_column).alias("_ref"))
    return refs.join(known, "_ref", "left_anti").select(
        F.lit(relation).alias("relation"), "row_key", F.col("_ref").cast("string").alias("missing")
    )


def check_foreign_keys(flights: DataFrame, bookings: DataFrame, clients: DataFrame, airports: DataFrame,
                       aircraft: DataFrame) -> DataFrame:
    flight_key = F.col("id").cast("string")
    booking_key = joined_key("flight_id", "client_id")
    parts = [
        broken_references(flights, "departure_iata_code", airports, "iata_code", "flight_departure", flight_key),
        broken_references(flights, "arrival_iata_code", airports, "iata_code", "flight_arrival", flight_key),
        broken_references(flights, "aircraft_id", aircraft, "id", "flight_aircraft", flight_key),
        broken_references(bookings, "flight_id", flights, "id", "booking_flight", booking_key),
        broken_references(bookings, "client_id", clients, "id", "booking_client", booking_key),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def row_reasons(df: DataFrame, table: str, row_key: Column, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """(table_name, row_key, reason) for every rule whose condition holds on a row."""
    flagged = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return df.select(
        F.lit(table).alias("table_name"), row_key.alias("row_key"), F.explode(flagged).alias("reason")
    )


def _too_long(c: str, limit: int = MAX_TEXT) -> Column:
    return F.coalesce(F.char_length(c) > limit, F.lit(False))


def _bad_code(c: str) -> Column:
    return F.coalesce(F.char_length(c) != 3, F.lit(False))


def _nulls(columns: Sequence[str]) -> list[tuple[str, Column]]:
    return [(f"null_{c}", F.col(c).isNull()) for c in columns]


def check_rows(clients: DataFrame, flights: DataFrame, bookings: DataFrame) -> DataFrame:
    """Row rules: null columns, over-long names, emails and states, bad airport codes,
    and flights whose departure equals their arrival. Lengths count characters."""
    client_rules = _nulls(["id", "firstname", "lastname", "email"]) + [
        (f"too_long_{c}", _too_long(c)) for c in ("firstname", "lastname", "email")
    ]
    flight_rules = _nulls(["id", "datetime", "departure_iata_code", "arrival_iata_code", "aircraft_id"]) + [
        ("bad_code_departure_iata_code", _bad_code("departure_iata_code")),
        ("bad_code_arrival_iata_code", _bad_code("arrival_iata_code")),
        ("same_airports", F.coalesce(F.col("departure_iata_code") == F.col("arrival_iata_code"), F.lit(False))),
    ]
    booking_rules = _nulls(["flight_id", "client_id", "seat_number", "state"]) + [
        ("too_long_state", _too_long("state"))
    ]
    return (
        row_reasons(clients, "client", F.col("id").cast("string"), client_rules)
        .unionByName(row_reasons(flights, "flight", F.col("id").cast("string"), flight_rules))
        .unionByName(row_reasons(bookings, "booking", joined_key("flight_id", "client_id"), booking_rules))
        .distinct()
    )


def insert_if_absent(requests: DataFrame, live: DataFrame, key: str, order: str) -> DataFrame:
    """Accept a create only for the first request per key (in ``order``) whose key is not live.

    Returns ``requests`` with ``accepted``."""
    first = requests.groupBy(key).agg(F.min(order).alias("_first"))
    live_keys = live.select(F.col(key).alias("_live_key")).distinct().withColumn("_live", F.lit(True))
    j = requests.join(first, key, "left").join(live_keys, F.col(key) == F.col("_live_key"), "left")
    accepted = (F.col(order) == F.col("_first")) & F.col("_live").isNull()
    return j.select(*requests.columns, F.coalesce(accepted, F.lit(False)).alias("accepted"))
