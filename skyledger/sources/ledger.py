"""The delimited event log: ``op#field#field...`` records keyed by id or ``flight#client``.

Topics are ``ledger.<entity>`` (client, flight, booking, airport, aircraft). A
value is the op (c, u or d) followed by the entity's columns in table order,
joined by '#'; flight times are written ``yyyy-MM-ddTHH:mm`` with ``:ss`` only when
the seconds are not zero. '#' is not escaped, so values containing it cannot be
encoded, and records whose field count is off cannot be decoded.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import joined_key, ledger_datetime, parse_ledger_datetime
from skyledger.schemas import ENTITIES, ENTITY_COLUMNS, ENTITY_KEYS, IMAGE_COLUMNS, IMAGE_TYPES

_INTEGER = r"^-?[0-9]+$"
_NUMERIC = {"id", "flight_id", "client_id", "aircraft_id", "seat_number", "seats"}


class DecodedLedger(NamedTuple):
    events: DataFrame
    rejected: DataFrame
    records: DataFrame  # every record with its typed columns and reason (null when valid)


def _field(parts: Column, i: int) -> Column:
    return F.get(parts, i)


def decode_ledger(records: DataFrame) -> DecodedLedger:
    """Decode ledger records (topic, partition, offset, record_ts, key, value) into the typed log.

    ``events`` has the columns of the typed change log (event_ts = record time).
    ``rejected`` keeps the raw records that fail: unknown topic, bad op, wrong field
    count, a non-integer number or an unparsable time, with the reason.
    """
    suffix = F.split_part(F.col("topic"), F.lit("."), F.lit(2))
    entity = F.concat(F.upper(F.substring(suffix, 1, 1)), F.substr(suffix, F.lit(2)))
    parts = F.split(F.col("value"), "#", -1)
    df = records.select(
        "topic", "partition", "offset", "record_ts", "key", "value",
        F.when(F.split_part(F.col("topic"), F.lit("."), F.lit(1)) == "ledger", entity).alias("entity"),
        parts.alias("_parts"),
    )
    typed: dict[str, Column] = {c: F.lit(None).cast(IMAGE_TYPES[c]) for c in IMAGE_COLUMNS}
    checks: list[Column] = []
    for ent in ENTITIES:
        cols = ENTITY_COLUMNS[ent]
        is_ent = F.col("entity") == ent
        arity_ok = F.size("_parts") == len(cols) + 1
        ok = arity_ok
        for i, c in enumerate(cols, start=1):
            raw = _field(F.col("_parts"), i)
            if c in _NUMERIC:
                value = F.when(raw.rlike(_INTEGER), raw.try_cast(IMAGE_TYPES[c]))
                ok = ok & value.isNotNull()
            elif c == "datetime":
                value = parse_ledger_datetime(raw)
                ok = ok & value.isNotNull()
            else:
                value = raw
            typed[c] = F.when(is_ent, value).otherwise(typed[c])
        checks.append(F.when(is_ent, ok))
    op = _field(F.col("_parts"), 0)
    fields_ok = F.coalesce(*checks, F.lit(False))
    reason = (
        F.when(~F.coalesce(F.col("entity").isin(*ENTITIES), F.lit(False)), F.lit("unknown_topic"))
        .when(F.col("value").isNull(), F.lit("null_value"))
        .when(~F.coalesce(op.isin("c", "u", "d"), F.lit(False)), F.lit("bad_op"))
        .when(~fields_ok, F.lit("bad_fields"))
    )
    tagged = df.select(
        "*",
        reason.alias("reason"),
        op.alias("op"),
        *[typed[c].alias(c) for c in IMAGE_COLUMNS],
    )
    events = tagged.where(F.col("reason").isNull()).select(
        "entity", "op", F.col("record_ts").alias("event_ts"), "partition", "offset", *IMAGE_COLUMNS
    )
    rejected = tagged.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "record_ts", "key", "value", "reason"
    )
    records_out = tagged.select(
        "topic", "partition", "offset", "record_ts", "key", "value", "entity", "op", *IMAGE_COLUMNS, "reason"
    )
    return DecodedLedger(events, rejected, records_out)


class EncodedLedger(NamedTuple):
    records: DataFrame
    rejected: DataFrame


def _text(c: str) -> Column:
    return ledger_datetime(c) if c == "datetime" else F.col(c).cast("string")


def encode_ledger(rows: DataFrame, entity: str, op: Column | str = "c") -> EncodedLedger:
    """Encode rows of ``entity`` as ledger records: (entity, key, value).

    ``op`` is a literal op or a column holding it. Rows with '#' in a string or a
    null column cannot be encoded and are rejected with the reason.
    """
    cols = ENTITY_COLUMNS[entity]
    op_col = F.lit(op) if isinstance(op, str) else op
    texts = [_text(c) for c in cols]
    has_hash = None
    has_null = None
    for c, t in zip(cols, texts):
        h = F.coalesce(t.contains("#"), F.lit(False))
        n = F.col(c).isNull()
        has_hash = h if has_hash is None else has_hash | h
        has_null = n if has_null is None else has_null | n
    reason = F.when(has_null, F.lit("null_value")).when(has_hash, F.lit("hash_in_value"))
    encoded = rows.select(
        "*",
        F.lit(entity.lower()).alias("_entity"),
        joined_key(*ENTITY_KEYS[entity]).alias("_key"),
        F.concat_ws("#", op_col, *texts).alias("_value"),
        reason.alias("_reason"),
    )
    records = encoded.where(F.col("_reason").isNull()).select(
        F.col("_entity").alias("entity"), F.col("_key").alias("key"), F.col("_value").alias("value")
    )
    rejected = encoded.where(F.col("_reason").isNotNull()).select(
        F.col("_entity").alias("entity"), F.col("_key").alias("key"), F.col("_reason").alias("reason")
    )
    return EncodedLedger(records, rejected)
