"""Change-data-capture decoding.

The capture service writes one record per row change to a topic per table. The
record key is JSON whose ``schema.name`` is ``<server>.<db>.<Table>.Key``; the
value is a JSON envelope ``{"schema": ..., "payload": {"before", "after", "op",
"ts_ms", "source"}}``. A delete is followed by a tombstone (null value).

``decode_cdc`` turns raw records into the typed change log (one row per event,
columns ``skyledger.schemas.LOG_COLUMNS``) and a quarantine of records that are
neither tombstones nor decodable. Exact repeats of (topic, key, value) are
redeliveries and count once, at their lowest (partition, offset).

The envelope schema is declared, never inferred, and only the fields the log
needs are parsed.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.functions.columns import instant_from_epoch_ms, wallclock_from_epoch_ms
from skyledger.schemas import ENTITIES, ENTITY_COLUMNS, ENTITY_KEYS, IMAGE_COLUMNS, IMAGE_TYPES, LOG_COLUMNS

VALID_OPS = ("c", "r", "u", "d")

# JSON types of image fields: the flight departure arrives as epoch milliseconds.
_JSON_IMAGE = T.StructType(
    [
        T.StructField(name, T.LongType() if name == "datetime" else typ)
        for name, typ in IMAGE_TYPES.items()
    ]
)

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField(
            "payload",
            T.StructType(
                [
                    T.StructField("before", _JSON_IMAGE),
                    T.StructField("after", _JSON_IMAGE),
                    T.StructField("op", T.StringType()),
                    T.StructField("ts_ms", T.LongType()),
                    T.StructField(
                        "source",
                        T.StructType([T.StructField("table", T.StringType()), T.StructField("ts_ms", T.LongType())]),
                    ),
                ]
            ),
        )
    ]
)

KEY_SCHEMA = T.StructType(
    [
        T.StructField("schema", T.StructType([T.StructField("name", T.StringType())])),
        T.StructField(
            "payload",
            T.StructType([T.StructField(k, IMAGE_TYPES[k]) for k in ("id", "iata_code", "flight_id", "client_id")]),
        ),
    ]
)


class DecodedCdc(NamedTuple):
    events: DataFrame
    quarantine: DataFrame


# A record position (partition, offset) packed into one decimal, so the de-duplicating
# aggregate keeps a fixed-width buffer and Spark can use a hash aggregate.
_OFFSETS = 1 << 63


def unique_records(records: DataFrame, columns: Sequence[str] = ("topic", "key", "value"),
                   code: str | None = None) -> DataFrame:
    """Collapse rows equal in ``columns`` to their lowest (partition, offset).

    Copies of one record (same topic, partition and offset) collapse too. This is
    a grouped hash aggregate, so heavily repeated records are combined map-side.
    ``code`` names an integer column that ``columns`` determine. It is carried as an
    aggregate, so a filter on it runs on the result and not again on every raw record.
    """
    span = F.lit(str(_OFFSETS)).cast("decimal(19,0)")
    first = F.min(F.col("partition").cast("decimal(10,0)") * span + F.col("offset")).alias("_first")
    carried = [F.min(code).alias(code)] if code else []
    place = {
        "partition": F.expr(f"_first div {_OFFSETS}BD").cast("int"),
        "offset": (F.col("_first") % span).cast("long"),
    }
    lead, rest = columns[:1], columns[1:]
    return records.groupBy(*columns).agg(first, *carried).select(
        *lead, *[c.alias(name) for name, c in place.items()], *rest, *([code] if code else [])
    )


# Outcome of decoding one record; those from _UNKNOWN_TABLE on are faults.
_EVENT, _TOMBSTONE, _UNKNOWN_TABLE, _BAD_JSON, _BAD_OP = range(5)
_REASONS = {_UNKNOWN_TABLE: "unknown_table", _BAD_JSON: "bad_json", _BAD_OP: "bad_op"}


def _parse(records: DataFrame) -> DataFrame:
    """Parse every raw record where it is scanned; no raw text is carried on."""
    parsed = records.select(
        "topic",
        "partition",
        "offset",
        record_fingerprint().alias("fingerprint"),
        F.col("value").isNull().alias("_tombstone"),
        # The table name is read with a streaming path lookup that stops at schema.name, so
        # a filter on the entity, which is pushed into the scan, does not parse the value.
        F.split_part(F.get_json_object("key", "$.schema.name"), F.lit("."), F.lit(3)).alias("entity"),
        F.from_json("key", KEY_SCHEMA)["payload"].alias("_key"),
        F.from_json("value", ENVELOPE_SCHEMA)["payload"].alias("_env"),
    )
    outcome = (
        F.when(F.col("_tombstone"), _TOMBSTONE)
        .when(~F.coalesce(F.col("entity").isin(*ENTITIES), F.lit(False)), _UNKNOWN_TABLE)
        .when(F.col("_env").isNull(), _BAD_JSON)
        .when(~F.coalesce(F.col("_env.op").isin(*VALID_OPS), F.lit(False)), _BAD_OP)
        .otherwise(_EVENT)
    )
    return parsed.withColumn("_outcome", outcome)


def _image_columns(with_before: bool) -> list[Column]:
    """The event image's columns (and the before image's), null where the entity has no such column."""
    cols = []
    for prefix, side in [("", "_image")] + ([("before_", "_before")] if with_before else []):
        for name in IMAGE_COLUMNS:
            owners = [e for e in ENTITIES if name in ENTITY_COLUMNS[e]]
            value = F.col(side)[name]
            if name == "datetime":
                value = wallclock_from_epoch_ms(value)
            if not prefix and any(name in ENTITY_KEYS[e] for e in owners):
                # Key columns fall back to the record key when the image lacks them.
                value = F.coalesce(value, F.col("_key")[name])
            cols.append(F.when(F.col("entity").isin(*owners), value).cast(IMAGE_TYPES[name]).alias(prefix + name))
    return cols


def decode_records(records: DataFrame, with_before: bool = False) -> DataFrame:
    """Every distinct raw record but tombstones, typed: ``topic``, ``fingerprint``, the log's
    columns (see ``decode_cdc``) and ``reason``, which is null for events.

    JSON is parsed in the scan; repeats are then found by the record's fingerprint, so the
    shuffle carries the parsed fields and never the raw envelopes."""
    env = F.col("_env")
    parsed = _parse(records).select(
        "topic", "partition", "offset", "fingerprint", "_outcome", "entity", "_key",
        env["op"].alias("_op"), env["ts_ms"].alias("_ms"),
        F.when(env["op"] == "d", env["before"]).otherwise(env["after"]).alias("_image"),
        *([env["before"].alias("_before")] if with_before else []),
    )
    columns = [c for c in parsed.columns if c not in ("partition", "offset", "_outcome")]
    unique = unique_records(parsed, columns, code="_outcome").where(F.col("_outcome") != _TOMBSTONE)
    return unique.select(
        "topic", "fingerprint", "entity", F.when(F.col("_op") == "r", F.lit("c")).otherwise(F.col("_op")).alias("op"),
        instant_from_epoch_ms("_ms").alias("event_ts"), "partition", "offset", *_image_columns(with_before),
        _reason().alias("reason"),
    )


def _reason() -> Column:
    reason = F.lit(None).cast("string")
    for code, text in _REASONS.items():
        reason = F.when(F.col("_outcome") == code, F.lit(text)).otherwise(reason)
    return reason


def decode_cdc(records: DataFrame, with_before: bool = False) -> DecodedCdc:
    """Decode raw CDC records (topic, partition, offset, key, value, ...) into the typed log.

    Tombstones are dropped silently; records that cannot be decoded go to the
    quarantine with their reason. ``with_before`` adds ``before_<column>`` with the
    before image (null for creates). A job that needs both sides reads the records
    once through ``decode_records``.
    """
    events = decode_records(records, with_before).where(F.col("reason").isNull()).drop("topic", "fingerprint", "reason")
    # Faults are few, so they are picked out before the shuffle and carry no image.
    # The outcome goes through an explode, as a filter on it would else parse every value again.
    outcome = F.explode(F.array("_outcome")).alias("_outcome")
    faults = _parse(records).select("topic", "partition", "offset", "fingerprint", outcome).where(F.col("_outcome") >= _UNKNOWN_TABLE)
    quarantine = unique_records(faults, ("topic", "fingerprint"), code="_outcome").select(
        "topic", "partition", "offset", _reason().alias("reason"))
    return DecodedCdc(events, quarantine)


def record_fingerprint() -> Column:
    """SHA-256 of (topic, key, value), length-prefixed so no two triples share an input."""
    parts = []
    for c in ("topic", "key", "value"):
        parts += [F.coalesce(F.length(c).cast("string"), F.lit("-")), F.lit(":"), F.coalesce(F.col(c), F.lit(""))]
    return F.sha2(F.concat(*parts), 256)


def cdc_log(records: DataFrame, with_before: bool = False) -> DataFrame:
    """The typed change log of raw CDC records (see ``decode_cdc``)."""
    return decode_cdc(records, with_before).events


def entity_events(log: DataFrame, entity: str) -> DataFrame:
    """Events of one entity with its own columns: keys, values, op, event_ts, partition, offset."""
    return log.where(F.col("entity") == entity).select(
        "op", "event_ts", "partition", "offset", *ENTITY_COLUMNS[entity]
    )


EVENT_ORDER = ("event_ts", "partition", "offset")

__all__ = [
    "DecodedCdc",
    "ENVELOPE_SCHEMA",
    "EVENT_ORDER",
    "LOG_COLUMNS",
    "cdc_log",
    "decode_cdc",
    "decode_records",
    "entity_events",
    "unique_records",
]
