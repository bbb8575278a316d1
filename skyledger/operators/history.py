"""Attribute history: the per-attribute view of a change log.

The history store keeps one timestamped table per mutable attribute. From a
change log we derive those tables (a row whenever an attribute really changes)
and, per version, the time each attribute last changed. Previous images come
from a self-join on (key, version - 1) and running maxima from bucketed windows,
so a key with a very long history is never handled by one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.ordering import latest_per_key, number_within_key, running_max_within_key, with_previous
from skyledger.operators.state import DEFAULT_ORDER


def attribute_changes(events: DataFrame, keys: Sequence[str], attributes: Sequence[str],
                      order: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """One row per (create or update event, attribute) whose value differs from the key's
    previous event image (any op) or that is a create: keys, attribute, changed_at
    (the event time) and value as text. When two rows share (key, attribute,
    changed_at), the later event wins."""
    numbered = number_within_key(events.select(*keys, *attributes, *order, "op"), keys, order, "version").withColumn("version", F.col("version").cast("int"))
    prev = with_previous(numbered, keys, "version", list(attributes))
    rows = []
    for a in attributes:
        changed = (F.col("op") == "c") | ~F.col(a).eqNullSafe(F.col(f"prev_{a}"))
        rows.append(
            prev.where(F.col("op").isin("c", "u") & changed).select(
                *keys, F.lit(a).alias("attribute"), F.col("event_ts").alias("changed_at"),
                F.col(a).cast("string").alias("value"), "version",
            )
        )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    last = latest_per_key(out, [*keys, "attribute", "changed_at"], ["version"], ["value"])
    return last.select(*keys, "attribute", "changed_at", "value")


def attribute_histories(events: DataFrame, keys: Sequence[str], attributes: Sequence[str],
                        order: Sequence[str] = DEFAULT_ORDER) -> dict[str, DataFrame]:
    """Per attribute, its history table: keys, ``changed_at`` and the value under the attribute's name.

    A create or update adds its value when it is a create, the key's first such event, or
    when the value differs from the one before; deletes add nothing. Of values set at one
    moment the last is kept."""
    sets = events.where(F.col("op").isin("c", "u")).select(*keys, *attributes, *order, "op")
    numbered = number_within_key(sets, keys, order, "version")
    before = with_previous(numbered, keys, "version", attributes).checkpoint()  # read once per attribute
    tables = {}
    for name in attributes:
        added = (F.col("op") == "c") | (F.col("version") == 1) | ~F.col(name).eqNullSafe(F.col(f"prev_{name}"))
        timed = before.where(added).select(*keys, F.col(order[0]).alias("changed_at"), "version", name)
        tables[name] = latest_per_key(timed, [*keys, "changed_at"], ["version"], [name])
    return tables


def newest_values(histories: dict[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """One row per key of any history, with the newest value of every attribute, null without one."""
    columns = {name: table.schema[name].dataType for name, table in histories.items()}
    rows = None
    for name, table in histories.items():
        part = table.select(*keys, "changed_at", F.lit(name).alias("attribute"), *[
            F.col(name) if name == c else F.lit(None).cast(kind).alias(c) for c, kind in columns.items()])
        rows = part if rows is None else rows.unionByName(part)
    # Rows of other attributes have no time here, and the aggregate passes over them.
    newest = [F.max_by(c, F.when(F.col("attribute") == c, F.col("changed_at"))).alias(c) for c in columns]
    return rows.groupBy(*keys).agg(*newest)


def attribute_change_times(events: DataFrame, keys: Sequence[str], attributes: Sequence[str],
                           order: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """Per event (version 1, 2, ... per key): the image's values and, per attribute,
    ``<attribute>_since``: the event time of the first version of the unbroken run of
    equal values ending at this version."""
    numbered = number_within_key(events.select(*keys, *attributes, *order, "op"), keys, order, "version").withColumn("version", F.col("version").cast("int"))
    prev = with_previous(numbered, keys, "version", list(attributes))
    exprs = {}
    for a in attributes:
        starts_run = (F.col("version") == 1) | ~F.col(a).eqNullSafe(F.col(f"prev_{a}"))
        exprs[f"{a}_since"] = F.when(starts_run, F.col("event_ts"))
    ran = running_max_within_key(prev, keys, "version", exprs)
    return ran.select(*keys, "version", *attributes, *[f"{a}_since" for a in attributes])
