"""Interval join: for each row with a moment, all rows of the same key that held at that moment.

Rows of a key that hold for a while (a booking until its next change) and moments of
the same key (a change of the flight) can both be many. A key with more intervals than
one task should handle is dealt over several parts, and its moments go to each of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.ordering import number_within_key, with_next


def validity(events: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per event, with its values, ``valid_from`` and ``valid_until``: the time, the first
    column of ``order``, of the key's next event, null for its last. Of events at one time
    only the last in ``order`` ever holds."""
    rows = events.select(*dict.fromkeys([*keys, *order, *values]))
    ordered = with_next(number_within_key(rows, keys, order, "version"), keys, "version", [order[0]])
    return ordered.select(*keys, *values, F.col(order[0]).alias("valid_from"), F.col(f"next_{order[0]}").alias("valid_until"))


def holding_at(moments: DataFrame, at: str, held: DataFrame, key: str, rows_per_part: int = 200_000) -> DataFrame:
    """Every pair of a row of ``moments`` and a row of ``held`` with the same ``key``, where the time
    ``at`` is in [``valid_from``, ``valid_until``). Apart from ``key`` the two share no column names."""
    asked = held.join(moments.select(key).distinct(), key, "left_semi")
    # Few keys are that large: at most one per ``rows_per_part`` rows.
    large = asked.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / rows_per_part).alias("_parts")).where("_parts > 1")
    dealt = asked.join(large, key, "left").withColumn(
        "_part", F.when(F.col("_parts").isNull(), 0).otherwise(F.pmod(F.xxhash64(*held.columns), "_parts"))).drop("_parts")
    sent = moments.join(large, key, "left").withColumn(
        "_part", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("_parts", F.lit(1)) - 1))).drop("_parts")
    during = (F.col("valid_from") <= F.col(at)) & (F.col("valid_until").isNull() | (F.col(at) < F.col("valid_until")))
    return sent.join(dealt, [key, "_part"]).where(during).drop("_part", "valid_from", "valid_until")
