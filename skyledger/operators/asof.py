"""As-of join: for each row, the newest earlier row of another table with the same key.

Spark has no native as-of join. Both sides are unioned and a running maximum of
the right side's (order, values) struct is taken along the key's order. To keep a
busy key from landing in one task, the running maximum works inside buckets of
one key and one time slice, and the maximum of earlier slices is joined in from
a table with one row per (key, slice). No pairs of rows are ever formed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def asof_latest(left: DataFrame, right: DataFrame, key: str, order: Sequence[str], carry: Sequence[str],
                inclusive: bool = False, right_tiebreak: Sequence[str] = (),
                slice_seconds: int = 86_400, slice_width: int = 1 << 16) -> DataFrame:
    """Add ``_asof_<c>`` for each ``carry`` column: values of the newest ``right`` row with the
    same ``key`` whose ``order`` is before the left row's (at or before when ``inclusive``).

    ``order`` starts with a timestamp column, which defines time slices of
    ``slice_seconds``, or with a number, cut into slices of ``slice_width``. Right
    rows that tie on ``order`` are ranked by ``right_tiebreak``. Left rows with no
    such right row get nulls. Every left row is kept.
    """
    right = right.where(F.col(key).isNotNull())  # a null key matches nothing
    order = list(order)
    tiebreak = list(right_tiebreak)
    left_side, right_side = (1, 0) if inclusive else (0, 1)
    payload_fields = list(dict.fromkeys([*order, *tiebreak, *carry]))
    lcols = left.columns
    l = left.select(
        *[F.col(c) for c in lcols],
        F.col(key).alias("__k"),
        *[F.col(o).alias(f"__o{i}") for i, o in enumerate(order)],
        *[F.col(t).alias(f"__t{i}") for i, t in enumerate(tiebreak)],
        F.lit(left_side).alias("__side"),
        F.lit(None).cast(_payload_type(right, payload_fields)).alias("__payload"),
    )
    r_struct = F.struct(*[F.col(c).alias(c) for c in payload_fields])
    r = right.select(
        *[F.lit(None).cast(left.schema[c].dataType).alias(c) for c in lcols],
        F.col(key).alias("__k"),
        *[F.col(o).alias(f"__o{i}") for i, o in enumerate(order)],
        *[F.col(t).alias(f"__t{i}") for i, t in enumerate(tiebreak)],
        F.lit(right_side).alias("__side"),
        r_struct.alias("__payload"),
    )
    timed = isinstance(right.schema[order[0]].dataType, (T.TimestampType, T.TimestampNTZType))

    def slice_of(c):
        if timed:
            return F.floor(F.unix_micros(c.cast("timestamp")) / (slice_seconds * 1_000_000))
        return F.floor(c / slice_width)

    both = l.unionByName(r).withColumn("__slice", slice_of(F.col("__o0")))
    within_order = [*[f"__o{i}" for i in range(len(order))], "__side", *[f"__t{i}" for i in range(len(tiebreak))]]
    within = Window.partitionBy("__k", "__slice").orderBy(*within_order).rowsBetween(Window.unboundedPreceding, 0)
    ran = both.withColumn("__run", F.max("__payload").over(within))
    per_slice = right.select(
        F.col(key).alias("__k"),
        slice_of(F.col(order[0])).alias("__slice"),
        r_struct.alias("__payload"),
    ).groupBy("__k", "__slice").agg(F.max("__payload").alias("__pmax"))
    # Carry-in rows for every slice that holds left rows: the max over right slices before it.
    left_slices = ran.where(F.col("__side") == left_side).select("__k", "__slice").distinct()
    marks = left_slices.withColumn("__pmax", F.lit(None).cast(per_slice.schema["__pmax"].dataType)).withColumn(
        "__is_left", F.lit(True)
    )
    slices = per_slice.withColumn("__is_left", F.lit(False)).unionByName(marks)
    # A slice's mark sorts before that slice's own row, so it sees only earlier slices.
    before = Window.partitionBy("__k").orderBy("__slice", F.col("__is_left").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry_tbl = (
        slices.withColumn("__carry", F.max("__pmax").over(before))
        .where(F.col("__is_left"))
        .select("__k", "__slice", "__carry")
    )
    lefts = ran.where(F.col("__side") == left_side)
    joined = lefts.join(carry_tbl, ["__k", "__slice"], "left")
    best = F.greatest(F.col("__run"), F.col("__carry"))
    return joined.select(*[F.col(c) for c in lcols], *[best[c].alias(f"_asof_{c}") for c in carry])


def _payload_type(right: DataFrame, fields: Sequence[str]):
    return T.StructType([T.StructField(f, right.schema[f].dataType) for f in fields])
