"""Ordering within keys, without gathering a key's rows into one task.

A change log is heavily skewed: one busy account can own a large share of all
events. A ``Window.partitionBy(key)`` would send every row of that key to one
task, so the operators here avoid windows over the fact rows:

* ``latest_per_key`` is a grouped aggregate (``max_by``), which Spark combines
  map-side before the shuffle, so a hot key costs one row per map task.
* ``number_within_key`` range-partitions on (key, order), which splits a hot key
  over several tasks, numbers rows locally and adds the counts of the earlier
  partitions from a small per-(key, partition) table.
* ``with_previous`` finds the previous row of a key by an equi-join on
  (key, version - 1); every join key is unique, so no task receives a whole key.
* ``running_max_within_key`` works on bounded buckets of versions and carries
  the maximum of earlier buckets in from a small per-bucket table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.session import shuffle_partitions, work_root

_RANK_BITS = 33  # monotonically_increasing_id keeps the record number in its low 33 bits


def _join_renamed(left: DataFrame, right: DataFrame, on: Sequence[str], how: str) -> DataFrame:
    """Join ``right`` to ``left`` on the ``on`` columns (null-safe), keeping only left's copies.

    Right's join columns are renamed first, so self-joins stay unambiguous."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in on else F.col(c) for c in right.columns])
    cond = None
    for c in on:
        e = F.col(c).eqNullSafe(F.col(f"_r_{c}"))
        cond = e if cond is None else cond & e
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in on])


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str],
                   prefix: str = "") -> DataFrame:
    """One row per key holding ``values`` of the row that is last in ``order``.

    ``order`` must totally order the rows of a key. Output columns: the keys,
    then ``values`` (renamed with ``prefix``).
    """
    payload = F.struct(*[F.col(v).alias(v) for v in values])
    ordering = F.struct(*[F.col(o).alias(f"o{i}") for i, o in enumerate(order)])
    agg = df.groupBy(*keys).agg(F.max_by(payload, ordering).alias("_last"))
    return agg.select(*keys, *[F.col(f"_last.{v}").alias(prefix + v) for v in values])


def number_within_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], out: str = "version",
                      partitions: int | None = None, last: Sequence[str] = ()) -> DataFrame:
    """Add ``out``: the 1-based position of each row among its key's rows in ``order``, and
    for each column in ``last`` a ``last_<column>`` with its value on the key's last row.

    ``order`` must totally order the rows of a key. The work is spread by a range
    partitioning on (keys, order), so even a key with a third of all rows is
    numbered by many tasks.
    """
    spark = df.sparkSession
    n = partitions or shuffle_partitions(spark)
    work_root(spark)  # makes sure a shared checkpoint folder is set
    # Positions depend on the sampled range bounds, so they are fixed once by a
    # reliable checkpoint; both the count table and the rows then read the same copy.
    tagged = (
        df.repartitionByRange(n, *keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumn("_pos", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_pos", _RANK_BITS))
        .checkpoint(eager=True)
    )
    spans = tagged.groupBy(*keys, "_part").agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"),
        *[F.max_by(c, "_pos").alias(f"last_{c}") for c in last],
    )
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    whole = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    for c in last:
        spans = spans.withColumn(f"last_{c}", F.last(f"last_{c}").over(whole))
    joined = _join_renamed(tagged, spans, [*keys, "_part"], "inner")
    number = (F.col("_pos") - F.col("_first") + F.col("_before") + F.lit(1)).cast("long")
    return joined.select(*df.columns, number.alias(out), *[f"last_{c}" for c in last])


def with_previous(df: DataFrame, keys: Sequence[str], version: str, columns: Sequence[str],
                  prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for each of ``columns``: the value on the key's previous version.

    The first version of a key gets nulls. ``version`` must number a key's rows
    1, 2, ... (see ``number_within_key``).
    """
    prev = df.select(
        *[F.col(k).alias(k) for k in keys],
        (F.col(version) + F.lit(1)).alias(version),
        *[F.col(c).alias(prefix + c) for c in columns],
    )
    out = _join_renamed(df, prev, [*keys, version], "left")
    return out.select(*df.columns, *[prefix + c for c in columns])


def with_next(df: DataFrame, keys: Sequence[str], version: str, columns: Sequence[str], prefix: str = "next_") -> DataFrame:
    """Add ``prefix + c`` for each of ``columns``: the value on the key's next version, null on its last."""
    following = df.select(*keys, (F.col(version) - F.lit(1)).alias(version), *[F.col(c).alias(prefix + c) for c in columns])
    return _join_renamed(df, following, [*keys, version], "left").select(*df.columns, *[prefix + c for c in columns])


def running_max_within_key(df: DataFrame, keys: Sequence[str], version: str, exprs: dict[str, Column],
                           bucket_rows: int = 1 << 14) -> DataFrame:
    """Add, per name in ``exprs``, the running maximum of that expression over a key's
    versions 1..current (nulls ignored).

    Versions are cut into buckets of ``bucket_rows``; a window runs inside each
    bucket and the maximum of all earlier buckets is joined in from a table with
    one row per (key, bucket).
    """
    names = list(exprs)
    base = df.withColumn("_bucket", F.floor((F.col(version) - 1) / bucket_rows))
    for name, e in exprs.items():
        base = base.withColumn(f"_x_{name}", e)
    per_bucket = base.groupBy(*keys, "_bucket").agg(*[F.max(f"_x_{n}").alias(f"_b_{n}") for n in names])
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(
        *keys, "_bucket", *[F.max(f"_b_{n}").over(earlier).alias(f"_c_{n}") for n in names]
    )
    within = Window.partitionBy(*keys, "_bucket").orderBy(version).rowsBetween(Window.unboundedPreceding, 0)
    for n in names:
        base = base.withColumn(f"_w_{n}", F.max(f"_x_{n}").over(within))
    joined = _join_renamed(base, carry, [*keys, "_bucket"], "left")
    result = [F.col(c) for c in df.columns]
    for n in names:
        result.append(F.greatest(F.col(f"_w_{n}"), F.col(f"_c_{n}")).alias(n))
    return joined.select(*result)


def running_max_by_position(df: DataFrame, group: Sequence[str], position: str, value: str, out: str,
                            bucket_rows: int = 1 << 14, inclusive: bool = False) -> DataFrame:
    """Add ``out``: the maximum of ``value`` over the rows of ``group`` whose ``position``
    is lower than this row's (or lower-or-equal when ``inclusive``).

    ``position`` is any increasing number such as a log offset; it need not be
    dense. Rows are bucketed by ``position // bucket_rows``, so a busy group is
    spread over many buckets.
    """
    base = df.withColumn("_bucket", F.floor(F.col(position) / bucket_rows))
    per_bucket = base.groupBy(*group, "_bucket").agg(F.max(value).alias("_b"))
    earlier_b = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*group, "_bucket", F.max("_b").over(earlier_b).alias("_c"))
    frame_end = 0 if inclusive else -1
    within = Window.partitionBy(*group, "_bucket").orderBy(position).rowsBetween(Window.unboundedPreceding, frame_end)
    base = base.withColumn("_w", F.max(value).over(within))
    joined = _join_renamed(base, carry, [*group, "_bucket"], "left")
    return joined.select(*df.columns, F.greatest(F.col("_w"), F.col("_c")).alias(out))
