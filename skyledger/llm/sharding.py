"""Deal documents to shards by jump consistent hashing.

The shard of a key follows from the key and the number of shards alone; there is no
ring or table of shards to keep. With one more shard, a key stays where it is or
moves to the new shard, so appending a shard moves only the share that it should hold.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.ordering import number_within_key

_FACTOR = np.uint64(2862933555777941757)  # of the linear congruential generator that draws the jumps


def jump(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, 0 to ``shards`` - 1, of every 64-bit key.

    A key draws at which shard counts it would move; the last one within ``shards``
    is its place. That takes about the logarithm of ``shards`` draws."""
    state, shard = keys.astype(np.uint64), np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        state[moving] = state[moving] * _FACTOR + np.uint64(1)
        target = ((shard[moving] + 1) * (2.0**31 / ((state[moving] >> np.uint64(33)) + np.uint64(1)))).astype(np.int64)
        moving, target = moving[target < shards], target[target < shards]
        shard[moving] = target
    return shard


def shard_of(key: str | Column, shards: int) -> Column:
    """The shard of a key of any type; a null key has a shard too."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    @F.pandas_udf("int")
    def place(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump(hashed.to_numpy(np.int64).view(np.uint64), shards))

    return place(F.xxhash64(key))


def place_in_shards(rows: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, the place within the shard: 0, 1, ... by key.

    Rows with equal keys share a shard. Numbering spreads over all tasks, however few
    shards there are. Existing columns of these two names are replaced."""
    kept = rows.drop("shard", "slot")
    whole = kept.select(F.struct("*").alias("row"), F.col(key).alias("key"), F.xxhash64("*").alias("tie"), shard_of(key, shards).alias("shard"))
    placed = number_within_key(whole, ["shard"], ["key", "tie"], "place")
    return placed.select("row.*", "shard", (F.col("place") - 1).alias("slot"))


def write_shards(rows: DataFrame, path: str, shards: int, key: str = "doc_id") -> None:
    """Write ``rows`` to the new folder ``path`` as Parquet, one folder ``shard=<n>`` per shard."""
    placed = rows.drop("shard").withColumn("shard", shard_of(key, shards))
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
