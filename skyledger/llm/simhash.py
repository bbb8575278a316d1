"""SimHash fingerprints of documents, and the search for fingerprints close to a query.

Every word votes on the 64 bits of a fingerprint: for the bits its hash has set,
against the others, with a weight that grows with the word's length, so that
content words outvote articles. Texts that share most of their words share most
of their bits. Everything here is built-in DataFrame functions.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS = 64
_SPACES = r"[\x20\x09-\x0D]+"
_LONGEST = 16  # a word's weight is the square of its length, up to this many letters
_EVEN_BITS = 0x0000000100000001
_BROADCAST_ROWS = 1_000_000  # of three short columns


def fingerprints_of(df: DataFrame, key: str, texts: dict[str, str]) -> DataFrame:
    """(``key``, then a BIGINT fingerprint per entry of ``texts``: output name -> text column).

    Rows that repeat a key vote together, so equal rows give one row with their
    fingerprint. Null and empty texts have fingerprint 0; the order of words does
    not matter; equal texts have equal fingerprints. Votes are exact for texts of
    up to 8 million long words."""
    word_size = F.least(F.length("word"), F.lit(_LONGEST)).cast("long")
    named = F.array(*[F.struct(F.lit(i).alias("which"), F.coalesce(F.col(c), F.lit("")).alias("text")) for i, c in enumerate(texts.values())])
    # Two bits are counted in one number, 32 binary digits each, so 32 sums hold all 64 votes.
    ballots = [F.sum(F.shiftrightunsigned("hash", i).bitwiseAND(F.lit(_EVEN_BITS)) * F.col("weight")).alias(f"v{i}") for i in range(32)]
    votes = (
        df.select(F.col(key).alias("key"), F.explode(named).alias("t"))
        .select("key", "t.which", F.explode(F.split("t.text", _SPACES)).alias("word"))
        .select("key", "which", F.xxhash64("word").alias("hash"), (word_size * word_size).alias("weight"))
        .groupBy("key", "which").agg(F.sum("weight").alias("all"), *ballots)
    )

    def bit(count: Column, place: int) -> Column:
        return F.when(count * 2 > F.col("all"), F.lit(1 << place if place < 63 else -(1 << 63))).otherwise(F.lit(0))

    fingerprint = F.lit(0).cast("long")
    for i in range(32):
        fingerprint = fingerprint.bitwiseOR(bit(F.col(f"v{i}").bitwiseAND(F.lit(0xFFFFFFFF)), i))
        fingerprint = fingerprint.bitwiseOR(bit(F.shiftrightunsigned(f"v{i}", 32), i + 32))
    return (
        votes.select("key", "which", fingerprint.alias("fingerprint"))
        .groupBy(F.col("key").alias(key))
        .agg(*[F.max(F.when(F.col("which") == i, F.col("fingerprint"))).alias(name) for i, name in enumerate(texts)])
    )


def likeness(a: Column, b: Column) -> Column:
    """The share of equal bits of two fingerprints, 0 to 1."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / F.lit(float(BITS))


def within_radius(queries: DataFrame, fingerprints: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """All pairs (query, fingerprint, distance) that differ in at most ``radius`` bits.

    Both inputs have a BIGINT column ``fingerprint``; nulls match nothing and
    repeated values count once. Fingerprints are cut into ``blocks`` blocks. Any
    two within the radius agree on some ``blocks - radius`` of them, so one table
    per choice of blocks, looked up by exactly those bits, finds every pair."""
    if not 0 <= radius < blocks <= BITS:
        raise ValueError("radius must be smaller than the number of blocks")
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = []
    for chosen in combinations(range(blocks), blocks - radius):
        mask = sum(((1 << (edges[i + 1] - edges[i])) - 1) << edges[i] for i in chosen)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)

    def tables(df: DataFrame, name: str) -> DataFrame:
        one = df.select(F.col("fingerprint").alias(name)).where(F.col(name).isNotNull()).distinct()
        keys = F.posexplode(F.array(*[F.col(name).bitwiseAND(F.lit(m)) for m in masks])).alias("table", "bits")
        return one.select(name, keys)

    distance = F.bit_count(F.col("query").bitwiseXOR(F.col("fingerprint")))
    return (
        tables(queries, "query").hint("merge").join(tables(fingerprints, "fingerprint"), ["table", "bits"])
        .select("query", "fingerprint", distance.alias("distance")).where(F.col("distance") <= radius).distinct()
    )


def count_near(marked: DataFrame, asked: Column, out: str, radius: int = 3) -> DataFrame:
    """``marked`` with ``out``: for the rows where ``asked`` holds, how many other rows have a
    ``fingerprint`` within ``radius`` bits of theirs; null for the rest. All rows are searched."""
    held = marked.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("_rows"))
    near = within_radius(marked.where(asked), marked, radius).join(held.hint("merge"), "fingerprint")
    near = near.groupBy(F.col("query").alias("fingerprint")).agg((F.sum("_rows") - 1).alias(out)).hint("merge")  # grows with the rows, so it is not broadcast
    return marked.join(near, "fingerprint", "left").withColumn(out, F.when(asked, F.col(out)))


def with_next(df: DataFrame, key: str, column: str, out: str, rows_per_range: int = 5_000) -> DataFrame:
    """Add ``out``: ``column`` of the row that follows in ``key`` order; the first row's after the last.

    ``key`` must be unique and not null. Keys are cut into ranges at approximate
    quantiles; each range also gets a copy of the next range's first row, so the
    lookup never leaves a range and no task orders the whole table."""
    rows = df.count()
    ranges = max(1, rows // rows_per_range)
    cuts = sorted(set(df.approxQuantile(key, [i / ranges for i in range(1, ranges)], 0.2 / ranges))) if ranges > 1 else []
    place = F.lit(0)
    if cuts:  # how many cuts are at or below the key, found by halving steps
        bounds, steps = F.lit([int(c) for c in cuts]), [1 << i for i in reversed(range(len(cuts).bit_length()))]
        ahead = lambda at, step: (at + step <= len(cuts)) & (F.try_element_at(bounds, at + step) <= F.col(key))
        place = F.aggregate(F.lit(steps), place, lambda at, step: F.when(ahead(at, step), at + step).otherwise(at))
    ranged = df.withColumn("_range", place).withColumn("_copy", F.lit(False))
    firsts = ranged.groupBy("_range").agg(F.min(key).alias("_first")).orderBy("_range").collect()  # a row per range
    if not firsts:
        return df.withColumn(out, F.col(column))
    before = [(row["_first"], firsts[i - 1]["_range"], True) for i, row in enumerate(firsts)]
    before = df.sparkSession.createDataFrame(before, f"{key} long, _range int, _copy boolean")
    if len(firsts) <= _BROADCAST_ROWS:  # then the table stays where it is
        before = F.broadcast(before)
    copies = df.join(before, key)
    following = Window.partitionBy("_range").orderBy("_copy", key)
    return (
        ranged.unionByName(copies).withColumn(out, F.lead(column).over(following))
        .where(~F.col("_copy")).drop("_range", "_copy")
    )
