"""A Merkle manifest: one digest that vouches for a whole table, and a proof for every row.

The rows of each group are the leaves of a tree, in a fixed order; every eight
neighbouring nodes are hashed into their parent until one is left. The roots of all
groups form a tree of their own, whose root vouches for the table.

Trees are built from aligned segments of 4,096 leaves. A builder appends its nodes to
a log in the order in which they are complete: children first, then their parent. The
place of any node in that log follows from the sizes of the subtrees before it, so a
row's proof, the siblings on its way up, is read straight from the log. The roots
of segments are the leaves of the next tier, until a tree has a single segment.
"""

from __future__ import annotations

from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.ordering import number_within_key

FANOUT = 8
_HEX = 64  # characters of a digest
_PROOF = "array<struct<before: string, after: string>>"


def row_digest(*values: str | Column) -> Column:
    """The digest of a row: per value ``-`` for a null, else its UTF-8 length, a colon and the value as text."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def height_of(leaves: int) -> int:
    """Levels above the leaves of a tree."""
    height = 0
    while leaves > 1:
        leaves, height = -(-leaves // FANOUT), height + 1
    return height


def position(level: int, index: int, leaves: int, height: int) -> int:
    """Where node ``index`` of ``level`` stands in the log of a tree: after all nodes that are complete before it."""
    start, end = index * FANOUT**level, min((index + 1) * FANOUT**level, leaves)
    below = sum(-(-end // FANOUT**k) for k in range(level))
    return below + index + sum(start // FANOUT**k for k in range(level + 1, height + 1))


def completion_log(leaves: list[str], height: int) -> list[str]:
    """All nodes over ``leaves`` in the order in which they are complete; the root comes last."""
    log, waiting = [], [[] for _ in range(height + 1)]
    for count, node in enumerate(leaves, 1):
        log.append(node)
        waiting[0].append(node)
        for level in range(height):
            if len(waiting[level]) < FANOUT and count < len(leaves):
                break
            log.append(sha256("".join(waiting[level]).encode()).hexdigest())
            waiting[level] = []
            waiting[level + 1].append(log[-1])
    return log


def sibling_runs(log: str, leaves: int) -> list[list[list[str]]]:
    """Per level below the root, the runs of nodes that share a parent, read from a segment's log."""
    height, counts = 0, [leaves]
    while sum(counts) < len(log) // _HEX:
        counts, height = [*counts, -(-counts[-1] // FANOUT)], height + 1

    def node(level: int, index: int) -> str:
        at = position(level, index, leaves, height) * _HEX
        return log[at:at + _HEX]

    return [[[node(level, i) for i in range(first, min(first + FANOUT, n))] for first in range(0, n, FANOUT)] for level, n in enumerate(counts[:-1])]


def _build(table: pa.Table, levels: int) -> pa.Table:
    table = table.sort_by("place")
    segment, leaves = table.column("segment")[0].as_py(), table.column("digest").to_pylist()
    height = levels if segment else height_of(len(leaves))  # later segments belong to a higher tree
    return pa.table({"tree": table.column("tree")[:1], "segment": pa.array([segment], pa.int64()), "leaves": pa.array([len(leaves)], pa.int32()),
                     "log": ["".join(completion_log(leaves, height))]})


def _write_trees(leaves: DataFrame, path: str, levels: int) -> list[DataFrame]:
    """Write the logs of all trees over ``leaves`` (tree, place, digest), tier by tier, and return them."""
    spark, tiers = leaves.sparkSession, []
    segment = F.floor(F.col("place") / FANOUT**levels).alias("segment")
    while not tiers or not tiers[-1].where("segment > 0").isEmpty():
        made = leaves.select("tree", segment, "place", "digest").groupBy("tree", "segment").applyInArrow(
            lambda table: _build(table, levels), "tree string, segment long, leaves int, log string")
        made.write.parquet(f"{path}/tier_{len(tiers)}")
        tiers.append(spark.read.schema(made.schema).parquet(f"{path}/tier_{len(tiers)}"))
        leaves = tiers[-1].select("tree", F.col("segment").alias("place"), F.substring("log", -_HEX, _HEX).alias("digest"))
    return tiers


def _extract(rows: pa.Table, logs: pa.Table, levels: int) -> pa.Table:
    """The proof of every row of one segment: siblings in the segment, then those above it."""
    log = logs.to_pylist()[0]
    runs = sibling_runs(log["log"], log["leaves"])
    proofs = []
    for place in rows.column("place").to_pylist():
        at, proof = place % FANOUT**levels, []
        for level in runs:
            run, own = level[at // FANOUT], at % FANOUT
            proof.append({"before": "".join(run[:own]), "after": "".join(run[own + 1:])})
            at //= FANOUT
        proofs.append(proof + log["above"])
    kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
    return pa.table({"tree": rows.column("tree"), "place": rows.column("place"), "row": rows.column("row"),
                     "subroot": pa.array([log["subroot"]] * len(proofs), pa.string()), "proof": pa.array(proofs, kind)})


def _proofs(rows: DataFrame, tiers: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """``rows`` (tree, place, row) with ``subroot`` and ``proof``; ``above`` has these two for the roots of the trees."""
    for lower, tier in zip([*tiers[-2::-1], None], reversed(tiers), strict=True):
        nodes = rows if lower is None else lower.select("tree", F.col("segment").alias("place"), F.lit(None).cast("int").alias("row"))
        nodes = nodes.withColumn("segment", F.floor(F.col("place") / FANOUT**levels))
        logs = tier.join(above.select("tree", F.col("place").alias("segment"), "subroot", F.col("proof").alias("above")), ["tree", "segment"])
        kind = nodes.schema["row"].dataType.simpleString()
        above = nodes.groupBy("tree", "segment").cogroup(logs.groupBy("tree", "segment")).applyInArrow(
            lambda own, log: _extract(own, log, levels), f"tree string, place long, row {kind}, subroot string, proof {_PROOF}")
    return above


class Manifest(NamedTuple):
    root: str | None  # None for an empty table
    proofs: DataFrame


def write_manifest(rows: DataFrame, path: str, group: str, order: str, digest: str, levels: int = 4) -> Manifest:
    """Write the manifest of ``rows`` to the new folder ``path`` and return its root and all proofs.

    ``digest`` names the column with each row's digest. Rows that share ``group`` (nulls
    together) form a tree, by ascending ``order``, nulls first; equal ones by digest. The
    proofs have all columns of ``rows``, ``subroot`` (the root of the group) and ``proof``:
    per level up to the root, the digests before and after the row's own branch. A segment
    has ``levels`` levels above its leaves. Keep long texts out of ``rows``: every column
    is shuffled."""
    spark = rows.sparkSession
    # A mark before the name keeps null apart from every text, and first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    named = rows.select(F.struct(*[F.col(c).alias(f"c{i}") for i, c in enumerate(rows.columns)]).alias("row"), tree.alias("tree"), F.col(order).alias("at"), F.col(digest).alias("digest"))
    numbered = number_within_key(named, ["tree"], ["at", "digest"], "n").select("tree", (F.col("n") - 1).alias("place"), "digest", "row")
    numbered.write.parquet(f"{path}/leaves")
    leaves = spark.read.schema(numbered.schema).parquet(f"{path}/leaves")
    trees = _write_trees(leaves, f"{path}/groups", levels)
    subroots = trees[-1].select("tree", F.substring("log", -_HEX, _HEX).alias("digest"))
    ordered = number_within_key(subroots, [], ["tree"], "n").select(F.lit("").alias("tree"), (F.col("n") - 1).alias("place"), "digest", F.struct(F.col("tree").alias("name"), "digest").alias("row"))
    top = _write_trees(ordered, f"{path}/top", levels)
    last = top[-1].first()
    start = top[-1].select("tree", F.lit(0).cast("long").alias("place"), F.lit(None).cast("string").alias("subroot"), F.array().cast(_PROOF).alias("proof"))
    above = _proofs(ordered.drop("digest"), top, start, levels)
    above = above.select(F.col("row.name").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("row.digest").alias("subroot"), "proof")
    found = _proofs(leaves.drop("digest"), trees, above, levels)
    return Manifest(last and last["log"][-_HEX:], found.select(*[F.col(f"row.c{i}").alias(c) for i, c in enumerate(rows.columns)], "subroot", "proof"))


def folded(digest: str | Column, proof: str | Column) -> Column:
    """The root that a row's digest and proof lead to: the manifest's, if the row is unchanged."""
    start = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(proof, start, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def proof_digest(proof: str | Column) -> Column:
    """The digest of all siblings of a proof, from the bottom up."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)
