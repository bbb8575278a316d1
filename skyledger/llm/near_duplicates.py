"""Groups of near-duplicate documents by MinHash sketches and exact verification.

Sketches come from fast similarity sketching: in every round each shingle lands in
one hashed bin, a bin keeps its smallest value of the earliest round that reached
it, and later rounds visit the bins one by one, so every coordinate fills after
few passes over the set. Documents that agree on a band of coordinates are
candidates; a link counts only after a comparison of the full shingle sets.

Groups of copies may be large, so candidates are never all paired. Equal sets are
one class with one representative. In each shared bucket, members are compared
with a single hub first; only where different components are left after that are
they compared with each other, in tiles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import NOT_SPACE, RangeHash, mix, pieces, text_bytes, word_hashes
from skyledger.session import work_root

COORDINATES = 128
BAND = 4  # coordinates per band; 32 bands miss a pair of similarity 0.75 five times in a million
TILE = 512  # documents of a large family that one task compares with as many others
PIECE_BYTES = 1 << 18  # text that is hashed and handed on at once; its arrays take many times as much
_COLUMNS = 4096


def shingle_sets(raw: np.ndarray, offsets: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, sorted, and each text's offsets into them."""
    words, bounds = word_hashes(raw, offsets, NOT_SPACE, fold_case=True)
    ranges = RangeHash(words)
    sets = []
    for low, high in zip(bounds[:-1], bounds[1:], strict=True):
        starts = np.arange(low, max(high - size, low) + 1 if high > low else low)
        sets.append(np.unique(ranges.of(starts, np.minimum(starts + size, high))))
    return np.concatenate(sets) if sets else words, np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)


def sketch(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of ``COORDINATES`` numbers per set; the share of equal ones estimates the similarity."""
    rows = len(offsets) - 1
    filled = np.full(rows * COORDINATES, np.iinfo(np.uint64).max)
    active = np.flatnonzero(np.diff(offsets))
    sizes = np.diff(offsets)
    element, row = values, np.repeat(np.arange(rows), sizes)
    for turn in range(2 * COORDINATES):
        scrambled = mix(element + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        place = (scrambled & np.uint64(COORDINATES - 1)).astype(np.int64) if turn < COORDINATES else turn - COORDINATES
        np.minimum.at(filled, row * COORDINATES + place, np.uint64(turn << 55) | (scrambled >> np.uint64(9)))
        open_rows = (filled.reshape(rows, -1)[active] == np.iinfo(np.uint64).max).any(axis=1)
        if not open_rows.any():
            break
        if not open_rows.all():
            active = active[open_rows]
            still = np.zeros(rows, bool)
            still[active] = True
            element, row = element[still[row]], row[still[row]]
    return filled.reshape(rows, COORDINATES)


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text) -> id, set size, digest of the set, and a key per band."""
    for batch in batches:
        raw, offsets = text_bytes(batch.column(1))
        for low, high in pieces(offsets, PIECE_BYTES):
            values, bounds = shingle_sets(raw[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low])
            whole = RangeHash(values)
            again = RangeHash(mix(values))
            digests = [a.tobytes() + b.tobytes() for a, b in zip(whole.of(bounds[:-1], bounds[1:]), again.of(bounds[:-1], bounds[1:]), strict=True)]
            bands = sketch(values, bounds).reshape(high - low, -1, BAND)
            key = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2])
            for i in range(BAND):
                key = mix(key * np.uint64(0xD6E8FEB86659FD93) + bands[:, :, i])
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(key) + 1) * key.shape[1], pa.int32()), pa.array(key.astype(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(low, high - low), pa.array(np.diff(bounds), pa.int64()), pa.array(digests, pa.binary()), lists],
                ["id", "n", "digest", "keys"])


def _packed_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        raw, offsets = text_bytes(batch.column(1))
        for low, high in pieces(offsets, PIECE_BYTES):
            values, bounds = shingle_sets(raw[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low])
            packed = [values[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, high - low), pa.array(packed, pa.binary())], ["id", "shingles"])


def _linked(least: int) -> object:
    """Compare all documents of a tile pair at once; each gets the smallest id that links lead to."""
    def compare(table: pa.Table) -> pa.Table:
        packed = [x.as_buffer() for x in table.column("shingles")]
        sizes = np.array([b.size // 8 for b in packed])
        _, column, times = np.unique(np.frombuffer(b"".join(packed), np.uint64), return_inverse=True, return_counts=True)
        column, row = np.where(times > 1, np.cumsum(times > 1) - 1, -1)[column], np.repeat(np.arange(len(sizes)), sizes)
        shared = np.zeros((len(sizes), len(sizes)), np.float32)
        for first in range(0, int((times > 1).sum()), _COLUMNS):  # the sets as rows of ones, some shingles at a time
            part = np.flatnonzero((column >= first) & (column < first + _COLUMNS))
            ones = np.zeros((len(sizes), _COLUMNS), np.float32)
            ones[row[part], column[part] - first] = 1
            shared += ones @ ones.T
        alike = 100 * shared >= least * (sizes[:, None] + sizes - shared)
        ids = table.column("id").to_numpy()
        best = ids
        while True:
            reached = np.where(alike, best, np.iinfo(np.int64).max).min(axis=1)
            if (reached == best).all():
                break
            best = reached
        moved = best != ids
        return pa.table({"a": best[moved], "b": ids[moved]})

    return compare


def _confirmed(least: int) -> object:
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = []
            for a, b in zip(batch.column("a_set"), batch.column("b_set"), strict=True):
                both = np.concatenate([np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)])
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                alike.append(100 * shared >= least * (len(both) - shared))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(alike, pa.bool_())], ["a", "b", "alike"])

    return check


def merge_components(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (id, component) after joining the components that ``links`` (a, b) connect.

    Every component is named by its smallest id."""
    name = lambda side: labels.select(F.col("id").alias(side), F.col("component").alias(f"{side}_in"))
    edges = links.join(name("a"), "a").join(name("b"), "b").where("a_in != b_in").select(F.col("a_in").alias("x"), F.col("b_in").alias("y")).distinct().checkpoint()
    parents = []
    while not edges.isEmpty():
        both = edges.union(edges.select("y", "x"))
        parent = both.groupBy("x").agg(F.min("y").alias("y")).select(F.col("x").alias("component"), F.least("x", "y").alias("parent")).checkpoint()
        parents.append(parent)
        x, y = (parent.select(F.col("component").alias(s), F.col("parent").alias(f"{s}_up")) for s in "xy")
        edges = edges.join(x, "x").join(y, "y").where("x_up != y_up").select(F.col("x_up").alias("x"), F.col("y_up").alias("y")).distinct().checkpoint()
    for parent in parents:  # a few small tables: all rounds are applied in one job
        labels = labels.join(parent, "component", "left").select("id", F.coalesce("parent", "component").alias("component"))
    return labels.checkpoint() if parents else labels


def _between_components(buckets: DataFrame, labels: DataFrame, sets: DataFrame, least_percent: int) -> DataFrame:
    """Links (a, b) that connect different components of documents with a bucket in common.

    In a bucket of one component nothing is left to find. Documents that the other
    buckets connect are a family: all but its largest component are compared with the
    whole family, in tiles of bounded size; tasks return links, not pairs."""
    firsts = (
        buckets.join(labels, "id").groupBy("key").agg(F.min("id").alias("a"), F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low != high").select("key", "a")
    )
    buckets = buckets.join(firsts, "key").select("key", "id", "a").checkpoint()
    own = buckets.select("id").distinct().withColumn("component", F.col("id"))
    families = merge_components(own, buckets.where("id != a").select("a", F.col("id").alias("b")).distinct())
    placed = families.withColumnRenamed("component", "family").join(labels, "id")
    parts = placed.groupBy("family", "component").agg(F.count(F.lit(1)).alias("members"))
    plan = parts.groupBy("family").agg(F.max(F.struct("members", F.col("component").alias("main"))).alias("m"), F.sum("members").alias("all")).where("all > m.members")
    tiles = lambda members: F.ceil(members / TILE)
    plan = plan.select("family", "m.main", tiles(F.col("m.members")).alias("main_tiles"), tiles(F.col("all") - F.col("m.members")).alias("rest_tiles"))
    within = lambda count: F.pmod(F.xxhash64("id"), count)
    tile = F.when(F.col("component") == F.col("main"), within(F.col("main_tiles"))).otherwise(F.col("main_tiles") + within(F.col("rest_tiles")))
    dealt = (
        placed.join(plan, "family").withColumn("tile", tile)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("main_tiles") + F.col("rest_tiles") - 1)))
        .where(F.greatest("tile", "other") >= F.col("main_tiles"))
        .select("family", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "id")
    )
    return dealt.join(sets, "id").groupBy("family", "low", "high").applyInArrow(_linked(least_percent), "a long, b long")


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_percent: int = 75) -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id`` (the smallest id that links
    lead to, its own included) and ``kept``, true for that smallest document.

    Texts are sets of five-word shingles in lower case; a shorter text is one
    shingle of all its words. Documents are linked when the shingles they share
    are at least ``least_percent`` of those that either has. Null, empty and blank
    texts are linked with nothing. Repeated rows each get the same answer. A row without
    an id joins the group of an equal text; with none it has no group and is kept."""
    work_root(docs.sparkSession)  # makes sure a shared checkpoint folder is set
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sketches = texts.mapInArrow(_sketched, "id long, n long, digest binary, keys array<long>").checkpoint()
    # Equal sets, however many, are one class under its smallest id.
    classes = sketches.where("n > 0").groupBy("digest").agg(F.min("id").alias("id"))
    members = sketches.join(classes.select("id"), "id").select("id", "n", F.explode("keys").alias("key"))
    shared = members.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    buckets = members.join(shared.select("key"), "key").select("key", "id", "n").checkpoint()
    candidates = buckets.select("id").distinct()
    sets = texts.join(candidates, "id").mapInArrow(_packed_sets, "id long, shingles binary").checkpoint()
    labels = candidates.select("id", F.col("id").alias("component")).checkpoint()

    # Each member meets one hub, the smallest id of the most buckets; sizes alone rule some out.
    hubs = buckets.groupBy("key").agg(F.min(F.struct(F.col("id").alias("hub"), F.col("n").alias("hub_n"))).alias("h"))
    fits = F.least("n", "h.hub_n") * 100 >= F.greatest("n", "h.hub_n") * least_percent
    pairs = buckets.join(hubs, "key").where((F.col("id") != F.col("h.hub")) & fits).groupBy("id", "h.hub").agg(F.count(F.lit(1)).alias("times"))
    best = pairs.groupBy(F.col("id").alias("b")).agg(F.max_by("hub", F.struct("times", -F.col("hub"))).alias("a"))
    side = lambda s: sets.select(F.col("id").alias(s), F.col("shingles").alias(f"{s}_set"))
    alike = best.join(side("b"), "b").join(side("a"), "a").mapInArrow(_confirmed(least_percent), "a long, b long, alike boolean")
    labels = merge_components(labels, alike.where("alike").select("a", "b"))
    labels = merge_components(labels, _between_components(buckets, labels, sets, least_percent))

    classes = classes.join(labels, "id", "left").select("digest", F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "id")
    return sketches.join(classes, "digest", "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(F.col("id") == component, component.isNull()).alias("kept"))
