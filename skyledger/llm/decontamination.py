"""Find benchmark passages in training documents with suffix arrays.

Each batch of documents gets a suffix array over its words; every suffix of every
benchmark item is binary-searched in it, which gives the longest verbatim matches
and where they are. Only suffixes that start like some benchmark suffix are kept
in the array, as no search can end at another.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import ALPHANUMERIC, mix, pieces, row_of, text_bytes, word_hashes

#: Text of the benchmark that is searched for in one pass over the documents.
PASS_BYTES = 16 << 20


@dataclass
class Suffixes:
    """The first words of every benchmark suffix, how many of them must match, and its item."""

    words: np.ndarray
    sizes: np.ndarray
    items: np.ndarray

    def __post_init__(self):
        self.openings = np.unique(_opening(self.words[:, 0], self.words[:, min(1, self.words.shape[1] - 1)], self.sizes > 1))


def _opening(first: np.ndarray, second: np.ndarray, two: np.ndarray | bool) -> np.ndarray:
    return np.where(two, mix(first * np.uint64(3) + second), first)


def suffixes_of(texts: pa.Array, length: int) -> Suffixes:
    """All runs of ``length`` words; a text with fewer words, but some, is one run."""
    hashes, bounds = word_hashes(*text_bytes(texts), ALPHANUMERIC, fold_case=True)
    sizes = np.diff(bounds)
    runs = np.where(sizes > 0, np.maximum(sizes - length + 1, 1), 0)
    item = np.repeat(np.arange(len(sizes)), runs)
    start = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs) + bounds[:-1][item]
    return Suffixes(_ahead(hashes, start, bounds[1:][item], length), np.minimum(sizes, length)[item], item)


def _ahead(words: np.ndarray, start: np.ndarray, end: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` words from each start; 0 beyond its end."""
    at = start[:, None] + np.arange(length)
    inside = at < end[:, None]
    return np.where(inside, np.append(words, np.uint64(0))[np.where(inside, at, 0)], np.uint64(0))


def _search(array: np.ndarray, wanted: Suffixes, after: bool) -> np.ndarray:
    """Per suffix the first place in the sorted ``array`` that is not before it, or that is ``after`` it."""
    low, high = np.zeros(len(wanted.sizes), np.int64), np.full(len(wanted.sizes), len(array))
    counted = np.arange(wanted.words.shape[1]) < wanted.sizes[:, None]
    rows = np.arange(len(low))
    for _ in range(len(array).bit_length()):
        open_, middle = low < high, (low + high) // 2
        found = array[np.minimum(middle, len(array) - 1)]
        differs = (found != wanted.words) & counted
        column = differs.argmax(axis=1)
        equal = ~differs[rows, column]
        before = np.where(equal, after, found[rows, column] < wanted.words[rows, column])
        low, high = np.where(open_ & before, middle + 1, low), np.where(open_ & ~before, middle, high)
    return low


def matches(texts: pa.Array, wanted: Suffixes) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per text: its number of words, the (start, end) word ranges that benchmark runs
    cover, and the items that these runs are from."""
    raw, offsets = text_bytes(texts)
    length = wanted.words.shape[1]
    for low, high in pieces(offsets):
        words, bounds = word_hashes(raw[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low], ALPHANUMERIC, fold_case=True)
        row = row_of(bounds)
        following = np.append(words[1:], np.uint64(0))
        near = np.zeros(len(words), bool)
        for two in (True, False):
            key = _opening(words, following, two)
            at = np.searchsorted(wanted.openings, key)
            near |= wanted.openings[np.minimum(at, len(wanted.openings) - 1)] == key if len(wanted.openings) else False
        start = np.flatnonzero(near)
        array = _ahead(words, start, bounds[1:][row[start]], length)
        order = np.lexsort(array.T[::-1])
        array, start = array[order], start[order]
        first, last = (_search(array, wanted, after) for after in (False, True)) if len(array) else (np.zeros(len(wanted.sizes), np.int64),) * 2
        times = last - first
        suffix = np.repeat(np.arange(len(times)), times)
        place = start[np.arange(len(suffix)) - np.repeat(np.cumsum(times) - times, times) + first[suffix]]
        edge = np.bincount(place, minlength=len(words) + 1) - np.bincount(place + wanted.sizes[suffix], minlength=len(words) + 1)
        covered = np.concatenate([[False], np.cumsum(edge[:-1]) > 0, [False]]) if len(words) else np.zeros(2, bool)
        hits = np.unique(np.stack([row[place], wanted.items[suffix]]), axis=1)
        cuts = np.searchsorted(hits[0], np.arange(high - low + 1))
        for i in range(high - low):
            a, b = bounds[i], bounds[i + 1]
            spans = np.zeros((0, 2), np.int64)
            if cuts[i] < cuts[i + 1]:
                part = np.concatenate([[False], covered[a + 1:b + 1], [False]])
                spans = np.flatnonzero(part[1:] != part[:-1]).reshape(-1, 2)
            yield int(b - a), spans, hits[1, cuts[i]:cuts[i + 1]]


def _passes(benchmark: DataFrame, item_column: str, text_column: str, length: int) -> Iterator[tuple[object, list]]:
    """The benchmark in parts of bounded size: (its suffixes as a broadcast variable, its item ids)."""
    size = benchmark.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    parts = size // PASS_BYTES + 1
    for part in range(parts):
        own = benchmark.where(F.pmod(F.xxhash64(text_column), F.lit(parts)) == part)
        rows = own.select(F.col(item_column).cast("string"), text_column).collect()
        yield benchmark.sparkSession.sparkContext.broadcast(suffixes_of(pa.array([r[1] for r in rows], pa.string()), length)), [r[0] for r in rows]


def find_passages(docs: DataFrame, benchmark: DataFrame, length: int = 10, id_column: str = "doc_id",
                  text_column: str = "text", item_column: str = "item_id") -> DataFrame:
    """One row per document: id, ``n_words``, ``hits`` and ``items``.

    Words are letters and digits, and anything beyond ASCII, in lower case (A-Z). A hit
    is a (start, end) range of words covered by runs of ``length`` words that an item
    has too; an item with fewer words counts as a whole. ``items`` are the ids found, as
    text, each once. Null texts have no words; items with a null id count as hits but are
    not listed. A large benchmark is searched for in several passes, with the same result."""
    found, passes = None, 0
    for suffixes, names in _passes(benchmark, item_column, "text", length):
        def search(batches: Iterator[pa.RecordBatch], suffixes=suffixes, names=names) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts, hits, items = [], [], []
                for count, spans, which in matches(batch.column(1), suffixes.value):
                    counts.append(count)
                    hits.append([{"start": a, "end": b} for a, b in spans.tolist()])
                    items.append([names[i] for i in which if names[i] is not None])
                span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(counts, pa.int64()), pa.array(hits, span), pa.array(items, pa.list_(pa.string()))],
                                                 ["id", "mark", "n_words", "hits", "items"])

        slim = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("mark"))
        one = slim.mapInArrow(search, "id long, mark long, n_words long, hits array<struct<start: long, end: long>>, items array<string>")
        found, passes = one if found is None else found.unionByName(one), passes + 1
    if passes > 1:  # rows with equal ids and texts are found alike; each comes back as often as it was there
        found = found.groupBy("id", "mark").agg(
            F.max("n_words").alias("n_words"), merged_ranges(F.flatten(F.collect_set("hits"))).alias("hits"), F.flatten(F.collect_set("items")).alias("items"),
            F.explode(F.sequence(F.lit(1), (F.count(F.lit(1)) / passes).cast("int"))).alias("copy"))
    return found.select(F.col("id").alias(id_column), "n_words", "hits", F.array_distinct("items").alias("items"))


def merged_ranges(ranges: Column) -> Column:
    """Ranges in ascending order, with those that overlap or touch made one."""
    def add(done: Column, following: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last.start.alias("start"), F.greatest(last.end, following.end).alias("end"))
        rest = F.slice(done, F.lit(1), F.size(done) - 1)
        return F.when(F.size(done) == 0, F.array(following)).when(last.end >= following.start, F.concat(rest, F.array(joined))).otherwise(F.concat(done, F.array(following)))

    return F.aggregate(F.array_sort(ranges), F.array().cast("array<struct<start: bigint, end: bigint>>"), add)


def covered_words(hits: Column) -> Column:
    """How many words lie in any of the ranges."""
    fresh = lambda state, hit: F.greatest(hit.end - F.greatest(hit.start, state.end), F.lit(0))
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("words"))
    grow = lambda state, hit: F.struct(F.greatest(state.end, hit.end).alias("end"), (state.words + fresh(state, hit)).alias("words"))
    return F.aggregate(F.array_sort(hits), start, grow, lambda state: state.words)


def decontaminate(docs: DataFrame, benchmark: DataFrame, length: int = 10, text_column: str = "text", item_column: str = "item_id") -> DataFrame:
    """The rows of ``docs`` whose text has no passage of the benchmark (see ``find_passages``)."""
    place = docs.columns.index(text_column)
    for suffixes, _ in _passes(benchmark, item_column, "text", length):
        def clean(batches: Iterator[pa.RecordBatch], suffixes=suffixes) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([not len(spans) for _, spans, _ in matches(batch.column(place), suffixes.value)], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
