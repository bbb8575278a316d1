"""Compress vectors to one byte per part, with a codebook for each part.

Components become integers, so that distances are exact. In a batch, each dimension
has few distinct integers: their squared differences to all codebook entries are
tabulated once, and the distance of a part is then read and added up from these tables.
The codebooks are refined in a few rounds over all vectors; tasks return sums per
entry only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 256
_CELLS = 1 << 21  # components worked on at once
_LARGEST = 1 << 26  # of a scaled component: sums of squares stay exact


def usable(vector: str | Column) -> Column:
    """Whether a vector has components, all of them finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, finite), F.lit(False))


def _integers(column: pa.Array, width: int) -> np.ndarray:
    """Scaled components rounded down, a row per vector."""
    scaled = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    if len(scaled) and np.abs(scaled).max() > _LARGEST:
        raise ValueError(f"vector components must lie within {_LARGEST // SCALE} of 0")
    return scaled.astype(np.int64).reshape(-1, width)


def _batches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    step = max(1, _CELLS // max(width, 1))
    for batch in batches:
        for low in range(0, batch.num_rows, step):
            part = batch.slice(low, step)
            yield part, _integers(part.column(part.num_columns - 1), width)


def nearest(values: np.ndarray, books: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Per vector and part, the nearest entry (the lowest of equally near ones) and its squared distance.

    Row ``e`` of ``books`` holds entry ``e`` of all parts side by side."""
    rows, size = len(values), values.shape[1] // parts
    codes, errors = np.empty((rows, parts), np.uint8), np.empty((rows, parts), np.int64)
    for part in range(parts):
        distance = np.zeros((rows, len(books)), np.int64)
        for d in range(part * size, (part + 1) * size):
            distinct, code = np.unique(values[:, d], return_inverse=True)
            distance += ((distinct[:, None] - books[:, d]) ** 2)[code]
        codes[:, part] = distance.argmin(axis=1)
        errors[:, part] = distance[np.arange(rows), codes[:, part]]
    return codes, errors


def _first_vectors(vectors: DataFrame, id_column: str, vector_column: str, count: int) -> list:
    """The vectors with the ``count`` smallest ids; ids are looked for first, so that tasks return few vectors."""
    ids = vectors.select(id_column).orderBy(F.asc_nulls_last(id_column)).limit(count).collect()
    known = [r[0] for r in ids if r[0] is not None]
    near = vectors if len(known) < len(ids) else vectors.where(F.col(id_column) <= F.lit(max(known, default=None)))
    rows = near.select(F.col(vector_column).alias("v"), F.col(id_column).alias("i")).orderBy(F.asc_nulls_last("i"), "v").limit(count).collect()
    return [r["v"] for r in rows]


def fit(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", parts: int = 16, entries: int = 64,
        rounds: int = 2) -> np.ndarray:
    """Codebooks for ``parts`` equal parts of the vectors: row ``e`` holds entry ``e`` of all parts.

    They start as the vectors with the smallest ids, nulls last, fewer if there are fewer.
    In each round every entry moves to the mean, rounded down, of the parts that are
    nearest to it; unused entries stay. Unusable vectors and those of another length than
    the first are left out; the length must be a multiple of ``parts``."""
    if not 0 < entries <= 256:
        raise ValueError("a code has one byte per part: 1 to 256 entries")
    kept = vectors.where(usable(vector_column))
    seeds = _first_vectors(kept, id_column, vector_column, entries)
    width = len(seeds[0]) if seeds else 0
    if width % parts:
        raise ValueError(f"{width} components do not divide into {parts} equal parts")
    seeds = [s for s in seeds if len(s) == width]
    books = _integers(pa.array(seeds, pa.list_(pa.float64())), width) if seeds else np.zeros((0, 0), np.int64)
    for _ in range(rounds if seeds else 0):
        books = _refined(kept, vector_column, books, parts)
    return books


def _refined(kept: DataFrame, vector_column: str, books: np.ndarray, parts: int) -> np.ndarray:
    count, width = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, members = np.zeros((width, count), np.int64), np.zeros((parts, count), np.int64)
        for _, values in _batches(batches, width):
            codes, _ = nearest(values, books, parts)
            for part in range(parts):
                members[part] += np.bincount(codes[:, part], minlength=count)
            for d in range(width):  # sums of a batch are exact in floating point
                total[d] += np.bincount(codes[:, d * parts // width], values[:, d], count).astype(np.int64)
        place, entry = (x.ravel() for x in np.indices(total.shape))
        used = np.repeat(members, width // parts, axis=0).ravel()
        arrays = [pa.array(x[used > 0].astype(np.int64)) for x in (place, entry, total.ravel(), used)]
        yield pa.RecordBatch.from_arrays(arrays, ["place", "entry", "total", "members"])

    found = (
        kept.where(F.size(vector_column) == width).select(vector_column).mapInArrow(sums, "place long, entry long, total long, members long")
        .groupBy("place", "entry").agg(F.sum("total").alias("total"), F.sum("members").alias("members")).collect()
    )
    moved = books.copy()
    for r in found:
        moved[r["entry"], r["place"]] = r["total"] // r["members"]
    return moved


def encode(vectors: DataFrame, books: np.ndarray, vector_column: str = "embedding", parts: int = 16) -> DataFrame:
    """The usable vectors' rows with ``code``, a byte per part, and ``error``, the squared distance
    between the scaled vector and its entries; existing columns of these names are replaced."""
    width = books.shape[1]
    rows = vectors.drop(*({"code", "error"} - {vector_column})).where(usable(vector_column) & (F.size(vector_column) == width))
    packed = rows.select(F.struct(*[F.col(c).alias(f"c{i}") for i, c in enumerate(rows.columns) if c != vector_column]).alias("row"), F.col(vector_column).alias("vector"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, values in _batches(batches, width):
            codes, errors = nearest(values, books, parts)
            code = pa.array([row.tobytes() for row in codes], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, code, pa.array(errors.sum(axis=1))], ["row", "vector", "code", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in packed.schema}
    made = packed.mapInArrow(encoded, f"row {kinds['row']}, vector {kinds['vector']}, code binary, error long")
    columns = [F.col("vector").alias(c) if c == vector_column else F.col(f"row.c{i}").alias(c) for i, c in enumerate(rows.columns)]
    return made.select(*columns, "code", "error")


def group_total(rows: DataFrame, group: str, value: str, total: str, spread: int = 64) -> DataFrame:
    """``rows`` with ``total``: the sum of ``value`` over all rows with an equal ``group``, nulls together.

    Each group is spread over ``spread`` parts, so a group with most rows is joined by many tasks."""
    part = F.pmod(F.xxhash64(*rows.columns), F.lit(spread))
    dealt = rows.withColumns({"_group": F.struct(group), "_part": part})  # structs of nulls are equal
    parts = dealt.groupBy("_group", "_part").agg(F.sum(value).alias("_sum"))
    totals = parts.groupBy("_group").agg(F.sum("_sum").alias(total))
    return dealt.join(parts.drop("_sum").join(totals, "_group"), ["_group", "_part"]).select(*rows.columns, total)
