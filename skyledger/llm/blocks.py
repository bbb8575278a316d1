"""Blocks of documents that exchange packed questions and answers with shards.

Corpus-wide facts (how often an n-gram occurs, whether a passage repeats) are
found without a row per token: documents are dealt into blocks of bounded size,
each block sends every shard one packed array of its *distinct* keys, and the
shard answers in the same order. A key that fills a third of the corpus thus
costs a shard one entry per block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.session import shuffle_partitions


_ZSTD = pa.Codec("zstd", compression_level=3)


def packed_texts(texts: pa.Array) -> pa.Array:
    """Texts as compressed UTF-8 bytes after their length; null counts as empty."""
    raw = [(t or "").encode() for t in texts.to_pylist()]
    return pa.array([len(b).to_bytes(8, "little") + _ZSTD.compress(b, asbytes=True) for b in raw], pa.binary())


def unpacked_texts(packed: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts that ``packed_texts`` packed, and row offsets."""
    raw = [_ZSTD.decompress(p[8:], int.from_bytes(p[:8], "little"), asbytes=True) for p in packed.to_pylist()]
    return np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.set_column(1, "text", packed_texts(batch.column(1)))


def in_blocks(docs: DataFrame, id_column: str, text_column: str,
              block_bytes: int = 8 << 20, packed: bool = False, **more: Column) -> tuple[DataFrame, int]:
    """``docs`` as (id, text, block, ``more``), dealt out by block, and the number of blocks.

    The number follows the size of the texts, so a block fits in a task's memory. With
    ``packed``, texts are sent compressed (see ``unpacked_texts``)."""
    size = docs.agg(F.sum(F.octet_length(text_column)), F.count(F.lit(1))).first()
    blocks = max(1, math.ceil((size[0] or 0) / block_bytes), math.ceil(size[1] / 100_000))
    block = F.pmod(F.xxhash64(F.col(id_column).cast("long")), F.lit(blocks)).cast("int")
    dealt = docs.select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"), block.alias("block"),
        *[column.alias(name) for name, column in more.items()],
    )
    if packed:
        kinds = {f.name: f.dataType.simpleString() for f in dealt.schema}
        dealt = dealt.mapInArrow(_pack, ", ".join(f"{name} {'binary' if name == 'text' else kind}" for name, kind in kinds.items()))
    return dealt.repartition(max(blocks, shuffle_partitions(docs.sparkSession)), "block"), blocks
