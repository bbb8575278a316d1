"""Remove byte strings that occur more than once anywhere in a corpus.

Strings that may repeat are gathered in shards (see ``repeats``). A shard orders
their suffixes by most-significant-digit passes only as deep as the threshold:
each pass splits the groups by the next digit and drops suffixes that stand
alone. The groups left after the last pass are exactly the repeated strings.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.llm.arrays import RangeHash, byte_codes, text_bytes
from skyledger.llm.repeats import Segments, Windows, remove_repeats

_DIGIT = 50  # bytes that one pass looks at, as a 64-bit fingerprint


def repeated_suffixes(raw: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """A flag per start: do the ``depth`` bytes from there also follow another start?"""
    hashes = RangeHash(byte_codes(raw))
    alive, group = np.arange(len(starts)), np.zeros(len(starts), np.uint64)
    for place in range(0, depth, _DIGIT):
        at = starts[alive]
        digit = hashes.of(at + place, at + min(place + _DIGIT, depth))
        order = np.lexsort((digit, group)) if place else np.argsort(digit)
        digit, before = digit[order], group[order]
        fresh = np.ones(len(order) + 1, bool)
        fresh[1:-1] = (digit[1:] != digit[:-1]) | (before[1:] != before[:-1])
        together = ~(fresh[:-1] & fresh[1:])
        alive, group = alive[order[together]], np.cumsum(fresh[:-1])[together].astype(np.uint64)
    flags = np.zeros(len(starts), bool)
    flags[alive] = True
    return flags


def remove_repeated_strings(docs: DataFrame, length: int = 400, id_column: str = "doc_id", text_column: str = "text",
                            with_bytes: bool = False) -> DataFrame:
    """One row per document: id, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and
    ``kept_sha256``, with ``with_bytes`` also the ``kept`` bytes.

    A byte of a UTF-8 text is removed if it lies in a string of ``length`` bytes that
    starts at any other place too, in the same or another document; strings never
    cross documents and are judged on the texts as given. A null text counts as
    empty; copies lose all their bytes, the first one included."""
    def matcher(raw: np.ndarray, offsets: np.ndarray, counts: np.ndarray, owners: np.ndarray) -> np.ndarray:
        starts = np.arange(counts.sum()) + np.repeat(offsets[:-1] - np.cumsum(counts) + counts, counts)
        return repeated_suffixes(raw, starts, length)

    how = Windows(length, min(32, length // 2 + 1), lambda raw, offsets: (raw, offsets), np.uint8, False, matcher)

    def finish(table: pa.Table, own: Segments, removed: np.ndarray) -> pa.Table:
        raw, offsets = text_bytes(table.column("text"))
        before = np.concatenate([[0], np.cumsum(removed)])
        opens = removed.copy()
        opens[1:] &= ~removed[:-1]
        first = offsets[:-1][np.diff(offsets) > 0]
        opens[first] = removed[first]
        spans = np.concatenate([[0], np.cumsum(opens)])
        kept = []
        for low, high in zip(offsets[:-1], offsets[1:], strict=True):
            part = raw[low:high]
            kept.append((part[~removed[low:high]] if before[high] > before[low] else part).tobytes())
        columns = {id_column: table.column("id"), "n_bytes": np.diff(offsets), "n_removed": before[offsets[1:]] - before[offsets[:-1]],
                   "n_spans": spans[offsets[1:]] - spans[offsets[:-1]], "kept_sha256": [hashlib.sha256(k).hexdigest() for k in kept]}
        return pa.table(columns | ({"kept": kept} if with_bytes else {}))

    schema = f"`{id_column}` long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_bytes
    return remove_repeats(docs, how, finish, schema, id_column, text_column)
