"""Remove passages that an earlier document already has, word by word.

Passages that may repeat are gathered in shards (see ``repeats``). Each shard holds
them in a compressed full-text index and streams the documents' windows through
it: where the matching statistics reach the threshold, the index names the
earliest document that has the passage.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.llm.arrays import NOT_SPACE, text_bytes, word_hashes
from skyledger.llm.fm_index import FMIndex
from skyledger.llm.repeats import Segments, Windows, remove_repeats

_STREAMED = 1 << 16  # windows searched at once


def earlier_owners(words: np.ndarray, offsets: np.ndarray, counts: np.ndarray, owners: np.ndarray, length: int) -> np.ndarray:
    """Per window of the segments: does a segment with a smaller owner have the same words?"""
    known, symbols = np.unique(words, return_inverse=True)
    segment = np.repeat(np.arange(len(counts)), np.diff(offsets))
    text = np.zeros(len(words) + len(counts), np.int64)  # 0 ends each segment
    text[np.arange(len(words)) + segment] = symbols + 1
    holder = np.append(owners, np.iinfo(np.int64).max)[np.repeat(np.arange(len(counts)), np.diff(offsets) + 1)]
    index = FMIndex(text, length)
    holders = holder[index.suffixes]
    which = np.repeat(np.arange(len(counts)), counts)
    start = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts) + (offsets[:-1] + np.arange(len(counts)))[which]
    flags = np.zeros(len(start), bool)
    for at in range(0, len(start), _STREAMED):
        part = start[at:at + _STREAMED]
        matched, low, high = index.matching(text[part[:, None] + np.arange(length)])
        spans, of = np.unique(np.stack([low, high]), axis=1, return_inverse=True)
        first = np.minimum.reduceat(np.append(holders, np.iinfo(np.int64).max), spans.T.ravel())[::2]
        flags[at:at + _STREAMED] = (matched >= length) & (first[of.ravel()] < owners[which[at:at + _STREAMED]])
    return flags


def remove_repeated_passages(docs: DataFrame, length: int = 13, id_column: str = "doc_id", text_column: str = "text",
                             with_text: bool = False) -> DataFrame:
    """One row per document: id, ``n_words``, ``n_removed`` and ``kept_sha256``, with
    ``with_text`` also the ``kept`` text.

    Words are separated by ASCII white space. A word is removed if it lies in a run
    of ``length`` words that also starts in a document with a smaller id; runs are
    judged on the texts as given. What is left is joined by single spaces. A null
    text has no words; texts shorter than ``length`` keep all; rows with a null id
    come after all others; rows that share an id never count as earlier."""
    how = Windows(length, max(1, length // 2), lambda raw, offsets: word_hashes(raw, offsets, NOT_SPACE), np.uint64, True,
                  lambda *segments: earlier_owners(*segments, length))

    def finish(table: pa.Table, own: Segments, removed: np.ndarray) -> pa.Table:
        raw, offsets = text_bytes(table.column("text"))
        before = np.concatenate([[0], np.cumsum(removed)])
        dropped = before[own.offsets[1:]] - before[own.offsets[:-1]]
        kept = []
        for row in range(table.num_rows):
            words = raw[offsets[row]:offsets[row + 1]].tobytes().split()
            if dropped[row]:
                words = [words[i] for i in np.flatnonzero(~removed[own.offsets[row]:own.offsets[row + 1]])]
            kept.append(b" ".join(words))
        columns = {id_column: table.column("id"), "n_words": np.diff(own.offsets), "n_removed": dropped,
                   "kept_sha256": [hashlib.sha256(k).hexdigest() for k in kept]}
        return pa.table(columns | ({"kept": [k.decode() for k in kept]} if with_text else {}))

    schema = f"`{id_column}` long, n_words long, n_removed long, kept_sha256 string" + ", kept string" * with_text
    return remove_repeats(docs, how, finish, schema, id_column, text_column)
