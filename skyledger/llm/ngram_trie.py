"""A compact trie of word pairs with quantised counts.

Both levels are Elias-Fano sequences: the high bits of sorted numbers as a bit
vector with one zero per value, the low bits as plain bytes. The second level
numbers successors relative to the rank of their context, which keeps the whole
level monotone; a pair is found by a successor search within its context. The
context may stand for several words, by their hash.
"""

from __future__ import annotations

import tempfile

import numpy as np

from skyledger.llm.fm_index import Bits

#: Low bits of a pair that tell the word; the others tell its context.
WORD_BITS = np.uint64(24)
_WORD = np.uint64((1 << 24) - 1)

#: Counts that one byte stands for: exact while small, then ten percent apart; code 0 is no occurrence.
COUNT_LEVELS = np.unique(np.concatenate([[0], np.round(1.1 ** np.arange(270))]))[:256]


def quantised(counts: np.ndarray) -> np.ndarray:
    """The code of the level nearest to each count."""
    return np.searchsorted((COUNT_LEVELS[1:] + COUNT_LEVELS[:-1]) / 2, counts, side="right").astype(np.uint8)


class EliasFano:
    """Sorted distinct numbers in little more than their information content."""

    def __init__(self, values: np.ndarray, store=lambda a: a):
        spare = max(int(values[-1] if len(values) else 0) // max(len(values), 1), 1).bit_length()
        self.shift = np.uint64(next(b for b in (8, 16, 32, 64) if b >= min(spare, 33)) if spare > 1 else 0)
        if self.shift == 64:
            self.shift = np.uint64(32)
        high = (values >> self.shift).astype(np.int64)
        ones = np.zeros(int(high[-1]) + len(values) + 2 if len(values) else 2, bool)
        ones[high + np.arange(len(values))] = True
        self.buckets = int(high[-1]) + 1 if len(values) else 0
        self.bits = Bits(ones)
        self.bits.words, self.bits.before = store(self.bits.words), store(self.bits.before)
        width = {0: np.uint8, 8: np.uint8, 16: np.uint16, 32: np.uint32}[int(self.shift)]
        self.low = store((values & np.uint64((1 << int(self.shift)) - 1)).astype(width))
        self.zeros = store(np.arange(len(self.bits.before)) * 64 - self.bits.before)

    def _upto(self, bucket: np.ndarray) -> np.ndarray:
        """How many numbers have high bits of at most ``bucket``: ones before that zero."""
        word = np.searchsorted(self.zeros, bucket, side="right") - 1
        rest, bits = bucket - self.zeros[word], ~self.bits.words[word]
        place = np.zeros(len(bucket), np.int64)
        for step in (32, 16, 8, 4, 2, 1):
            below = np.bitwise_count(bits & np.uint64((1 << step) - 1)).astype(np.int64)
            right = rest >= below
            rest, place = np.where(right, rest - below, rest), place + step * right
            bits = np.where(right, bits >> np.uint64(step), bits)
        return word * 64 + place - bucket

    def find(self, values: np.ndarray) -> np.ndarray:
        """The rank of each value, -1 where it is absent."""
        if not len(self.low):
            return np.full(len(values), -1)
        bucket = np.minimum((values >> self.shift).astype(np.int64), self.buckets)
        inside = bucket < self.buckets
        bucket = np.minimum(bucket, self.buckets - 1)
        end = self._upto(bucket)
        at = np.where(bucket > 0, self._upto(np.maximum(bucket - 1, 0)), 0)
        low, last = (values & np.uint64((1 << int(self.shift)) - 1)).astype(self.low.dtype), end
        while len(at) and (open_ := at < last).any():  # successor search among numbers that share their high bits
            middle = (at + last) // 2
            less = self.low[np.minimum(middle, len(self.low) - 1)] < low
            at, last = np.where(open_ & less, middle + 1, at), np.where(open_ & ~less, middle, last)
        found = inside & (at < end) & (self.low[np.minimum(at, len(self.low) - 1)] == low)
        return np.where(found, at, -1)


class PairTrie:
    """Quantised counts of pairs, given as sorted distinct numbers (context << WORD_BITS | word).

    Levels live in a memory-mapped temporary file that goes when the trie is closed."""

    def __init__(self, pairs: np.ndarray, counts: np.ndarray):
        self.file = tempfile.TemporaryFile()
        context = pairs >> WORD_BITS
        fresh = np.ones(len(pairs), bool)
        fresh[1:] = context[1:] != context[:-1]
        self.contexts = EliasFano(context[fresh], self._mapped)
        rank = (np.cumsum(fresh) - 1).astype(np.uint64)
        self.successors = EliasFano(rank << WORD_BITS | (pairs & _WORD), self._mapped)
        self.codes = self._mapped(quantised(counts))

    def _mapped(self, values: np.ndarray) -> np.ndarray:
        if not len(values):
            return values
        start = -(-self.file.seek(0, 2) // 8) * 8
        self.file.seek(start)
        self.file.write(values.tobytes())
        self.file.flush()
        return np.memmap(self.file, values.dtype, "r", start, values.shape)

    def look_up(self, pairs: np.ndarray) -> np.ndarray:
        """The count code of each pair, 0 where the pair never occurred."""
        context = self.contexts.find(pairs >> WORD_BITS)
        known = np.flatnonzero(context >= 0)
        place = self.successors.find(context[known].astype(np.uint64) << WORD_BITS | (pairs[known] & _WORD))
        codes = np.zeros(len(pairs), np.uint8)
        codes[known[place >= 0]] = self.codes[place[place >= 0]]
        return codes

    def close(self) -> None:
        self.file.close()
