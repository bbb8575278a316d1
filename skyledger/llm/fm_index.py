"""A compressed full-text index over word sequences, searched for many patterns at once."""

from __future__ import annotations

import numpy as np


class Bits:
    """A bit vector in 64-bit words with counts per word, for constant-time rank."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[:len(packed)] = packed
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)[:-1]])

    def rank(self, at: np.ndarray) -> np.ndarray:
        """The number of ones before each position."""
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))


class WaveletTree:
    """Ranks of any symbol in a sequence, from one bit vector per binary digit."""

    def __init__(self, symbols: np.ndarray, highest: int):
        self.levels = []
        for digit in reversed(range(max(1, int(highest).bit_length()))):
            ones = (symbols >> digit & 1).astype(bool)
            self.levels.append((digit, Bits(ones), int(len(ones) - ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences of ``symbol`` before ``low`` and before ``high``."""
        start = np.zeros_like(low)
        for digit, bits, zeros in self.levels:
            one = (symbol >> digit & 1).astype(bool)
            start, low, high = (np.where(one, zeros + r, at - r) for at, r in ((x, bits.rank(x)) for x in (start, low, high)))
        return low - start, high - start


def order_suffixes(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Suffix starts sorted by at least their first ``depth`` symbols, equal ones by position."""
    rank, step = symbols.astype(np.int64), 1
    while True:
        ahead = np.zeros_like(rank)
        ahead[:-step] = rank[step:] + 1 if step < len(rank) else 0
        both = rank * (int(ahead.max(initial=0)) + 1) + ahead
        order = np.argsort(both, kind="stable")
        step *= 2
        if step >= depth:
            return order
        fresh = np.zeros(len(order), np.int64)
        fresh[1:] = both[order][1:] != both[order][:-1]
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(fresh)


class FMIndex:
    """Backward search for patterns of up to ``depth`` symbols (numbers above 0) in ``symbols``."""

    def __init__(self, symbols: np.ndarray, depth: int):
        self.suffixes = order_suffixes(symbols, depth + 1)
        highest = int(symbols.max(initial=0))
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=highest + 1))])
        self.tree = WaveletTree(symbols[self.suffixes - 1], highest)

    def matching(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per row of ``patterns``: how many of its last symbols occur together, and the
        interval of ``suffixes`` that start with them."""
        rows, width = patterns.shape
        low, high = np.zeros(rows, np.int64), np.full(rows, len(self.suffixes))
        matched, alive = np.zeros(rows, np.int64), np.arange(rows)
        for j in reversed(range(width)):
            symbol = patterns[alive, j]
            a, b = self.tree.rank(symbol, low[alive], high[alive])
            found = b > a
            alive = alive[found]
            low[alive], high[alive] = self.smaller[symbol[found]] + a[found], self.smaller[symbol[found]] + b[found]
            matched[alive] += 1
        return matched, low, high
