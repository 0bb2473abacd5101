"""An FM-index over a sequence of small integers, for finding many phrases at once.

The index keeps the sequence's Burrows-Wheeler transform as a wavelet matrix, one
bit vector with running counts per bit of a symbol. Backward search narrows the range
of sorted suffixes that begin with a phrase, from its last symbol to its first, and
sampled suffix positions tell where the matches are (Ferragina and Manzini 2000;
Claude and Navarro 2012). All steps work on arrays of phrases.
"""

from __future__ import annotations

import numpy as np

_SAMPLE_EVERY = 4


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling."""
    n = len(symbols)
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    step = 1
    while True:
        key = rank * (n + 1)
        key[:n - step] += rank[step:] + 1
        order = np.argsort(key, kind="stable")
        changes = np.diff(key[order]) != 0
        rank[order] = np.concatenate([[0], np.cumsum(changes)])
        step *= 2
        if step >= n or changes.all():
            return order


class FmIndex:
    """Index of ``symbols``, which are at least 1."""

    def __init__(self, symbols: np.ndarray):
        symbols = np.append(symbols, 0)  # the end sorts first
        self.size = len(symbols)
        order = suffix_order(symbols)
        self.last = symbols[order - 1]
        counts = np.bincount(symbols)
        self.before = np.concatenate([[0], np.cumsum(counts)])
        self.sampled = order % _SAMPLE_EVERY == 0
        self.position = order
        self.levels = []
        left = self.last
        for bit in range(int(symbols.max()).bit_length() - 1, -1, -1):
            ones = left >> bit & 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), self.size - int(ones.sum())))
            left = np.concatenate([left[ones == 0], left[ones == 1]])

    def _rank(self, symbol: np.ndarray, upto: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before each position."""
        start = np.zeros_like(upto)
        for bit, ones, zeros in self.levels:
            high = (symbol >> bit & 1).astype(bool)
            start = np.where(high, zeros + ones[start], start - ones[start])
            upto = np.where(high, zeros + ones[upto], upto - ones[upto])
        return upto - start

    def find(self, phrases: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences of phrases, the rows' first ``length`` symbols: phrase numbers and start positions."""
        which = np.flatnonzero((phrases < len(self.before) - 1).all(axis=1))
        low, high = np.zeros(len(which), np.int64), np.full(len(which), self.size)
        for k in range(phrases.shape[1] - 1, -1, -1):
            now = length[which] > k
            symbol = phrases[which[now], k]
            low[now] = self.before[symbol] + self._rank(symbol, low[now])
            high[now] = self.before[symbol] + self._rank(symbol, high[now])
            some = low < high
            which, low, high = which[some], low[some], high[some]
        count = high - low
        rows = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        return np.repeat(which, count), self._locate(rows)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: step back through the text to one whose position is kept."""
        out, steps = np.zeros(len(rows), np.int64), 0
        open_ = np.arange(len(rows))
        while len(open_):
            known = self.sampled[rows]
            out[open_[known]] = self.position[rows[known]] + steps
            open_, rows = open_[~known], rows[~known]
            symbol = self.last[rows]
            rows = self.before[symbol] + self._rank(symbol, rows)
            steps += 1
        return out
