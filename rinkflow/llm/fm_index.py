"""A full-text index of an integer sequence: Burrows-Wheeler transform,
wavelet matrix for ranks, and sampled suffix positions."""

from __future__ import annotations

import numpy as np

#: One suffix position in this many is stored; others are found by walking back.
SAMPLE = 8


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by doubling the compared length."""
    n = len(symbols)
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64) + 1
    length = 1
    while True:
        key = rank * (n + 2)
        key[:n - length if length < n else 0] += rank[length:]
        order = np.argsort(key, kind="stable")
        steps = np.concatenate(([1], (np.diff(key[order]) != 0).astype(np.int64)))
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(steps)
        length *= 2
        if rank[order[-1]] == n or length >= n:
            return order


class FmIndex:
    """Finds all occurrences of many patterns in one sequence of small non-negative integers."""

    def __init__(self, symbols: np.ndarray):
        # A unique smallest end symbol keeps the transform reversible.
        text = np.append(symbols.astype(np.int64) + 1, 0)
        order = suffix_array(text)
        self.last = text[order - 1]
        self.before = np.concatenate(([0], np.cumsum(np.bincount(text))))
        self.levels = []
        row = self.last
        for bit in range(max(1, int(text.max()).bit_length()) - 1, -1, -1):
            ones = (row >> bit) & 1
            ranks = np.concatenate(([0], np.cumsum(ones)))
            self.levels.append((bit, ranks, len(row) - int(ranks[-1])))
            row = np.concatenate((row[ones == 0], row[ones == 1]))
        self.sampled = np.where(order % SAMPLE == 0, order, -1)

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before each end."""
        start = np.zeros_like(end)
        for bit, ones, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            start = np.where(one, zeros + ones[start], start - ones[start])
            end = np.where(one, zeros + ones[end], end - ones[end])
        return end - start

    def find(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences of the rows of ``patterns`` (each of its length, aligned right).

        Returns pattern numbers and start positions.
        """
        alive = np.arange(len(patterns))
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), len(self.last))
        done = []
        width = patterns.shape[1] if len(patterns) else 0
        for step in range(1, width + 1):
            symbol = patterns[alive, width - step].astype(np.int64) + 1
            known = symbol < len(self.before) - 1
            alive, low, high, symbol = alive[known], low[known], high[known], symbol[known]
            low, high = (self.before[symbol] + self.rank(symbol, x) for x in (low, high))
            some = high > low
            over = some & (lengths[alive] == step)
            done.append((alive[over], low[over], high[over]))
            some &= ~over
            alive, low, high = alive[some], low[some], high[some]
        which, low, high = (np.concatenate(x) for x in zip(*done)) if done else (alive, low, high)
        count = high - low
        rows = np.repeat(low - np.concatenate(([0], np.cumsum(count)[:-1])), count) + np.arange(count.sum()) if len(low) else low
        return np.repeat(which, count), self._positions(rows)

    def _positions(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of rows of the transform, walking back to sampled ones."""
        out = np.full(len(rows), -1, np.int64)
        open_, steps = np.arange(len(rows)), 0
        while len(open_):
            known = self.sampled[rows] >= 0
            out[open_[known]] = self.sampled[rows[known]] + steps
            open_, rows = open_[~known], rows[~known]
            symbol = self.last[rows]
            rows = self.before[symbol] + self.rank(symbol, rows)
            steps += 1
        return out
