"""A full-text index over symbols that counts and locates phrases by backward search."""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order. Every 0 ends a run and is unlike all others.

    Ranks by the first 1, 2, 4, ... symbols are refined until no two are equal, which
    takes as many steps as the longest run has binary digits.
    """
    n = len(symbols)
    stops = symbols == 0
    rank = symbols.astype(np.int64) + int(stops.sum())
    rank[stops] = np.arange(int(stops.sum()))
    width = 1
    while True:
        after = np.zeros(n, np.int64)
        after[:max(0, n - width)] = rank[width:]
        # Ranks stay below n plus the number of symbols, so a pair fits 64 bits.
        pair = rank * (int(rank.max(initial=0)) + 1) + after
        order = np.argsort(pair)
        changes = np.concatenate([[False], pair[order][1:] != pair[order][:-1]]) if n else np.zeros(0, bool)
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(changes)
        width *= 2
        if not n or rank[order[-1]] == n - 1:
            return order


class WaveletMatrix:
    """Ranks of symbols in a sequence: one bit per level, each with running counts."""

    def __init__(self, symbols: np.ndarray, levels: int):
        self.levels = []
        for level in reversed(range(levels)):
            bits = (symbols >> level) & 1
            ones = np.concatenate([[0], np.cumsum(bits)]).astype(np.int32)
            self.levels.append((level, ones, len(symbols) - int(ones[-1])))
            symbols = np.concatenate([symbols[bits == 0], symbols[bits == 1]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before the position beside it."""
        start = np.zeros_like(end)
        for level, ones, zeros in self.levels:
            set_bit = (symbol >> level) & 1 == 1
            start = np.where(set_bit, zeros + ones[start], start - ones[start])
            end = np.where(set_bit, zeros + ones[end], end - ones[end])
        return end - start


class FMIndex:
    """Index of runs of symbols 1 to `largest`, each run followed by a 0."""

    def __init__(self, symbols: np.ndarray, largest: int):
        order = suffix_order(symbols)
        self.before = symbols[order - 1] if len(symbols) else symbols
        self.ranks = WaveletMatrix(self.before, int(largest).bit_length())
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=largest + 1))])
        # A run's first symbol is always sampled: nothing in the run precedes it.
        sampled = (order % SAMPLE_EVERY == 0) | (self.before == 0)
        self.sampled = np.concatenate([[0], np.cumsum(sampled)])
        self.places = order[sampled]

    def _step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        return self.smaller[symbol] + self.ranks.rank(symbol, row)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For phrases of one length, a row each: the range of suffixes that begin with it."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.before), np.int64)
        alive = np.arange(len(phrases))
        for k in reversed(range(phrases.shape[1])):
            symbol = phrases[alive, k]
            low[alive], high[alive] = self._step(symbol, low[alive]), self._step(symbol, high[alive])
            alive = alive[low[alive] < high[alive]]
        found = np.zeros(len(phrases), bool)
        found[alive] = True
        return np.where(found, low, 0), np.where(found, high, 0)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where the suffixes of these rows start: step back until a sampled start is met."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        away = np.flatnonzero(self.sampled[rows + 1] == self.sampled[rows])
        while len(away):
            rows[away] = self._step(self.before[rows[away]], rows[away])
            steps[away] += 1
            away = away[self.sampled[rows[away] + 1] == self.sampled[rows[away]]]
        return self.places[self.sampled[rows]] + steps
