"""An FM-index over a sequence of whole numbers, searched for many phrases at once."""

from __future__ import annotations

import numpy as np

SAMPLE = 8  # every 8th position is stored


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start of each suffix in sorted order, by prefix doubling."""
    size = len(text)
    _, rank = np.unique(text, return_inverse=True)
    rank, step = rank.astype(np.int64), 1
    while True:
        after = np.zeros(size, dtype=np.int64)
        after[:-step or None] = rank[step:] + 1 if step < size else 0
        pair = rank * (size + 1) + after
        order = np.argsort(pair, kind="stable")
        ordered = pair[order]
        rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        step *= 2
        if rank[order[-1]] == size - 1 or step >= size:
            return order


class WaveletRanks:
    """Bit planes of a sequence with running counts: how often a symbol occurs before a position."""

    def __init__(self, symbols: np.ndarray, top: int):
        self.levels = max(1, int(top).bit_length())
        self.ones, self.zeros, self.planes = [], [], []
        for level in range(self.levels - 1, -1, -1):
            bit = (symbols >> level & 1).astype(bool)
            self.ones.append(np.concatenate([[0], np.cumsum(bit)]).astype(np.int32))
            self.zeros.append(len(symbols) - int(bit.sum()))
            self.planes.append(bit)
            symbols = np.concatenate([symbols[~bit], symbols[bit]])

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Occurrences of each symbol before each position."""
        low, high = np.zeros_like(position), position
        for i, level in enumerate(range(self.levels - 1, -1, -1)):
            one = (symbol >> level & 1).astype(bool)
            a, b = self.ones[i][low], self.ones[i][high]
            low = np.where(one, self.zeros[i] + a, low - a)
            high = np.where(one, self.zeros[i] + b, high - b)
        return high - low

    def symbols_at(self, position: np.ndarray) -> np.ndarray:
        """The symbol at each position."""
        out = np.zeros_like(position)
        for i in range(self.levels):
            one = self.planes[i][position]
            before = self.ones[i][position]
            out = out << 1 | one
            position = np.where(one, self.zeros[i] + before, position - before)
        return out


class FMIndex:
    """Counts and locates phrases in ``text``, whose symbols are 1 or more; 0 separates its parts."""

    def __init__(self, text: np.ndarray, top: int):
        text = np.append(text.astype(np.int64) + 1, 0)
        order = suffix_order(text)
        last = text[order - 1]
        self.below = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=top + 2))])
        self.ranks = WaveletRanks(last, top + 1)
        self.sampled = order % SAMPLE == 0
        self.before = np.concatenate([[0], np.cumsum(self.sampled)])
        self.starts = order[self.sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and past-last row of the suffixes that begin with each phrase (one a row, of equal length)."""
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.full(len(phrases), len(self.sampled), dtype=np.int64)
        alive = np.arange(len(phrases))
        for at in range(phrases.shape[1] - 1, -1, -1):
            symbol = phrases[alive, at].astype(np.int64) + 1
            low[alive] = self.below[symbol] + self.ranks.rank(symbol, low[alive])
            high[alive] = self.below[symbol] + self.ranks.rank(symbol, high[alive])
            alive = alive[low[alive] < high[alive]]
        high = np.maximum(high, low)
        gone = np.ones(len(phrases), dtype=bool)
        gone[alive] = False
        high[gone] = low[gone]
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Start in the text of each suffix row: steps back until a stored position."""
        rows, out = rows.astype(np.int64), np.zeros(len(rows), dtype=np.int64)
        open_, steps = np.arange(len(rows)), 0
        while len(open_):
            known = self.sampled[rows]
            out[open_[known]] = self.starts[self.before[rows[known]]] + steps
            open_, rows = open_[~known], rows[~known]
            symbol = self.ranks.symbols_at(rows)
            rows = self.below[symbol] + self.ranks.rank(symbol, rows)
            steps += 1
        return out
