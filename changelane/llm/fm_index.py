"""Compressed full-text index over words: backward search on a wavelet tree."""

from __future__ import annotations

import numpy as np


class FmIndex:
    """Index of passages given as word numbers, each ended by a 0.

    The wavelet tree keeps one bit per word and level with counts every 64 bits, so an index takes a few bytes
    a word. Passages never match across their ends.
    """

    def __init__(self, text: np.ndarray):
        n, ends = len(text), text == 0
        order = _suffix_order(np.where(ends, np.cumsum(ends) - 1, text + ends.sum() - 1))
        level_text = text[order - 1]
        symbols = int(text.max(initial=0)) + 1
        self.depth = max(1, (symbols - 1).bit_length())
        self.bits, self.counts, self.zeros = [], [], []
        for level in reversed(range(self.depth)):
            ones = (level_text >> level & 1).astype(bool)
            packed = np.packbits(np.pad(ones, (0, 64 + -n % 64)), bitorder="little").view(np.uint64)
            self.bits.append(packed)
            self.counts.append(np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]]))
            self.zeros.append(n - int(ones.sum()))
            level_text = np.concatenate([level_text[~ones], level_text[ones]])
        self.size = n
        self.base = np.zeros(symbols, np.int64)
        below = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols))[:-1]])
        self.base = below - self._descend(np.arange(symbols), np.zeros(symbols, np.int64))

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, bits, counts, zeros in zip(reversed(range(self.depth)), self.bits, self.counts, self.zeros, strict=True):
            block = at >> 6
            ones = counts[block] + np.bitwise_count(bits[block] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))
            at = np.where(symbol >> level & 1, zeros + ones, at - ones)
        return at

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of suffixes that start with each symbol followed by what the given intervals start with."""
        both = self._descend(np.concatenate([symbol, symbol]), np.concatenate([low, high])) + np.tile(self.base[symbol], 2)
        return both[: len(low)], both[len(low) :]

    def repeats(self, text: np.ndarray, first: np.ndarray, last: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Intervals of at least ``least`` words of each streamed passage that the index holds twice or more.

        ``first`` and ``last`` are the places of a passage's outer words in ``text``. From its right end, a
        match is extended to the left as far as two places agree. What stops it rules out all longer ones; a
        short search near that place usually rules out most ends further left as well. Returns passages and
        the outer words of their intervals, which may overlap.
        """
        query = np.flatnonzero(last - first + 1 >= least)
        end, resume = last[query].copy(), np.full(len(query), -1)
        at, low, high = end.copy(), np.zeros(len(query), np.int64), np.full(len(query), self.size)
        until = first[query].copy()  # a match that gets here has told all that the search is for
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        while len(query):
            symbol = text[at]
            low, high = self.extend(symbol, low, high)
            goes = (high - low >= 2) & (symbol > 0)
            at = at - goes
            done = ~goes | (at < until)
            if done.any():
                begin, probing = first[query], resume >= 0
                long = done & ~probing & (end - at >= least)
                found.append((query[long], at[long] + 1, end[long]))
                # Where the search stopped at a word, that word and all up to ``end`` stand together only once.
                stop = np.where(goes, at + 1, at)
                following = np.minimum(end - 1, stop + least - 1)
                probe = done & ~probing & ~goes & (end - stop >= 8)
                next_end = np.where(probing, np.where(goes, resume, end - 1), np.where(probe, stop + 3, following))
                next_end = np.where(~probing & goes, -1, next_end)
                resume = np.where(done, np.where(probe, following, -1), resume)
                until = np.where(done, np.where(probe, stop, begin), until)
                end = np.where(done, next_end, end)
                at, low, high = np.where(done, end, at), np.where(done, 0, low), np.where(done, self.size, high)
                room = np.where(resume >= 0, resume, end) - begin + 1 >= least
                query, end, resume, at, low, high, until = (x[room] for x in (query, end, resume, at, low, high, until))
        found.append((np.zeros(0, np.int64),) * 3)
        which, begins, ends = (np.concatenate(x) for x in zip(*found, strict=True))
        return which, begins, ends


def _suffix_order(rank: np.ndarray) -> np.ndarray:
    """Places of all suffixes in order, by sorting on prefixes of doubling length until all differ."""
    n, step = len(rank), 1
    rank = rank.astype(np.int64)
    while True:
        following = np.zeros(n, np.int64)
        following[: n - step] = rank[step:] + 1
        key = rank * (n + 2 + int(rank.max(initial=0))) + following if step == 1 else rank * (n + 1) + following
        order = np.argsort(key)
        changes = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank = np.empty(n, np.int64)
        rank[order] = changes
        if not n or changes[-1] == n - 1:
            return order
        step *= 2
