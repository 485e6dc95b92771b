"""A compressed index over many short token sequences that finds every place of a pattern.

The index keeps the Burrows-Wheeler transform of the sequences in a wavelet matrix: one plane of bits per bit of
a token's number, each with running counts.  A pattern is searched backwards, a token at a time; each step
narrows a range of the sorted suffixes.  All searches advance together as numpy arrays.
"""

from __future__ import annotations

import numpy as np


class BitPlane:
    """Bits packed in 64-bit words, with the number of ones before each word."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[:len(packed)] = packed
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones(self, end: np.ndarray) -> np.ndarray:
        """How many of the first ``end`` bits are set."""
        word = end >> 6
        mask = (np.uint64(1) << (end & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask)


class WaveletMatrix:
    def __init__(self, symbols: np.ndarray, size: int):
        self.planes: list[tuple[int, BitPlane, int]] = []
        for shift in range(max(size - 1, 1).bit_length() - 1, -1, -1):
            bits = (symbols >> shift & 1).astype(bool)
            self.planes.append((shift, BitPlane(bits), len(bits) - int(bits.sum())))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])

    def place(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Where the first ``end`` symbols lead to; the distance from ``place(symbol, 0)`` counts ``symbol``."""
        for shift, plane, zeros in self.planes:
            ones = plane.ones(end)
            end = np.where(symbol >> shift & 1, zeros + ones, end - ones)
        return end


def sorted_suffixes(symbols: np.ndarray) -> np.ndarray:
    """The order of all suffixes, by sorting prefixes of doubling length."""
    rank, width = np.unique(symbols, return_inverse=True)[1].astype(np.int64), 1
    while True:
        after = np.full(len(rank), -1)
        after[:-width] = rank[width:]
        keys = rank << 32 | after + 1
        order = np.argsort(keys, kind="stable")
        new = np.concatenate([[0], np.cumsum(np.diff(keys[order]) != 0)])
        rank[order] = new
        width *= 2
        if new[-1] == len(rank) - 1 or width >= len(rank):
            return order


class FmIndex:
    """Sequences of tokens 0, 1, ... (laid end to end), each standing for ``weights`` equal ones."""

    def __init__(self, tokens: np.ndarray, lengths: np.ndarray, weights: np.ndarray):
        count = len(lengths)
        self.stop = np.cumsum(lengths + 1) - 1
        self.start = self.stop - lengths
        size = int(tokens.max(initial=-1)) + 2
        # Every sequence ends with a sign of its own, so that no suffix runs into the next sequence.
        self.text = np.zeros(len(tokens) + count, np.int64)
        inside = np.ones(len(self.text), bool)
        inside[self.stop] = False
        self.text[inside] = tokens + 1
        order = sorted_suffixes(np.where(inside, self.text + count, np.cumsum(~inside)))
        self.matrix = WaveletMatrix(self.text[order - 1], size)
        symbols = np.arange(size)
        first = np.concatenate([[0], np.cumsum(np.bincount(self.text, minlength=size))[:-1]])
        self.shift = first - self.matrix.place(symbols, np.zeros(size, np.int64))
        owner = np.repeat(np.arange(count), lengths + 1)
        self.weight = np.concatenate([[0], np.cumsum(weights[owner[order]])])

    def before(self, low: np.ndarray, high: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranges of suffixes that start with ``symbol`` and go on as those in the given ranges."""
        both = self.matrix.place(np.tile(symbol, 2), np.concatenate([low, high])) + np.tile(self.shift[symbol], 2)
        return both[:len(low)], both[len(low):]

    def repeated(self, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Stretches (sequence, start, length) that cover every window occurring twice or more.

        From each right end a sequence is matched as far to the left as its tokens occur elsewhere too.  Where
        a match ends, all windows over that place are unique, so the search goes on from the next right end
        whose window lies before it.
        """
        lane = np.flatnonzero(self.stop - self.start >= window)
        begin, end = self.start[lane], self.stop[lane]
        at, low, high = end.copy(), np.zeros(len(lane), np.int64), np.full(len(lane), len(self.text))
        found = [np.zeros((3, 0), np.int64)]
        while len(lane):
            low, high = self.before(low, high, self.text[at - 1])
            more = self.weight[high] - self.weight[low] > 1
            at = at - more
            closed = ~more | (at == begin)
            hit = closed & (end - at >= window)
            found.append(np.stack([lane[hit], (at - begin)[hit], (end - at)[hit]]))
            end = np.where(closed, np.minimum(end, at + window) - 1, end)
            at, low, high = np.where(closed, end, at), np.where(closed, 0, low), np.where(closed, len(self.text), high)
            left = ~closed | (end - window >= begin)
            if not left.all():
                lane, begin, end, at, low, high = (x[left] for x in (lane, begin, end, at, low, high))
        return tuple(np.concatenate(found, axis=1))
