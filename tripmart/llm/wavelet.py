"""A wavelet matrix: how often a code occurs before any place of a sequence."""

from __future__ import annotations

import numpy as np


class _Bits:
    """A row of bits that counts the ones before any place."""

    def __init__(self, ones: np.ndarray) -> None:
        packed = np.packbits(ones, bitorder="little")
        room = np.zeros(len(packed) // 8 * 8 + 8, np.uint8)
        room[:len(packed)] = packed
        self.words = room.view(np.uint64)
        counts = np.bitwise_count(self.words).astype(np.int64)
        self.before = np.cumsum(counts) - counts
        self.zeros = len(ones) - int(counts.sum())

    def ones_before(self, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        below = (np.uint64(1) << bit) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class WaveletMatrix:
    """Codes of ``bits`` bits, one row of bits for each, highest first.

    Each row's order puts the codes with a 0 in the row above first.
    """

    def __init__(self, codes: np.ndarray, bits: int) -> None:
        self.rows = []
        for bit in reversed(range(bits)):
            ones = (codes >> bit & 1).astype(bool)
            self.rows.append(_Bits(ones))
            codes = np.concatenate([codes[~ones], codes[ones]])

    def rank(self, code: int, at: np.ndarray) -> np.ndarray:
        """Number of places before each of ``at`` that hold ``code``."""
        start = np.zeros(1, np.int64)
        for depth, row in enumerate(self.rows):
            ones, skipped = row.ones_before(at), row.ones_before(start)
            if code >> (len(self.rows) - 1 - depth) & 1:
                at, start = row.zeros + ones, row.zeros + skipped
            else:
                at, start = at - ones, start - skipped
        return at - start

    def count(self, codes: list[int], at: np.ndarray) -> np.ndarray:
        """Number of places before each of ``at`` that hold one of ``codes``."""
        return sum(self.rank(code, at) for code in codes)
