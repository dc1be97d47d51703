"""Hashes of words and of runs of consecutive words, whole texts at a time."""

from __future__ import annotations

import numpy as np
import xxhash

_FIRST, _SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


class WordHashes(dict):
    """Hashes of words seen lately."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, text: bytes | None) -> np.ndarray:
        """The hash of each word of a text, in order."""
        words = (text or b"").split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = a * _FIRST + b
    x = (x ^ (x >> np.uint64(32))) * _SECOND
    return x ^ (x >> np.uint64(29))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of ``length`` words, put together from runs of 1, 2, 4, ..."""
    count = len(words) - length + 1
    if count < 1:
        return np.empty(0, np.uint64)
    whole, done, size, runs = None, 0, 1, words
    while True:
        if length & size:
            part = runs[done:done + count]
            whole = part if whole is None else _mixed(whole, part)
            done += size
        if 2 * size > length:
            return whole
        runs = _mixed(runs[:-size], runs[size:])
        size *= 2


def second_hashes(words: np.ndarray) -> np.ndarray:
    """Other hashes of the same words, for runs that need 128 bits."""
    return _mixed(words, words >> np.uint64(17))


def sliding_least(values: np.ndarray, span: int) -> np.ndarray:
    """The least of each ``span`` consecutive values."""
    size = 1
    while 2 * size <= span and len(values) > size:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = span - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values
