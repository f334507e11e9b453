"""Hashes of words and of byte ranges, for all of a text at once."""

from __future__ import annotations

import numpy as np

_MASK = 2 ** 64 - 1
_BASE = 0x9E3779B97F4A7C15
# A random 64-bit number for each byte value.
_BYTES = np.random.default_rng(2024).integers(0, 2 ** 64, 256, dtype=np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}

_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)
_BLANK = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a hash over all 64 bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power(kind: str, n: int) -> np.ndarray:
    """Powers 0 to n of the base ("up") or of its inverse modulo 2**64 ("down")."""
    if len(_powers[kind]) <= n:
        factors = np.full(2 * n + 1, _BASE if kind == "up" else pow(_BASE, -1, _MASK + 1), np.uint64)
        factors[0] = 1
        _powers[kind] = np.cumprod(factors, dtype=np.uint64)
    return _powers[kind]


class RangeHashes:
    """Hashes of any byte ranges of one text; equal bytes have equal hashes wherever they stand."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * _power("up", len(data))[:len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        down = _power("down", len(self.sums))
        return mix((self.sums[ends] - self.sums[starts]) * down[starts] + ends.astype(np.uint64) - starts.astype(np.uint64))


def text_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)


def word_hashes(data: np.ndarray) -> np.ndarray:
    """A hash for each word between ASCII white space; A-Z counts as a-z."""
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(_BLANK[data], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return RangeHashes(_LOWER[data]).of(edges[::2], edges[1::2])


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The sorted, distinct hashes of runs of ``size`` words; a shorter text is a single run."""
    if not len(words):
        return words
    size = min(size, len(words))
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        runs = mix(runs * np.uint64(_BASE) + words[i:len(words) - size + 1 + i])
    return np.unique(runs)
