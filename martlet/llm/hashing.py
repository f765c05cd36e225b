"""Hashes of words and word n-grams, computed for a whole text at once.

A text's bytes are summed up as a polynomial modulo 2**64. The hash of any
stretch of words is then a difference of two sums, so the work does not depend
on the length of the n-grams.
"""

from __future__ import annotations

import numpy as np

CHUNK_WORDS = 1 << 17
BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(1).integers(1, 2**64, 256, dtype=np.uint64)
_powers = (np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base, and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        tables = np.empty((2, 2 * n), dtype=np.uint64)
        tables[:, 0] = 1
        tables[0, 1:], tables[1, 1:] = BASE, pow(BASE, -1, 2**64)
        _powers = tuple(np.cumprod(tables, axis=1, dtype=np.uint64))
    return _powers


def ngram_hashes(words: list[str], n: int) -> np.ndarray:
    """The hash of each word n-gram, in order; ``n`` is at least 1 and at most the number of words."""
    parts = []
    for at in range(0, len(words) - n + 1, CHUNK_WORDS):
        data = np.frombuffer(" ".join(words[at : at + CHUNK_WORDS + n - 1]).encode("utf-8", "replace"), dtype=np.uint8)
        spaces = np.flatnonzero(data == 32)
        starts, ends = np.concatenate([[0], spaces + 1]), np.concatenate([spaces, [len(data)]])
        power, inverse = power_tables(len(data) + 1)
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTES[data] * power[: len(data)], out=sums[1:])
        first = starts[: len(starts) - n + 1]
        parts.append((sums[ends[n - 1 :]] - sums[first]) * inverse[first])
    return mix(np.concatenate(parts))
