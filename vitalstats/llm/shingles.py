"""Hashed words and word shingles of many texts at once, with numpy on Arrow buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text worked on at a time; a longer text is taken in several steps.
STEP = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_VALUES[65:91] = _VALUES[97:123]  # A-Z count as a-z


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers of the base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, STEP + 1)
        _powers = tuple(np.cumprod(np.r_[np.uint64(1), np.full(size - 1, b, np.uint64)], dtype=np.uint64)
                        for b in (_BASE, _INVERSE))
    return _powers


def _words(data: np.ndarray) -> np.ndarray:
    """Hashes of the words in ``data``, in order."""
    hashes, at = [], 0
    while at < len(data):
        end = min(len(data), at + STEP)
        while end < len(data) and not _SPACES[data[end]]:
            end += 1
        part = data[at:end]
        inside = np.r_[False, ~_SPACES[part], False]
        change = np.flatnonzero(inside[1:] != inside[:-1])
        first, last = change[::2], change[1::2]
        powers, inverse = _power_tables(len(part) + 1)
        total = np.r_[np.uint64(0), np.cumsum(_VALUES[part] * powers[:len(part)], dtype=np.uint64)]
        hashes.append(mixed((total[last] - total[first]) * inverse[first]))
        at = end
    return np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its shingles of ``words`` words.

    A text with fewer words has one shingle of all of them; one without words, none.
    """
    factors = [np.uint64(pow(0xC2B2AE3D27D4EB4F, k + 1, 1 << 64)) for k in range(words)]
    for text in texts:
        buffer = text.as_buffer() if text.is_valid else b""
        w = _words(np.frombuffer(buffer, np.uint8))
        n = min(words, len(w))
        if not n:
            yield w
            continue
        span = len(w) - n + 1
        joined = np.full(span, n, np.uint64)
        for k in range(n):
            joined += w[k:k + span] * factors[k]
        yield np.unique(mixed(joined))
