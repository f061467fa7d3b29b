"""Hashes of words and character n-grams of a text, computed with numpy."""

from __future__ import annotations

import numpy as np
import xxhash

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_BASE, _MIX = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spreads what distinguishes the hashes over all their bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(_MIX)
    return hashes ^ (hashes >> np.uint64(29))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word between white space, in order."""
    data = np.frombuffer(text, np.uint8)
    inside = np.concatenate(([False], ~_SPACE[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    powers = np.cumprod(np.full(lengths.max(), _BASE, np.uint64))
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    letters = data[~_SPACE[data]].astype(np.uint64) + np.uint64(1)
    return mixed(np.add.reduceat(letters * powers[place], first))


def pair_hashes(hashes: np.ndarray) -> np.ndarray:
    """A hash of each element with the one after it."""
    return mixed(hashes[:-1] * np.uint64(_BASE) + hashes[1:])


def shingle_hashes(text: bytes, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words, in order; of all words together if there are fewer."""
    words = np.array([xxhash.xxh64_intdigest(w) for w in text.split()], np.uint64)
    size = min(size, len(words))
    runs = words[:len(words) - size + 1] if size else words
    for i in range(1, size):
        runs = mixed(runs * np.uint64(_BASE) + words[i:len(runs) + i])
    return runs


def character_buckets(text: bytes, sizes: range, bits: int) -> list[np.ndarray]:
    """Buckets, ``2**bits`` in number, of the byte n-grams of every size."""
    data = np.frombuffer(text, np.uint8).astype(np.uint32) + np.uint32(1)
    found, hashes = [], data
    for size in range(1, sizes.stop):
        if size > 1:
            hashes = hashes[:-1] * np.uint32(_BASE & 0xFFFFFFFF) + data[size - 1:]
        if size in sizes:
            found.append(((hashes * np.uint32(_MIX & 0xFFFFFFFF | 1)) >> np.uint32(32 - bits)).astype(np.int32))
    return found
