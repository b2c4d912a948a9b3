"""Hashed word shingles of whole Arrow text columns, without a Python string per word.

A polynomial hash over all bytes gives the hash of any word as the difference of
two running sums, so words are found and hashed by a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from rasterlake.llm.texts import utf8_column

CHUNK_BYTES = 1 << 20  # of text hashed at once; a longer text is hashed alone

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, *range(9, 14)]] = True
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUE = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_POWERS = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_POWERS["up"]) < n:
        size = max(n, CHUNK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _POWERS[name] = np.cumprod(factors, dtype=np.uint64)
    return _POWERS["up"], _POWERS["down"]


def word_hashes(
    raw: np.ndarray, starts: np.ndarray, is_break: np.ndarray = _IS_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in ``raw``, lower-cased, and how many words stand before each text.

    ``starts`` are the first bytes of the texts and the end of the last.  Words are
    runs without a byte that ``is_break`` marks: a space, tab or line break.
    """
    up, down = _powers(len(raw) + 1)
    low = _LOWER[raw]
    inside = ~is_break[low]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    borders = starts[:-1][starts[:-1] < len(raw)]
    first[borders] = inside[borders]
    begins = np.flatnonzero(first)
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    ends = np.flatnonzero(last) + 1
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[low] * up[: len(raw)], out=sums[1:])
    hashes = mix((sums[ends] - sums[begins]) * down[begins])
    return hashes, np.searchsorted(begins, starts)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    keep = np.ones(len(values), bool)
    keep[1:] = values[1:] != values[:-1]
    return values[keep]


def _sequences(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` words."""
    total = np.full(max(0, len(words) - n + 1), n, np.uint64)
    for k in range(n):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[k : k + len(total)]
    return mix(total)


def shingle_sets(column: pa.Array, n_words: int = 5) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of the ``n_words``-word shingles of each text.

    A text with fewer words has one shingle, its whole sequence; without words, none.
    """
    data, offsets = utf8_column(column)
    at = 0
    while at < len(column):
        stop = int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, side="right")) - 1
        stop = min(max(at + 1, stop), len(column))
        words, counts = word_hashes(data[offsets[at] : offsets[stop]], offsets[at : stop + 1] - offsets[at])
        whole = _sequences(words, n_words)
        for a, b in zip(counts[:-1].tolist(), counts[1:].tolist()):
            if b - a >= n_words:
                yield distinct(whole[a : b - n_words + 1])
            else:
                yield _sequences(words[a:b], b - a) if b > a else words[:0]
        at = stop
