"""Hashing the words of many texts at once.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return; A-Z count as a-z.  Words are hashed with
whole-array operations on the Arrow buffer, without a Python object per word.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15
#: A number for each byte, and the same with A-Z as a-z.
BYTES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
LETTERS = BYTES.copy()
LETTERS[65:91] = BYTES[97:123]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


@functools.lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse, modulo 2**64."""
    inverse = pow(_MULTIPLIER, -1, 2**64)
    up, down = np.full(n, _MULTIPLIER, np.uint64), np.full(n, inverse, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte of every word, the byte after it, and for each row where its words begin.

    The third array has one entry more than there are rows: row ``i`` has the
    words ``starts[i]`` to ``starts[i + 1] - 1``.
    """
    nothing = np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(offsets), np.int64)
    if not len(data):
        return nothing
    space = _IS_SPACE[data]
    begin = np.empty(len(data), bool)  # a word begins here
    begin[0] = True
    begin[1:] = space[:-1]
    begin[offsets[:-1][offsets[:-1] < len(data)]] = True
    begin &= ~space
    firsts = np.flatnonzero(begin)
    if not len(firsts):
        return nothing
    # A word ends before the next space or where the next word begins.
    stop = space
    stop[firsts] = True
    stops = np.append(np.flatnonzero(stop), len(data))
    lasts = stops[np.searchsorted(stops, firsts, side="right")]
    return firsts, lasts, np.searchsorted(firsts, offsets)


def hash_spans(data: np.ndarray, firsts: np.ndarray, lasts: np.ndarray, values: np.ndarray = LETTERS) -> np.ndarray:
    """Hashes of the bytes between ``firsts`` and ``lasts``, in ascending order; ``values`` has a number for each byte."""
    hashes = [np.empty(0, np.uint64)]
    at = 0
    while at < len(firsts):
        to = max(at + 1, int(np.searchsorted(lasts, firsts[at] + CHUNK_BYTES, side="right")))
        low, high = firsts[at], lasts[to - 1]
        size = 1 << max(20, int(high - low).bit_length())
        up, down = _powers(size)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(values[data[low:high]] * up[:high - low], out=sums[1:])
        a, b = firsts[at:to] - low, lasts[at:to] - low
        hashes.append(mix((sums[b] - sums[a]) * down[a]))
        at = to
    return np.concatenate(hashes)


def hash_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all rows in order, and for each row where its words begin, as in ``word_spans``."""
    data, offsets = text_bytes(column)
    firsts, lasts, starts = word_spans(data, offsets)
    return hash_spans(data, firsts, lasts), starts


def shingles(words: np.ndarray, starts: np.ndarray, n: int) -> list[np.ndarray]:
    """Per row: its distinct runs of ``n`` words as sorted hashes.

    A row with fewer words has its whole sequence as one shingle; a row without
    words has none.
    """
    rolled = words.copy()
    with np.errstate(over="ignore"):
        for k in range(1, n):
            rolled = mix(rolled + np.uint64(k))
            rolled[:-k or None] += words[k:]
        rolled = mix(rolled)
        out = []
        for a, b in zip(starts[:-1], starts[1:], strict=True):
            if b - a >= n:
                out.append(np.unique(rolled[a:b - n + 1]))
            elif b > a:
                whole = np.uint64(b - a)
                for w in words[a:b]:
                    whole = mix(whole * np.uint64(3) + w)
                out.append(np.array([whole], np.uint64))
            else:
                out.append(np.empty(0, np.uint64))
    return out
