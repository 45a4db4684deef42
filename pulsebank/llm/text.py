"""Vectorised primitives over Arrow text columns: words, their hashes and hashes of word windows.

All arithmetic is modulo 2**64 on NumPy arrays, one slice of a batch at a time, so the memory
of a task depends on the slice limit (and on its longest text), not on the size of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

#: The bytes that separate words: 0x20 and 0x09 to 0x0D.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Maps A-Z to a-z and leaves every other byte as it is.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[ord("A") : ord("Z") + 1] += 32

BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD1342543DE82EF95


class Texts(NamedTuple):
    """Consecutive texts of a batch: `first` is the row of the first one."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a slice: byte ranges, hashes, and for each text the number of its first word."""

    starts: np.ndarray
    stops: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a text column (null: empty text) into runs of texts of at most `limit` bytes, or one text."""
    column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    n = len(column)
    if not n:
        return
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, np.int64 if wide else np.int32)[column.offset : column.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield Texts(at, data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at])
        at = end


def raw_texts(column: pa.Array) -> Iterator[bytes]:
    """The texts of a column in UTF-8; null is the empty text."""
    for at in range(0, len(column), 256):
        yield from pc.fill_null(column.slice(at, 256), "").cast(pa.large_binary()).to_pylist()


_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int, inverse: bool = False) -> np.ndarray:
    """The first `n` powers of an odd base, or of its inverse, modulo 2**64."""
    base = pow(base, -1, 1 << 64) if inverse else base
    if base not in _POWERS or len(_POWERS[base]) < n:
        table = np.full(n + (1 << 18), base, np.uint64)
        table[0] = 1
        _POWERS[base] = np.multiply.accumulate(table)
    return _POWERS[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_CODES[SPACE] = 0


def split_words(texts: Texts, fold: bool = False) -> Words:
    """Find and hash the words of a slice; `fold` lower-cases A-Z first."""
    data, offsets = texts.data, texts.offsets
    if not data.size:
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    solid = ~SPACE[data]
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    ends[:-1] &= ~solid[1:]
    full = offsets[:-1] < offsets[1:]
    edge = offsets[:-1][full]
    begins[edge] = solid[edge]
    edge = offsets[1:][full] - 1
    ends[edge] = solid[edge]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    codes = _CODES[FOLD[data] if fold else data]
    codes *= powers(BYTE_BASE, len(data))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes, dtype=np.uint64)])
    hashes = (sums[stops] - sums[starts]) * powers(BYTE_BASE, len(data), inverse=True)[starts]
    return Words(starts, stops, mix(hashes), np.searchsorted(starts, offsets))


def window_hashes(words: Words, width: int, base: int = WORD_BASE) -> tuple[np.ndarray, np.ndarray]:
    """Rabin-Karp hashes of all windows of `width` words inside one text, and their first words."""
    n = len(words.hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    sums = np.zeros(len(words.hashes) + 1, np.uint64)
    np.cumsum(words.hashes * powers(base, len(words.hashes)), dtype=np.uint64, out=sums[1:])
    hashes = mix((sums[width:] - sums[:-width]) * powers(base, n, inverse=True))
    inside = np.zeros(len(words.hashes) + 1, bool)
    lengths = np.diff(words.first)
    long = lengths >= width
    # +1 where a text's windows begin, -1 after its last one
    steps = np.zeros(len(words.hashes) + 1, np.int8)
    steps[words.first[:-1][long]] += 1
    steps[words.first[1:][long] - width + 1] -= 1
    inside = np.cumsum(steps, dtype=np.int8)[:n] > 0
    at = np.flatnonzero(inside)
    return hashes[at], at


def ngram_hashes(texts: Texts, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams of a slice, A-Z in lower case, and each text's first one.

    A text of fewer words has one n-gram, its whole sequence of words.
    """
    words = split_words(texts, fold=True)
    hashes, at = window_hashes(words, n)
    lengths = np.diff(words.first)
    for width in range(1, min(n, int(lengths.max(initial=0)) + 1)):
        if (lengths == width).any():
            short, where = window_hashes(words, width)
            own = np.isin(where, words.first[:-1][lengths == width])
            hashes, at = np.append(hashes, short[own] ^ np.uint64(width)), np.append(at, where[own])
    order = np.argsort(at, kind="stable")
    return hashes[order], np.searchsorted(at[order], words.first)
