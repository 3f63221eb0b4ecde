"""Token hashes over whole Arrow batches.

``mapInArrow`` hands a task its texts as one byte buffer with offsets.  The
helpers here split that buffer into tokens and hash every token with numpy,
so no text becomes a Python string.  A token's hash depends on its bytes only,
hence is equal in every task and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

_LETTERS_AND_DIGITS = np.zeros(256, bool)
_LETTERS_AND_DIGITS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_VISIBLE = np.ones(256, bool)
_VISIBLE[[0x20, *range(0x09, 0x0E)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Word kinds: letters and digits only (punctuation separates), or runs between white space.
WORDS, RUNS = _LETTERS_AND_DIGITS, _VISIBLE

_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _position_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse (modulo 2^64) for ``n`` positions at least."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()

        def series(base: int) -> np.ndarray:
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            return np.multiply.accumulate(steps)

        _powers = series(_BASE), series(_INVERSE)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def lower(data: np.ndarray) -> np.ndarray:
    """Bytes with A to Z lower-cased."""
    return _LOWER[data]


def blocks(column: pa.Array, max_bytes: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows of at most ``max_bytes`` text (one row at least).

    Yields first row, end row, the rows' UTF-8 bytes and their offsets in
    those bytes.  NULL counts as the empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(bounds, bounds[first] + max_bytes, "right")) - 1
        end = min(max(end, first + 1), len(column))
        yield first, end, data[bounds[first]:bounds[end]], bounds[first:end + 1] - bounds[first]
        first = end


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of every span, from one running sum over ``data``."""
    power, inverse = _position_powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


@dataclass
class Tokens:
    """Tokens of some rows: ``hashes`` (uint64), byte ``starts`` and ``ends``; row i has tokens ``rows[i]`` to ``rows[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray

    @property
    def row_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))


def tokens(data: np.ndarray, bounds: np.ndarray, kind: np.ndarray = WORDS) -> Tokens:
    """Tokens of each row of ``data``, with A to Z lower-cased; tokens never cross rows."""
    inside = np.concatenate(([False], kind[data], [False]))
    edge = inside[1:] != inside[:-1]  # byte i begins a token or follows one
    starts, ends = np.flatnonzero(edge & inside[1:]), np.flatnonzero(edge & inside[:-1])
    cuts = bounds[1:-1]
    cuts = np.unique(cuts[inside[cuts] & inside[cuts + 1]]) if len(cuts) else cuts  # a row ends and the next begins within a run
    if len(cuts):
        starts, ends = np.sort(np.concatenate((starts, cuts))), np.sort(np.concatenate((ends, cuts)))
    return Tokens(span_hashes(_LOWER[data], starts, ends), starts, ends, np.searchsorted(starts, bounds))


def shingles(words: Tokens, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words in each row, and the rows' offsets in them.

    A row with fewer words has one shingle of all its words; a row without words has none.
    """
    n = np.diff(words.rows)
    count = np.where(n >= width, n - width + 1, np.minimum(n, 1))
    offsets = np.concatenate(([0], np.cumsum(count)))
    first = np.arange(offsets[-1]) - np.repeat(offsets[:-1] - words.rows[:-1], count)
    last = np.repeat(words.rows[1:], count)
    total = np.zeros(len(first), np.uint64)
    padded = np.concatenate((words.hashes, np.zeros(width, np.uint64)))
    for k in range(width):
        word = padded[first + k]
        if (n < width).any():
            word = np.where(first + k < last, word, np.uint64(0))
        total = total * np.uint64(_BASE) + word
    return mix(total), offsets


def row_sums(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sum of ``values`` for each row, 0 for rows without any."""
    sums = np.concatenate(([0.0], np.cumsum(values, dtype=np.float64)))
    return sums[rows[1:]] - sums[rows[:-1]]


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of spans one after another: ``starts[0]``, ``starts[0] + 1``, ... for ``lengths[0]`` steps, then the next span's."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)
