"""Words and word hashes of whole Arrow text columns, computed with NumPy.

The functions here run inside ``mapInArrow`` tasks. They cut a column into
chunks of about ``CHUNK_BYTES``, so that a task's memory depends on that size
and on its longest text, not on the size of Spark's Arrow batches.

All word rules used by this package depend on single bytes of UTF-8 text (every
byte of a non-ASCII character is above 0x7F), so a table of 256 entries tells
which bytes belong to words and how they are folded to lower case.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _word_table(separators: bytes, lower: bool = True) -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[65:91] += 32
    if 0 not in separators:
        table[0] = separators[0]  # 0 marks separators, and no byte of a word is folded to one of them
    table[list(separators)] = 0
    return table


#: Words are runs of anything but ASCII white space; A-Z count as a-z.
SPACED = _word_table(bytes([0x20, *range(0x09, 0x0E)]))
#: The same with upper and lower case told apart.
CASED = _word_table(bytes([0x20, *range(0x09, 0x0E)]), lower=False)
#: Words are runs of letters, digits and non-ASCII characters; A-Z count as a-z.
ALPHANUMERIC = _word_table(bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
#: "Words" are whole lines.
LINES = _word_table(b"\n", lower=False)

_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        made = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            made.append(np.multiply.accumulate(steps))
        if size > 8 * CHUNK_BYTES:  # a single very long text: not worth keeping
            return made[0], made[1]
        _powers = (made[0], made[1])
    return _powers


class Words(NamedTuple):
    """Words of consecutive rows of a column."""

    first: int  # the chunk's first row
    bounds: np.ndarray  # row first + i has the words bounds[i]:bounds[i + 1]
    hashes: np.ndarray  # one 64-bit hash for each word
    starts: np.ndarray  # each word's first byte within data
    data: np.ndarray  # the chunk's UTF-8 bytes as they are
    offsets: np.ndarray  # row first + i has the bytes offsets[i]:offsets[i + 1] of data

    def rows(self) -> np.ndarray:
        """Each word's row within the chunk."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, row offsets and bytes of slices of a text column; a null is an empty text."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, offsets[first : last + 1] - offsets[first], data[offsets[first] : offsets[last]]
        first = last


def words(column: pa.Array, table: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[Words]:
    """The words of every row. Equal words have equal hashes wherever they stand."""
    for first, offsets, data in chunks(column, limit):
        yield hashed(first, offsets, data, table)


def hashed(first: int, offsets: np.ndarray, data: np.ndarray, table: np.ndarray) -> Words:
    """The words of one chunk."""
    folded = table[data]
    inside = folded != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    return Words(first, np.searchsorted(starts, offsets), stretch_hashes(folded, starts, inside), starts, data, offsets)


def stretch_hashes(data: np.ndarray, starts: np.ndarray, counted: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit hash of each stretch of bytes that begins at ``starts``; only ``counted`` bytes matter."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    powers, inverses = _powers_up_to(len(data))
    values = _BYTE_VALUES[data]
    values *= powers[: len(data)]
    if counted is not None:
        values *= counted
    return mix(np.add.reduceat(values, starts) * inverses[starts])


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each run of ``size`` words; a row with fewer words, but not none, has one run of all."""
    counts = np.diff(found.bounds)
    n = len(found.hashes)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    rows = found.rows()
    place = np.arange(n) - found.bounds[:-1][rows]
    runs = np.minimum(counts, size)
    total = np.zeros(n, np.uint64)
    for k in range(min(size, n)):
        part = mix(found.hashes[k:] + np.uint64((_BASE * (2 * k + 1)) & _MASK)) if k else mix(found.hashes + np.uint64(_BASE))
        total[: n - k] += np.where(k < runs[rows[: n - k]], part, np.uint64(0))
    kept = place <= counts[rows] - runs[rows]
    return rows[kept], mix(total[kept])
