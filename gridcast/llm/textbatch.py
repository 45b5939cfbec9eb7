"""Arrow text columns as flat UTF-8 byte arrays with document offsets.

Operators work on slices of a batch that hold a bounded number of bytes, so a
task's memory follows the slice size (or its longest single text), not the
partition.  A null text is an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Word separators: space and the bytes from tab to carriage return.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# Everything but ASCII letters and the bytes of other characters.
NOT_LETTER = np.ones(256, dtype=bool)
NOT_LETTER[65:91] = NOT_LETTER[97:123] = NOT_LETTER[128:] = False

# Upper-case ASCII letters to lower case; every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Slice(NamedTuple):
    """Some consecutive texts: document i is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def n(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """Byte ranges of the words of a slice; document i has words first[i]:first[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def slices(texts: pa.Array, max_bytes: int = 1 << 20, max_texts: int = 1 << 20) -> Iterator[Slice]:
    """Cut a text column into slices of at most ``max_bytes``, or one longer text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1
        end = min(max(end, row + 1), row + max_texts, len(texts))
        part = offsets[row:end + 1]
        yield Slice(row, data[part[0]:part[-1]], part - part[0])
        row = end


def words(part: Slice, separators: np.ndarray = IS_SPACE) -> Words:
    """Maximal runs of bytes that are not word separators, within each document."""
    solid = ~separators[part.data]
    edge = np.zeros(len(solid) + 1, dtype=bool)
    edge[part.offsets] = True
    before = np.empty_like(solid)
    before[:1] = False
    before[1:] = solid[:-1]
    after = np.empty_like(solid)
    after[-1:] = False
    after[:-1] = solid[1:]
    starts = np.flatnonzero(solid & (~before | edge[:-1]))
    ends = np.flatnonzero(solid & (~after | edge[1:])) + 1
    return Words(starts, ends, np.searchsorted(starts, part.offsets))


def byte_strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The given byte ranges as an Arrow binary array."""
    sizes = ends - starts
    return packed_strings(data[ranges(starts, sizes)], sizes)


def packed_strings(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Byte strings that lie end to end, as an Arrow binary array without a copy."""
    offsets = np.zeros(len(sizes) + 1, dtype=np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return pa.Array.from_buffers(pa.large_binary(), len(sizes),
                                 [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenation of ``arange(start, start + size)`` for every pair."""
    total = int(sizes.sum())
    if not total:
        return np.zeros(0, dtype=np.int64)
    ends = np.cumsum(sizes)
    return np.arange(total) + np.repeat(starts - (ends - sizes), sizes)


def owner(first: np.ndarray) -> np.ndarray:
    """Document number of every item, given each document's first item."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of each document's items; zero for documents without any."""
    total = np.zeros(len(values) + 1, dtype=np.int64 if values.dtype.kind in "biu" else np.float64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]
