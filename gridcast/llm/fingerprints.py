"""SimHash fingerprints of word shingles, computed for many texts at once."""

from __future__ import annotations

import numpy as np

from gridcast.llm.textbatch import LOWER, Slice, owner, ranges, words

# The five primes of the XXH64 hash.
P1, P2, P3, P4, P5 = map(np.uint64, (
    11400714785074694791, 14029467366897019727, 1609587929392839161,
    9650029242287828579, 2870177450012600261))


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def _mix(x: np.ndarray) -> np.ndarray:
    return _turn(x * P2, 31) * P1


def xxh64(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, seed: int = 42) -> np.ndarray:
    """XXH64 of the byte ranges of ``data`` that begin at ``starts``."""
    data = np.concatenate([data, np.zeros(8, np.uint8)])
    wide = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    half = np.ndarray((len(data) - 3,), "<u4", data, strides=(1,))
    seed = np.uint64(seed)
    out = np.full(len(starts), seed + P5, dtype=np.uint64)
    at = starts.astype(np.int64)
    with np.errstate(over="ignore"):
        long = np.flatnonzero(sizes >= 32)
        if len(long):
            long = long[np.argsort(-sizes[long], kind="stable")]
            stripes = sizes[long] // 32
            lanes = [np.full(len(long), x, np.uint64) for x in (seed + P1 + P2, seed + P2, seed, seed - P1)]
            for turn in range(int(stripes[0])):
                n = int(np.searchsorted(-stripes, -turn, "left"))
                for k, lane in enumerate(lanes):
                    lane[:n] = _turn(lane[:n] + wide[at[long[:n]] + 32 * turn + 8 * k] * P2, 31) * P1
            h = sum(_turn(lane, bits) for lane, bits in zip(lanes, (1, 7, 12, 18)))
            for lane in lanes:
                h = (h ^ _mix(lane)) * P1 + P4
            out[long] = h
            at[long] += 32 * stripes
        out += sizes.astype(np.uint64)
        rest = sizes % 32
        for turn in range(3):
            i = np.flatnonzero(rest >= 8 * (turn + 1))
            out[i] = _turn(out[i] ^ _mix(wide[at[i]]), 27) * P1 + P4
            at[i] += 8
        rest = rest % 8
        i = np.flatnonzero(rest >= 4)
        out[i] = _turn(out[i] ^ (half[at[i]].astype(np.uint64) * P1), 23) * P2 + P3
        at[i] += 4
        rest = rest % 4
        for turn in range(3):
            i = np.flatnonzero(rest > turn)
            out[i] = _turn(out[i] ^ (data[at[i]].astype(np.uint64) * P5), 11) * P1
            at[i] += 1
        out = (out ^ (out >> np.uint64(33))) * P2
        out = (out ^ (out >> np.uint64(29))) * P3
        return out ^ (out >> np.uint64(32))


def shingle_ranges(part: Slice, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case words joined by single spaces, and the word shingles in them.

    Returns the joined bytes, the start and size of every shingle, and the first
    shingle of each document.  A document with fewer words than ``length`` has
    one shingle of all its words; one without words has none.
    """
    found = words(part)
    sizes = found.ends - found.starts
    joined = LOWER[part.data[np.minimum(ranges(found.starts, sizes + 1), len(part.data) - 1)]] \
        if len(sizes) else np.zeros(0, np.uint8)
    ends = np.cumsum(sizes + 1) - 1
    joined[ends] = 0x20
    begins = ends - sizes
    n_words = np.diff(found.first)
    counts = np.where(n_words >= length, n_words - length + 1, np.minimum(n_words, 1))
    heads = ranges(found.first[:-1], counts)
    lasts = heads + np.repeat(np.minimum(n_words, length), counts) - 1
    return joined, begins[heads], ends[lasts] - begins[heads], np.concatenate([[0], np.cumsum(counts)])


def simhash(hashes: np.ndarray, first: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
    """64-bit fingerprints: a bit is 1 where over half of a group's (weighted)
    hashes have it.  A group without hashes has fingerprint zero."""
    out = np.zeros(len(first) - 1, dtype=np.uint64)
    full = np.flatnonzero(np.diff(first))
    if not len(full):
        return out
    bits = np.unpackbits(np.ascontiguousarray(hashes, "<u8").view(np.uint8).reshape(-1, 8),
                         axis=1, bitorder="little")
    if weights is None:
        total = np.diff(first)[full]
        ones = np.add.reduceat(bits, first[:-1][full], axis=0, dtype=np.int64)
    else:
        total = np.add.reduceat(weights, first[:-1][full])
        ones = np.add.reduceat(bits * weights[:, None], first[:-1][full], axis=0)
    out[full] = np.packbits(2 * ones > total[:, None], axis=1, bitorder="little").view("<u8")[:, 0]
    return out


def text_fingerprints(part: Slice, length: int) -> np.ndarray:
    """Fingerprints of the ``length``-word shingles of each text, repeats included."""
    joined, starts, sizes, first = shingle_ranges(part, length)
    return simhash(xxh64(joined, starts, sizes), first)


__all__ = ["owner", "shingle_ranges", "simhash", "text_fingerprints", "xxh64"]
