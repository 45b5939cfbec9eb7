"""Documents that contain benchmark items, exactly or nearly.

A document is compared with an item through its windows of the item's size, at every
place.  A similar window holds at least that share of the item's size in shingles of
benchmark items of that size, so windows with fewer are passed over; this loses nothing.
The SimHash fingerprints of the others are looked up in a multi-index: the 64 bits
are cut into blocks, and an item lies in each block's table under every value within a
few bits of its own, so that all fingerprints within the radius meet in some block.
Candidates are then compared exactly, by the weighted overlap of their shingles.

The items are broadcast in blocks of bounded size, with one pass over the
documents for each block.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.fingerprints import shingle_ranges, simhash, xxh64
from gridcast.llm.textbatch import Slice, owner, ranges, slices

LENGTH = 5
ITEM_BYTES = 16 << 20
BLOCK_BITS = 8
AREA = 1 << 14  # shingles whose windows are compared at a time


class ItemIndex:
    """Shingles and fingerprints of some benchmark items, by the items' size in shingles."""

    def __init__(self, ids: list, texts: list[str | None], max_bits: int):
        part = next(slices(pa.array(texts, pa.string()), 1 << 62), None)
        self.ids, self.max_bits = ids, max_bits
        joined, starts, sizes, first = shingle_ranges(part, LENGTH)
        hashes, size = xxh64(joined, starts, sizes), np.diff(first)
        text = joined.tobytes()
        self.shingles = [Counter(text[starts[k]:starts[k] + sizes[k]] for k in range(a, b))
                         for a, b in zip(first[:-1], first[1:])]
        self.prints = simhash(hashes, first)
        # Every shingle once for each size of the items that have it.
        pairs = np.unique(np.rec.fromarrays([hashes, size[owner(first)]], names="hash,size"))
        self.hashes, self.sizes = pairs["hash"].copy(), pairs["size"].copy()
        filled = np.flatnonzero(size)
        self.tables = []
        # Differing in more bits than allowed in every block is differing in over max_bits.
        radius, wider = divmod(max_bits + 1, 64 // BLOCK_BITS)
        for block in range(64 // BLOCK_BITS):
            near = ball(min(radius - 1 + (block < wider), BLOCK_BITS))
            value = self.block(self.prints[filled], block)[:, None] ^ near
            key = (size[filled][:, None] << BLOCK_BITS | value).ravel()
            order = np.argsort(key, kind="stable")
            self.tables.append((key[order], np.repeat(filled, len(near))[order].astype(np.int32)))

    @staticmethod
    def block(prints: np.ndarray, number: int) -> np.ndarray:
        return (prints >> np.uint64(BLOCK_BITS * number)).astype(np.int64) & ((1 << BLOCK_BITS) - 1)

    def within(self, prints: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of an item of the given size and a fingerprint within the radius, by item."""
        found = []
        for number, (keys, items) in enumerate(self.tables):
            key = size << BLOCK_BITS | self.block(prints, number)
            begin = np.searchsorted(keys, key)
            n = np.searchsorted(keys, key, "right") - begin
            window, item = np.repeat(np.arange(len(prints)), n), items[ranges(begin, n)].astype(np.int64)
            near = np.bitwise_count(prints[window] ^ self.prints[item]) <= self.max_bits
            found.append(item[near] * len(prints) + window[near])
        return np.divmod(np.unique(np.concatenate(found)), len(prints))


def ball(radius: int) -> np.ndarray:
    """The values of one block with at most ``radius`` bits set."""
    return np.array([sum(1 << b for b in bits) for n in range(radius + 1)
                     for bits in combinations(range(BLOCK_BITS), n)], dtype=np.int64)


def windows(hits: np.ndarray, doc: np.ndarray, size: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Document and start of every window of ``size`` shingles with at least ``least`` hits.

    ``hits`` are ascending places and ``doc`` their documents.  A start may lie before
    the document's first shingle: such a window is cut off there.
    """
    if len(hits) < least:
        return hits[:0], hits[:0]
    head, last = hits[:len(hits) - least + 1], hits[least - 1:]
    own = doc[:len(head)]
    good = (own == doc[least - 1:]) & (last - head < size)
    head, low, own = head[good], last[good] - size + 1, own[good]
    # Leave out the starts that the hit before has given.
    again = own[1:] == own[:-1]
    low[1:][again] = np.maximum(low[1:], head[:-1] + 1)[again]
    return np.repeat(own, head - low + 1), ranges(low, head - low + 1)


def similarities(shingle, low: np.ndarray, high: np.ndarray, item: Counter) -> Iterator[float]:
    """Weighted similarity of an item and each of some windows, whose ends never step back:
    shared over joint shingles, each as often as it occurs.  ``shingle`` gives one by its place."""
    own, shared, total, begin, end = Counter(), 0, item.total(), 0, 0
    for a, b in zip(low.tolist(), high.tolist()):
        if a >= end:
            own.clear()
            shared, begin, end = 0, a, a
        for k in range(end, b):
            word = shingle(k)
            if word in item:
                own[word] += 1
                shared += own[word] <= item[word]
        for k in range(begin, a):
            word = shingle(k)
            if word in item:
                shared -= own[word] <= item[word]
                own[word] -= 1
        begin, end = a, b
        yield shared / (b - a + total - shared)


def matches(part: Slice, index: ItemIndex, min_similarity: float) -> list[tuple[int, int, float, int, int]]:
    """Text, item, similarity, first word and number of words of every similar pair's best window."""
    joined, starts, sizes, first = shingle_ranges(part, LENGTH)
    hashes = xxh64(joined, starts, sizes)
    begin = np.searchsorted(index.hashes, hashes)
    hit = np.flatnonzero(index.hashes[np.minimum(begin, len(index.hashes) - 1)] == hashes)
    n = np.searchsorted(index.hashes, hashes[hit], "right") - begin[hit]
    place, size = np.repeat(hit, n), index.sizes[ranges(begin[hit], n)]
    order = np.argsort(size, kind="stable")
    place, size = place[order], size[order]
    shingle = lambda k: joined[starts[k]:starts[k] + sizes[k]].tobytes()
    best: dict[tuple[int, int], tuple[float, int, int]] = {}
    cuts = np.flatnonzero(np.diff(size, prepend=-1, append=-1)) if len(size) else [0]
    for a, b in zip(cuts[:-1], cuts[1:]):
        length, hits = int(size[a]), place[a:b]
        doc, start = windows(hits, np.searchsorted(first, hits, "right") - 1, length,
                             math.ceil(min_similarity * length - 1e-9))
        low, high = np.maximum(start, first[doc]), np.minimum(start + length, first[doc + 1])
        areas = np.flatnonzero(np.diff(low // AREA, prepend=-1, append=-1)) if len(low) else [0]
        for c, d in zip(areas[:-1], areas[1:]):
            for item, window in grouped(*index.within(window_prints(hashes, low[c:d], high[c:d]), length)):
                window = window + c
                for w, similarity in zip(window.tolist(), similarities(
                        shingle, low[window], high[window], index.shingles[item])):
                    pair = int(doc[w]), item
                    if similarity >= min_similarity and similarity > best.get(pair, (0,))[0]:
                        best[pair] = similarity, int(low[w] - first[doc[w]]), int(high[w] - low[w]) + LENGTH - 1
    return [(*pair, *found) for pair, found in best.items()]


def window_prints(hashes: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Fingerprints of windows that lie close together, from running counts of set bits."""
    base = int(low[0])
    area = np.ascontiguousarray(hashes[base:int(high.max())], "<u8").view(np.uint8).reshape(-1, 8)
    ones = np.zeros((len(area) + 1, 64), dtype=np.int32)
    np.cumsum(np.unpackbits(area, axis=1, bitorder="little"), axis=0, out=ones[1:])
    over = 2 * (ones[high - base] - ones[low - base]) > (high - low)[:, None]
    return np.packbits(over, axis=1, bitorder="little").view("<u8")[:, 0]


def grouped(item: np.ndarray, window: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The windows of each item."""
    cuts = np.flatnonzero(np.diff(item, prepend=-1, append=-1))
    for a, b in zip(cuts[:-1], cuts[1:]):
        yield int(item[a]), window[a:b]


def item_blocks(items: DataFrame, max_bits: int) -> Iterator[Broadcast]:
    """Indexes of the benchmark items, each over a bounded number of bytes."""
    items = items.select(F.col("item_id").cast("bigint").alias("item_id"), "text").where(r"text rlike '\\S'")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // ITEM_BYTES)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        rows.sort(key=lambda r: (r["item_id"] is None, r["item_id"], r["text"]))
        if rows:
            yield items.sparkSession.sparkContext.broadcast(
                ItemIndex([r["item_id"] for r in rows], [r["text"] for r in rows], max_bits))


def drop_leaks(docs: DataFrame, items: DataFrame, min_similarity: float = 0.8, max_bits: int = 20,
               text_col: str = "text") -> DataFrame:
    """The documents, whole rows, that contain no benchmark item (see ``find_leaks``)."""
    for shared in item_blocks(items, max_bits):
        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch.column(text_col)):
                    clean = np.ones(part.n, dtype=bool)
                    clean[[m[0] for m in matches(part, shared.value, min_similarity)]] = False
                    yield batch.slice(part.first, part.n).filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def find_leaks(docs: DataFrame, items: DataFrame, min_similarity: float = 0.8, max_bits: int = 20,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``item_id``, ``similarity``, ``first_word`` and ``n_words`` of every
    benchmark item that a document contains, at its most similar window.

    Whole texts are searched.  A text or item of fewer than five words is one shingle,
    so such an item matches only a text that consists of it.  At the ends of a text a
    window may hold only part of an item.  Null and empty texts and items match nothing.  ``items`` has ``item_id`` and ``text``.
    """
    texts = docs.select(docs[id_col].cast("bigint").alias("doc_id"), docs[text_col].alias("text"))
    schema = "doc_id long, item_id long, similarity double, first_word long, n_words long"
    found = docs.sparkSession.createDataFrame([], schema)
    for shared in item_blocks(items, max_bits):
        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column(0)
                for part in slices(batch.column(1)):
                    rows = matches(part, shared.value, min_similarity)
                    if rows:
                        doc, item, similarity, word, n = zip(*rows)
                        yield pa.RecordBatch.from_arrays(
                            [ids.take(pa.array([part.first + d for d in doc])),
                             pa.array([shared.value.ids[i] for i in item], pa.int64()),
                             pa.array(similarity), pa.array(word, pa.int64()), pa.array(n, pa.int64())],
                            names=["doc_id", "item_id", "similarity", "first_word", "n_words"])

        found = found.unionByName(texts.mapInArrow(run, schema))
    best = F.max_by(F.struct("similarity", "first_word", "n_words"),
                    F.struct("similarity", -F.col("first_word"), -F.col("n_words")))
    return found.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")
