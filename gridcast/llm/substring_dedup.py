"""Removal of passages that an earlier document already has, to the byte.

A byte goes if a 50-byte string that covers it also starts in a document with a
smaller id.  Sorting every suffix of a corpus would be wasteful, since most
strings occur once, so strings first meet by an anchor: the 20-byte window in them
with the least hash.  Equal strings have equal anchors.

1. Texts are packed into chunks of a few megabytes.
2. The anchors of all chunks are compared by hash; most belong to one document.
3. For anchors that several documents share, the surrounding text is gathered.
   Within a chunk, equal surroundings are sent once, with the smallest id.
4. The strings at each shared anchor are suffix-sorted and equal ones found.
5. The strings that an earlier document has are cut out of the chunks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import hashlib
import uuid

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.suffix_sort import SuffixSorter
from gridcast.llm.textbatch import byte_strings, owner, packed_strings, ranges, slices
from gridcast.runtime import fresh_path

SIZE = 50
ANCHOR = 20
REACH = SIZE - ANCHOR + 1  # anchor places within a string
CHUNK_BYTES = 4 << 20
SHARD_BYTES = 16 << 20
SORT_STRINGS = 1 << 18  # sorted at a time
HASH_BITS = 40
GATHERED = 16  # parts of a chunk's surroundings in memory one after another
NO_ID = np.iinfo(np.int64).max

CHUNKS = "part long, chunk long, ids binary, offsets binary, text binary"


class Runs(NamedTuple):
    """Neighbouring strings with the same anchor: they start at first to last."""

    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    hash: np.ndarray
    doc: np.ndarray


def anchor_runs(data: np.ndarray, offsets: np.ndarray) -> Runs:
    """The strings of all documents, by anchor (the leftmost of equal ones)."""
    n = len(data) - SIZE + 1
    if n <= 0:
        return Runs(*[np.zeros(0, np.int64)] * 5)
    found = []
    for begin in range(0, n, 1 << 16):  # positions in memory at a time
        end = min(begin + (1 << 16), n)
        part = data[begin:end + SIZE - 1].astype(np.uint64)
        with np.errstate(over="ignore"):
            # Hash of the 20 bytes from each position, doubling the length.
            code = (part + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            code ^= code >> np.uint64(29)
            two = code[:-1] * np.uint64(0xBF58476D1CE4E5B9) + code[1:]
            four = two[:-2] * np.uint64(0x94D049BB133111EB) + two[2:]
            eight = four[:-4] * np.uint64(0xD6E8FEB86659FD93) + four[4:]
            sixteen = eight[:-8] * np.uint64(0xA0761D6478BD642F) + eight[8:]
            h = sixteen[:-4] * np.uint64(0xE7037ED1A0B428DB) + four[16:]
            h ^= h >> np.uint64(32)
            h *= np.uint64(0x9E3779B97F4A7C15)
        # Hash above, place below: the least key is the leftmost least hash.
        key = (h >> np.uint64(64 - HASH_BITS) << np.uint64(64 - HASH_BITS)) | np.arange(len(h), dtype=np.uint64)
        least, have = key, 1
        while have < REACH:
            step = min(have, REACH - have)
            least = np.minimum(least[:-step], least[step:])
            have += step
        place = (least & np.uint64((1 << (64 - HASH_BITS)) - 1)).astype(np.int64) + begin
        found.append((place, (least >> np.uint64(64 - HASH_BITS)).astype(np.int64)))
    place, value = (np.concatenate(x) for x in zip(*found))
    # The least of many hashes is a small number: spread them again, or they share few shards.
    value = (value.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) & np.uint64((1 << HASH_BITS) - 1)).astype(np.int64)
    doc = owner(offsets)
    inside = doc[:n] == doc[SIZE - 1:]
    new = np.ones(n, dtype=bool)
    new[1:] = (place[1:] != place[:-1]) | ~inside[:-1]
    first = np.flatnonzero(new & inside)
    stop = np.flatnonzero(np.append((new | ~inside)[1:], True) & inside)
    return Runs(first, stop, place[first], value[first], doc[first])


def _by_anchor(runs: Runs) -> tuple[Runs, np.ndarray, np.ndarray]:
    """The runs in order of their anchors' hashes, the different hashes, and each run's number among them."""
    order = np.argsort(runs.hash, kind="stable")
    runs = Runs(*[x[order] for x in runs])
    new = np.diff(runs.hash, prepend=-1) != 0
    return runs, runs.hash[new], np.cumsum(new) - 1


def _squeeze(values: np.ndarray) -> bytes:
    """The array's bytes, compressed, behind their number."""
    return values.nbytes.to_bytes(8, "little") + pa.compress(values.tobytes(), "zstd", asbytes=True)


def _expand(squeezed: bytes, dtype: str) -> np.ndarray:
    size = int.from_bytes(squeezed[:8], "little")
    return np.frombuffer(pa.decompress(squeezed[8:], size, "zstd", asbytes=True) if size else b"", dtype)


def _unpack(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    offsets = np.frombuffer(row["offsets"], np.int64)
    text = pa.decompress(row["text"], int(offsets[-1]), "zstd", asbytes=True) if offsets[-1] else b""
    return np.frombuffer(row["ids"], np.int64), offsets, np.frombuffer(text, np.uint8)


def _pack_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    task, number = TaskContext.get().partitionId(), 0
    for batch in batches:
        ids = batch.column(0).fill_null(int(NO_ID)).to_numpy()
        for part in slices(batch.column(1), CHUNK_BYTES):
            yield pa.RecordBatch.from_pydict({
                "part": [task], "chunk": [(task << 32) + number], "ids": [ids[part.first:part.first + part.n].tobytes()],
                "offsets": [part.offsets.astype(np.int64).tobytes()],
                "text": [pa.compress(part.data.tobytes(), "zstd", asbytes=True)]})
            number += 1


def _shard_parts(values: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard's range begins among sorted hashes."""
    return np.searchsorted(values, -(-(np.arange(shards + 1) << HASH_BITS) // shards))


def _anchor_lists(shards: int):
    """Each chunk's different anchors, by shard, and whether two of its documents have them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            ids, offsets, data = _unpack(row)
            runs, values, which = _by_anchor(anchor_runs(data, offsets))
            least, most = np.full(len(values), len(ids)), np.full(len(values), -1)
            np.minimum.at(least, which, runs.doc)
            np.maximum.at(most, which, runs.doc)
            cut = _shard_parts(values, shards)
            full = np.flatnonzero(np.diff(cut))
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array(full), "chunk": pa.array(np.full(len(full), row["chunk"])),
                "anchors": pa.array([(values[cut[s]:cut[s + 1]] & 0xFFFFFFFF).astype("<u4").tobytes() for s in full],
                                    pa.binary()),
                "twice": pa.array([np.packbits((least < most)[cut[s]:cut[s + 1]]).tobytes() for s in full],
                                  pa.binary())})
    return run


def _shared_anchors(found: pa.Table) -> pa.Table:
    """For each chunk of a shard, which of its anchors other documents have too."""
    lists = [np.frombuffer(x, "<u4") for x in found["anchors"].to_pylist()]
    _, which, times = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
    shared, at, out = times[which] > 1, 0, []
    for own, twice in zip(lists, found["twice"].to_pylist()):
        twice = np.unpackbits(np.frombuffer(twice, np.uint8))[:len(own)].astype(bool)
        out.append(np.packbits(shared[at:at + len(own)] | twice).tobytes())
        at += len(own)
    return pa.table({"chunk": found["chunk"], "shard": found["shard"], "shared": pa.array(out, pa.binary())})


SURROUNDINGS = ("shard long, chunk long, text binary, sizes binary, anchors binary, places binary, "
                "ids binary, which binary, starts binary, cut binary")


def _surroundings(shards: int):
    """The text around each chunk's shared anchors, by shard.

    ``which`` and ``starts`` say where the chunk has each string of the document with the
    smallest id; other documents' occurrences are cut out at once.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            ids, offsets, data = _unpack(row)
            runs, values, which = _by_anchor(anchor_runs(data, offsets))
            cut = _shard_parts(values, shards)
            shared = np.zeros(len(values), dtype=bool)
            for part in row["lists"]:
                a, b = cut[part["shard"]], cut[part["shard"] + 1]
                shared[a:b] = np.unpackbits(np.frombuffer(part["shared"], np.uint8))[:b - a]
            runs = Runs(*[x[shared[which]] for x in runs])
            cut = _shard_parts(runs.hash, shards)
            for some in np.array_split(np.arange(shards), min(shards, GATHERED)):
                own = slice(cut[some[0]], cut[some[-1] + 1])
                if own.start < own.stop:
                    yield _shard_rows(some, shards, row["chunk"], data, ids, Runs(*[x[own] for x in runs]))
    return run


def _shard_rows(some: np.ndarray, shards: int, chunk: int, data: np.ndarray, ids: np.ndarray, runs: Runs) -> pa.RecordBatch:
    """The rows of neighbouring shards, made together: large tables have many shards, each with little of a chunk."""
    coded = byte_strings(data, runs.first, runs.last + SIZE).dictionary_encode()
    which, n = coded.indices.to_numpy(), len(coded.dictionary)
    least = np.full(n, NO_ID)
    np.minimum.at(least, which, ids[runs.doc])
    example = np.zeros(n, dtype=np.int64)
    example[which] = np.arange(len(which))
    own = ids[runs.doc] == least[which]
    sizes = (runs.last - runs.first + SIZE)[example]
    text = data[ranges(runs.first[example], sizes)]
    late = np.column_stack([runs.first, runs.last + SIZE])[~own]
    # Runs come by hash and strings in the order of their first runs, so a shard's lie together.
    by_string, by_own, by_late = (_shard_parts(h, shards)[some[0]:some[-1] + 2]
                                  for h in (runs.hash[example], runs.hash[own], runs.hash[~own]))
    by_byte = np.append(0, np.cumsum(sizes))[by_string]
    which = which[own] - np.repeat(by_string[:-1], np.diff(by_own))
    columns = {"text": (text, by_byte), "sizes": (sizes.astype("<i4"), by_string), "anchors": (runs.hash[example], by_string),
               "places": ((runs.anchor - runs.first)[example].astype("<i4"), by_string), "ids": (least, by_string),
               "which": (which.astype("<i4"), by_own), "starts": (runs.first[own].astype("<i4"), by_own),
               "cut": (late.astype("<i4"), by_late)}
    full = np.flatnonzero(np.diff(by_string))
    return pa.RecordBatch.from_pydict(
        {"shard": pa.array(some[full]), "chunk": pa.array(np.full(len(full), chunk))}
        | {name: pa.array([_squeeze(values[at[s]:at[s + 1]]) for s in full], pa.binary())
           for name, (values, at) in columns.items()})


def _batches(texts: np.ndarray, anchor: np.ndarray, n_strings: np.ndarray) -> Iterator[np.ndarray]:
    """Cut texts, sorted by anchor, into batches of whole anchors and a bounded number of strings."""
    if len(texts):
        batch = np.cumsum(n_strings[texts]) // SORT_STRINGS
        heads = np.flatnonzero(np.diff(anchor[texts], prepend=-1))
        new = heads[np.flatnonzero(np.diff(batch[heads], prepend=-1))]
        yield from np.split(texts, new[1:])


def _repeated_ranges(found: pa.Table) -> pa.Table:
    """Byte ranges of each chunk of a shard that an earlier document has."""
    def joined(name: str, dtype: str) -> list[np.ndarray]:
        return [_expand(x, dtype) for x in found[name].to_pylist()]

    text = np.concatenate(joined("text", "u1"))
    per_chunk = joined("sizes", "<i4")
    sizes = np.concatenate(per_chunk).astype(np.int64)
    ids = np.concatenate(joined("ids", "<i8"))
    begins = np.cumsum(sizes) - sizes
    # Equal surroundings first: all but the earliest document's go whole.
    coded = packed_strings(text, sizes).dictionary_encode().indices.to_numpy()
    least = np.full(int(coded.max(initial=-1)) + 1, NO_ID)
    np.minimum.at(least, coded, ids)
    example = np.zeros(len(least), dtype=np.int64)
    by_age = np.argsort(ids, kind="stable")[::-1]
    example[coded[by_age]] = by_age  # the earliest document's stays
    # The rest is settled string by string, among different surroundings of one anchor.
    anchor = np.unique(np.concatenate(joined("anchors", "<i8"))[example], return_inverse=True)[1]
    several = np.flatnonzero(np.bincount(anchor)[anchor] > 1) if len(anchor) else np.zeros(0, np.int64)
    several = several[np.argsort(anchor[several], kind="stable")]
    places = np.concatenate(joined("places", "<i4"))
    repeated = np.zeros(len(text) + 1, dtype=np.int8)  # +1 and -1 at the ends of repeated strings
    for some in _batches(several, anchor, sizes[example] - SIZE + 1):
        entry = example[some]
        sorter = SuffixSorter(text[ranges(begins[entry], sizes[entry])], SIZE)
        n, place, head = sizes[entry] - SIZE + 1, places[entry].astype(np.int64), np.cumsum(sizes[entry]) - sizes[entry]
        # Strings are only equal with the anchor at the same place in them, so a frequent
        # anchor's strings are settled for a few such places at a time.
        step = max(1, REACH * SORT_STRINGS // max(int(n.sum()), SORT_STRINGS))
        for low in range(0, REACH, step):
            first = np.maximum(place - low - step + 1, 0)
            count = np.maximum(np.minimum(place - low + 1, n) - first, 0)
            inner, source = ranges(first, count), np.repeat(np.arange(len(some)), count)
            if not len(source):
                continue
            classes = sorter.classes(head[source] + inner, anchor[some][source] * REACH + place[source] - inner)
            earliest = np.full(int(classes.max()) + 1, NO_ID)
            np.minimum.at(earliest, classes, least[some][source])
            late = (begins[entry][source] + inner)[earliest[classes] < least[some][source]]
            np.add.at(repeated, late, 1)
            np.add.at(repeated, late + SIZE, -1)
    whole = ids > least[coded]
    repeated[begins[whole]] += 1
    repeated[begins[whole] + sizes[whole]] -= 1
    covered = np.cumsum(repeated, dtype=np.int8)[:-1] > 0  # at most SIZE + 1 at a byte
    # Covered ranges of every string, then of every place where a chunk has it.
    head = np.zeros(len(text) + 1, dtype=bool)
    head[begins] = True
    head[-1] = True
    low = np.flatnonzero(covered & (head[:-1] | ~np.append(False, covered[:-1])))
    high = np.flatnonzero(covered & (head[1:] | ~np.append(covered[1:], False))) + 1
    bounds = np.searchsorted(low, np.append(begins, len(text)))
    out, first = [], 0
    for own, which, starts, cut in zip(per_chunk, joined("which", "<i4"), joined("starts", "<i4"), joined("cut", "<i4")):
        entry = first + which.astype(np.int64)
        source = np.where(whole[entry], entry, example[coded[entry]])
        n = bounds[source + 1] - bounds[source]
        part, move = ranges(bounds[source], n), np.repeat(starts - begins[source], n)
        spans = np.column_stack([low[part] + move, high[part] + move])
        out.append(_squeeze(np.concatenate([spans.astype("<i4").reshape(-1), cut])))
        first += len(own)
    return pa.table({"chunk": found["chunk"], "cut": pa.array(out, pa.binary())})


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in (r for batch in batches for r in batch.to_pylist()):
        ids, offsets, data = _unpack(row)
        edge = np.zeros(len(data) + 1, dtype=np.int64)
        for part in row["lists"] or []:
            spans = _expand(part["cut"], "<i4").reshape(-1, 2)
            np.add.at(edge, spans[:, 0], 1)
            np.add.at(edge, spans[:, 1], -1)
        gone = np.cumsum(edge)[:-1] > 0
        starts = gone.copy()
        starts[1:] &= ~gone[:-1]
        starts[offsets[:-1][offsets[:-1] < len(data)]] |= gone[offsets[:-1][offsets[:-1] < len(data)]]
        removed, spans = np.append(0, np.cumsum(gone)), np.append(0, np.cumsum(starts))
        kept = data[~gone].tobytes()
        bounds = offsets - removed[offsets]
        texts = [kept[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, mask=ids == NO_ID), pa.array(np.diff(offsets)), pa.array(np.diff(removed[offsets])),
             pa.array(np.diff(spans[offsets])), pa.array([hashlib.sha256(t).hexdigest() for t in texts]),
             pa.array(texts, pa.binary())],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What is left of every whole text without the passages of earlier documents.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs),
    ``kept_sha256`` and ``kept`` (the bytes left; a cut may fall inside a
    character).  Matches never cross documents and are judged on the original
    texts.  A null text is empty.  A null id comes after all others, and rows with
    equal ids don't count as earlier than each other.
    """
    chunks = _stored_chunks(docs.select(docs[id_col].cast("bigint").alias("id"), docs[text_col].alias("text")))
    shards = max(1, -(-chunks.count() * CHUNK_BYTES // SHARD_BYTES))
    shared = (chunks.mapInArrow(_anchor_lists(shards), "shard long, chunk long, anchors binary, twice binary")
              .groupBy("shard").applyInArrow(_shared_anchors, "chunk long, shard long, shared binary"))
    cuts = (_with_lists(chunks, shared, "inner").mapInArrow(_surroundings(shards), SURROUNDINGS)
            .groupBy("shard").applyInArrow(_repeated_ranges, "chunk long, cut binary"))
    return _with_lists(chunks, cuts, "left").mapInArrow(
        _cut_out, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def _stored_chunks(texts: DataFrame) -> DataFrame:
    """The packed texts, stored in buckets of whole parts so that joins by part leave them in place."""
    spark = texts.sparkSession
    name = f"text_chunks_{uuid.uuid4().hex}"
    (texts.mapInArrow(_pack_chunks, CHUNKS).write.format("parquet").option("compression", "none")
     .option("path", fresh_path(spark, "text-chunks"))
     .bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "part").saveAsTable(name))
    chunks = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only the name goes: the files lie at a path of their own
    return chunks


def _with_lists(chunks: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Every chunk with its rows of ``found`` as ``lists``; only those are shuffled."""
    lists = (found.groupBy(F.shiftright("chunk", 32).alias("part"))
             .agg(F.collect_list(F.struct(*found.columns)).alias("lists")))
    own = F.filter("lists", lambda x: x["chunk"] == F.col("chunk"))
    return chunks.join(lists.hint("shuffle_hash"), "part", how).withColumn("lists", own)
