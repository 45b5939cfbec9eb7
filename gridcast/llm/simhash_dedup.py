"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Two documents are linked if their fingerprints differ in at most ``max_bits``
bits, and groups are what links connect.  A fingerprint is cut into segments.
Whenever two fingerprints are that close, one of their segments is within a
small distance, so looking up every value in a small Hamming ball around each
segment finds all links; the whole distance is then checked.

Documents with equal fingerprints are one entry of the index.  A segment value
that more entries share than ``crowded`` is linked in blocks of bounded size,
each of which returns a spanning forest instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.components import connected_components
from gridcast.llm.fingerprints import text_fingerprints
from gridcast.llm.textbatch import slices
from gridcast.runtime import cut_lineage

SEGMENTS = 3


def fingerprints(docs: DataFrame, length: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (as a signed 64-bit integer) of every whole text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, part.n),
                     pa.array(text_fingerprints(part, length).view(np.int64))],
                    names=["doc_id", "fingerprint"])

    return (docs.select(docs[id_col].cast("bigint").alias("doc_id"), docs[text_col].alias("text"))
            .mapInArrow(run, "doc_id long, fingerprint long"))


def _segments(max_bits: int) -> list[tuple[int, int, list[int]]]:
    """First bit, width and difference masks to look up, for each segment.

    With ``max_bits = SEGMENTS * a + b``, two fingerprints that close are within
    ``a`` bits in one of the first ``b + 1`` segments or within ``a - 1`` in
    another.
    """
    a, b = divmod(max_bits, SEGMENTS)
    cuts = [64 * k // SEGMENTS for k in range(SEGMENTS + 1)]
    return [(low, high - low,
             [sum(1 << i for i in bits) for n in range(radius + 1)
              for bits in combinations(range(high - low), n)])
            for k, (low, high) in enumerate(zip(cuts, cuts[1:]))
            if (radius := a if k <= b else a - 1) >= 0]


def _lookups(entries: DataFrame, max_bits: int) -> DataFrame:
    """Every table key an entry looks up; ``own`` marks the keys it is stored under.

    Of two different segment values, only the smaller looks up the larger.
    """
    keys = []
    for number, (low, width, masks) in enumerate(_segments(max_bits)):
        value = F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << width) - 1))
        near = F.filter(F.transform(F.lit(masks).cast("array<bigint>"), lambda m: value.bitwiseXOR(m)),
                        lambda x: x >= value)
        keys.append(F.transform(near, lambda x: F.struct(
            (x + F.lit(number << 40)).alias("key"), (x == value).alias("own"))))
    return entries.select("node", "fingerprint", F.inline(F.concat(*keys)))


def _spanning_links(found: pa.Table, max_bits: int) -> pa.Table:
    """Links that connect what the close pairs of one block connect."""
    fingerprint = found["fingerprint"].to_numpy().view(np.uint64)
    node, left = found["node"].to_numpy(), np.arange(len(found))
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(fingerprint[left] ^ fingerprint[at]) <= max_bits
            a.append(np.full(int(near.sum()), node[at]))
            b.append(node[left[near]])
            queue.extend(left[near])
            left = left[~near]
    return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})


def close_links(entries: DataFrame, max_bits: int, crowded: int = 2000) -> DataFrame:
    """Links ``a``, ``b`` that connect all entries (``node``, ``fingerprint``) within
    ``max_bits`` bits of each other."""
    lookups = _lookups(entries, max_bits)
    table = lookups.where("own").select("key", F.col("node").alias("b"), F.col("fingerprint").alias("other"))
    full = cut_lineage(table.groupBy("key").count().where(F.col("count") > crowded))
    blocks = None
    if not full.isEmpty():
        members = lookups.join(full, "key").withColumn(
            "blocks", F.ceil(F.col("count") / crowded).cast("int"))
        members = members.withColumn(
            "block", F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int"))
        pairs = members.select(
            "key", "node", "fingerprint", "block",
            F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("with"))
        blocks = (pairs.groupBy("key", F.least("block", "with").alias("i"),
                                F.greatest("block", "with").alias("j"))
                  .applyInArrow(lambda found: _spanning_links(found, max_bits), "a long, b long"))
        lookups, table = lookups.join(full, "key", "left_anti"), table.join(full, "key", "left_anti")
    links = (lookups.join(table, "key")
             .where((F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= max_bits)
                    & (~F.col("own") | (F.col("node") < F.col("b"))))
             .select(F.col("node").alias("a"), "b"))
    return links if blocks is None else links.unionByName(blocks)


def near_duplicates(docs: DataFrame, length: int = 4, max_bits: int = 4, crowded: int = 2000,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` that links reach.  Fingerprints are
    over all ``length``-word shingles of the lower-cased text, repeats included;
    texts without words, null ones too, have fingerprint zero and link like any
    other.  Rows that share a ``doc_id`` count as one document.  A row without an
    id gets the component of the documents with its fingerprint, or null.
    """
    prints = cut_lineage(fingerprints(docs, length, id_col, text_col))
    entries = cut_lineage(prints.where("doc_id is not null").groupBy("fingerprint")
                          .agg(F.min("doc_id").alias("node"), F.max("doc_id").alias("last")))
    shared = prints.where("doc_id is not null").groupBy("doc_id").agg(
        F.min("fingerprint").alias("one"), F.max("fingerprint").alias("two")).where("one <> two")
    links = close_links(entries.select("fingerprint", "node"), max_bits, crowded)
    if not shared.isEmpty():  # one document with several texts connects their fingerprints
        rows = prints.join(shared.select("doc_id"), "doc_id").join(entries, "fingerprint")
        links = links.unionByName(rows.select(F.col("doc_id").alias("a"), F.col("node").alias("b")))
    groups = connected_components(links)
    known = entries.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(known, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, length: int, max_bits: int) -> DataFrame:
    """The documents without their near duplicates: of each group, the smallest id stays.

    Of rows with that same id, one stays; rows without an id stay.
    """
    found = cut_lineage(near_duplicates(docs, length, max_bits))
    dropped = found.where("doc_id <> component_id").select("doc_id").distinct()
    kept = docs.join(dropped, "doc_id", "left_anti")
    again = found.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1")
    if again.isEmpty():
        return kept
    repeated = kept.join(again.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(again, "doc_id", "left_anti").unionByName(repeated)
