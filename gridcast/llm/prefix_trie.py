"""The trie of conversation prefixes: which conversations share their first turns.

A node is a distinct sequence of first turns.  Its members are the conversations
that start with it, so the trie shows what prefix caching can save and where
conversations that began alike part.

Conversations are sorted by their turns, so a node's members stand side by side.
Between neighbours, the length of the common prefix (LCP) is taken.  A sparse
table of range minima over these lengths lets every candidate prefix find how far
its members reach to either side by binary search, apart from all others.

The sorted conversations are cut into blocks of bounded size, wherever the cuts
fall.  Only prefixes of a block's first or last conversation can go on in another
block; their shares are added up in a second, small step.  A prefix that a third
of all conversations start with is thus spread over many blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.textbatch import ranges
from gridcast.runtime import cut_lineage, join_dim

BLOCK_TURNS = 1 << 18
NOTHING = hashlib.sha256(b"").hexdigest()
TURN_BYTES = 16
WORD = r"[^\x20\x09-\x0D]+"
RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
# ``key`` is set for nodes that may go on in other blocks, ``parent_key`` where the parent may.
NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string, key binary, parent_key binary, n_words long, part long, "
         "block long, ends string")


class RangeMinimum:
    """Minimum of any stretch of an array, from minima over all stretches of 2**k items."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while (step := 1 << (len(self.levels) - 1)) * 2 <= len(values):
            last = self.levels[-1]
            self.levels.append(np.minimum(last[:-step], last[step:]))

    def minimum(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Minimum of items ``first`` to ``last``, both included."""
        level = np.frexp(last - first + 1)[1] - 1
        out = np.empty(len(first), dtype=self.levels[0].dtype)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.levels[k][first[at]], self.levels[k][last[at] + 1 - (1 << k)])
        return out

    def reach(self, start: np.ndarray, least: np.ndarray, step: int) -> np.ndarray:
        """How many items from ``start`` on, to the right (step 1) or left (-1), are all >= ``least``."""
        count = np.zeros(len(start), dtype=np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            level, size = self.levels[k], 1 << k
            at = start + count if step > 0 else start - count - size + 1
            fits = (at >= 0) & (at < len(level))
            fits[fits] = level[at[fits]] >= least[fits]
            count[fits] += size
        return count


def _common_prefixes(turns: np.ndarray, first: np.ndarray) -> np.ndarray:
    """LCP of every conversation with the one before it; -1 for the first."""
    size = np.diff(first)
    shorter = np.minimum(size[1:], size[:-1])
    differs = (turns[ranges(first[:-2], shorter)] != turns[ranges(first[1:-1], shorter)]).any(axis=1)
    ends = np.cumsum(shorter)
    places = np.append(np.flatnonzero(differs), len(differs))
    return np.append(-1, np.minimum(places[np.searchsorted(places, ends - shorter)], ends) - ends + shorter)


def _path_keys(path: bytes) -> list[bytes]:
    """A digest of each prefix of a conversation, the empty one included."""
    digest = hashlib.sha256()
    keys = [digest.digest()]
    for at in range(0, len(path), TURN_BYTES):
        digest.update(path[at:at + TURN_BYTES])
        keys.append(digest.digest())
    return keys


def _block_nodes(block: pa.Table, part: int, number: int) -> pa.RecordBatch:
    """All nodes of a block of sorted conversations.

    A node that the first or last conversation belongs to may go on in another
    block.  Such a node gets a ``key`` and its counts leave out all nodes with one.
    """
    ids = block["conv_id"].to_numpy()
    n, paths = len(ids), block["path"].to_pylist()
    turns = np.frombuffer(b"".join(paths), np.uint64).reshape(-1, TURN_BYTES // 8)
    n_words = block["n_words"].combine_chunks().flatten().to_numpy()
    size = np.fromiter(map(len, paths), np.int64, n) // TURN_BYTES
    first = np.append(0, np.cumsum(size))
    lcp = _common_prefixes(turns, first)
    shared, least_id = RangeMinimum(lcp), RangeMinimum(ids)

    # Candidates are the prefixes of each conversation that the one before it lacks.
    new = size - lcp
    begins = np.append(0, np.cumsum(new))
    left = np.repeat(np.arange(n), new)
    own = np.arange(len(left))
    depth = own - begins[left] + lcp[left] + 1
    right = left + shared.reach(left + 1, depth, 1)
    parent_left = left - shared.reach(left, depth - 1, -1)
    parent = np.where(depth > 0, begins[parent_left] + depth - lcp[parent_left] - 2, -1)

    edge = np.append((left == 0) | (right == n - 1), False)  # one more for the root's parent
    inner = np.flatnonzero(~edge[:-1])
    n_convs = right - left + 1
    words = np.where(depth > 0, np.append(n_words, 0)[first[left] + depth - 1], 0)
    children = np.bincount(parent[inner], minlength=len(left))
    leaf, saved = np.zeros((2, len(left) + 1), dtype=np.int64)
    leaf[inner + 1] = children[inner] == 0
    saved[inner + 1] = (n_convs[inner] - 1) * words[inner]
    after = begins[right + 1]  # a node's subtree follows it in one piece
    leaves, savings = (np.cumsum(x)[after] - np.cumsum(x)[own] for x in (leaf, saved))

    # Equal conversations stand side by side, by id; the first of them has their node.
    heads = np.flatnonzero((lcp != size) | (np.append(-1, size[:-1]) != size))
    ends = [""] * len(left)
    for a, b in zip(heads.tolist(), np.append(heads[1:], n).tolist()):
        ends[begins[a + 1] - 1] = ",".join(map(str, ids[a:b].tolist()))

    keys = np.full(len(left) + 1, None, dtype=object)
    outer = [_path_keys(paths[0]), _path_keys(paths[-1])]
    for k in np.flatnonzero(edge):
        keys[k] = outer[int(left[k] > 0)][depth[k]]
    smallest = least_id.minimum(left, right)
    return pa.RecordBatch.from_pydict({
        "conv_id": smallest, "depth": depth,
        "parent_conv_id": pa.array(smallest[parent], mask=(parent < 0) | edge[parent]),
        "n_convs": n_convs, "n_children": children, "n_leaves": leaves, "saved_tokens": savings,
        "ends_sha256": [hashlib.sha256(e.encode()).hexdigest() if e else NOTHING for e in ends],
        "key": pa.array(keys[:-1], pa.binary()), "parent_key": pa.array(keys[parent], pa.binary()),
        "n_words": words, "part": pa.array(np.full(len(left), part)), "block": pa.array(np.full(len(left), number)),
        "ends": pa.array(ends, mask=~edge[:-1])})


def _all_block_nodes(batches: Iterator[pa.RecordBatch], block_turns: int) -> Iterator[pa.RecordBatch]:
    part, number, waiting, turns = TaskContext.get().partitionId(), 0, [], 0
    for batch in batches:
        size = np.cumsum(pc.binary_length(batch["path"]).to_numpy() // TURN_BYTES + 1)
        begin = 0
        while begin < len(size):
            before = size[begin - 1] if begin else 0
            end = max(begin + (not waiting), int(np.searchsorted(size, before + block_turns - turns, "right")))
            waiting.append(batch.slice(begin, end - begin))
            turns += int(size[end - 1] - before) if end > begin else 0
            begin = end
            if end < len(size):
                yield _block_nodes(pa.Table.from_batches(waiting), part, number)
                number, waiting, turns = number + 1, [], 0
    if waiting:
        yield _block_nodes(pa.Table.from_batches(waiting), part, number)


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add what open nodes themselves count to all open nodes above them."""
    rows = [row for batch in batches for row in batch.to_pylist()]
    known = {row["key"]: row for row in rows}
    for row in rows:
        row["leaves"] = row["saved"] = 0
    for row in rows:
        if parent := known.get(row["parent_key"]):
            parent["n_children"] += 1
            row["parent_conv_id"] = parent["conv_id"]
    for row in sorted(rows, key=lambda r: -r["depth"]):
        row["leaves"] += row["n_children"] == 0
        row["saved"] += (row["n_convs"] - 1) * row["n_words"]
        if parent := known.get(row["parent_key"]):
            parent["leaves"] += row["leaves"]
            parent["saved"] += row["saved"]
        row["n_leaves"] += row["leaves"]
        row["saved_tokens"] += row["saved"]
    if rows:
        yield pa.RecordBatch.from_pylist(rows, pa.schema(
            [("key", pa.binary())] + [(name, pa.int64()) for name in RESULT[:-1]]))


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each key's ids, whose pieces come in order."""
    key, digest = None, None
    for batch in batches:
        done = []
        for own, text in zip(batch["key"].to_pylist(), batch["ends"].to_pylist()):
            if own != key:
                done.append((key, digest))
                key, digest = own, hashlib.sha256(text.encode())
            else:
                digest.update(b"," + text.encode())
        yield _digests(done)
    yield _digests([(key, digest)])


def _digests(done: list) -> pa.RecordBatch:
    done = [(key, digest.hexdigest()) for key, digest in done if digest is not None]
    return pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.binary()),
                                       pa.array([d for _, d in done], pa.string())], names=["key", "ends_sha256"])


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id``, ``path`` (a digest of every turn, end to end) and ``n_words`` of each turn."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    rows = turns.select("conv_id", F.struct(
        "turn", role.alias("role"), F.md5(F.concat(F.length(role), F.lit(":"), role, text)).alias("digest"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    return (rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
            .select(F.col("conv_id").cast("long").alias("conv_id"),
                    F.unhex(F.array_join("t.digest", "")).alias("path"), F.col("t.n_words").alias("n_words")))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None,
                block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are ordered by
    ``turn``, null first, then role, then a digest of the text.  A null role or text
    is an empty one.  ``conversations`` may name conversations (``conv_id``) that take
    part even without turns.  Rows without ``conv_id`` belong to none and are left
    out; other columns are ignored.  No conversations, no nodes.

    ``conv_id`` is the node's smallest member, ``depth`` its number of turns and
    ``parent_conv_id`` the smallest member of the node one turn shorter.  ``n_convs``
    counts members, ``n_children`` the nodes one turn longer and ``n_leaves`` the
    childless nodes in the subtree, the node included.  ``saved_tokens`` sums the
    words that members past the first need not process again, over the subtree.
    ``ends_sha256`` is the digest of the ids of the members that have no more turns,
    in ascending order and joined by commas.

    Of a conversation, 16 bytes and a word count per turn are held in one place; the
    texts are not.
    """
    paths = cut_lineage(_paths(turns, conversations))
    nodes = cut_lineage(paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
                        .mapInArrow(lambda batches: _all_block_nodes(batches, block_turns), NODES))

    # A few nodes for each block: at most two for each turn of the longest conversation.
    edges = nodes.where("key is not null")
    ends = (edges.where("ends <> ''").select("key", "part", "block", "ends").repartition("key")
            .sortWithinPartitions("key", "part", "block").mapInArrow(_digest_ends, "key binary, ends_sha256 string"))
    merged = edges.groupBy("key").agg(
        F.first("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        F.first("n_words").alias("n_words"), *[F.sum(name).alias(name) for name in RESULT[3:-1]])
    edges = cut_lineage(
        merged.repartition(1).mapInArrow(_sum_up, "key binary, " + ", ".join(f"{name} long" for name in RESULT[:-1]))
        .join(ends, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NOTHING))))

    inner = nodes.where("key is null")
    parents = edges.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("open_parent"))
    below = join_dim(inner.where("parent_key is not null").drop("parent_conv_id"), parents, "parent_key")
    return (inner.where("parent_key is null").select(RESULT)
            .unionByName(below.withColumnRenamed("open_parent", "parent_conv_id").select(RESULT))
            .unionByName(edges.select(RESULT)))
