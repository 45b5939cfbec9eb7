"""Approximate nearest neighbours from directed graphs over shards of the vectors.

The vectors are dealt to shards of bounded size, each with a graph of its own.
Vectors join a graph in batches: a greedy search from a few starts proposes the
nearest vectors so far as neighbours, and robust pruning keeps a diverse few.  It
takes the nearest candidate, drops those that are much nearer to it than to the
new vector, and goes on with the rest.  The neighbours get links back, and are
pruned again where they have too many.

A query searches every shard's graph with a beam: it follows the nearest vector
not yet followed until the beam holds none.  Distances of all vectors in the beam
are then taken exactly, and the nearest over all shards win.

Equal vectors of a shard are one node, so that copies can't crowd out a node's
neighbours; its results name the smallest ids among them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.textbatch import ranges
from gridcast.runtime import cut_lineage

MOST_ROWS = 65_536  # of a shard; each further shard costs every query a search
LEAST_ROWS = 4096  # unless there are no more; smaller shards serve more cores at once
DEGREE = 32
BEAM = 64
RELAXATION = 1.2
STARTS = 32
BATCH = 512  # vectors that search side by side
QUERIES_PER_TASK = 50_000


class Graph(NamedTuple):
    """Scaled vectors, their squared lengths and the links of each (-1: none)."""

    data: np.ndarray
    norms: np.ndarray
    links: np.ndarray


def _scaled(vectors: np.ndarray, scale: float) -> np.ndarray:
    return (vectors / scale).astype(np.float32)


def _beam_search(graph: Graph, n: int, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Nodes found near each query, nearest first, and their distances.

    Of the nodes, only the first ``n`` take part, and the first of them are the starts.
    -1 with an infinite distance fills the beam.  Distances are squared, less the
    query's own squared length.
    """
    data, norms, links = graph
    starts = np.arange(min(STARTS, n))
    rows = np.arange(len(queries))
    nodes = np.full((len(queries), beam), -1, dtype=np.int32)
    far = np.full((len(queries), beam), np.inf, dtype=np.float32)
    first = norms[starts] - 2 * queries @ data[starts].T
    order = np.argsort(first, axis=1)
    nodes[:, :len(starts)] = starts[order]
    far[:, :len(starts)] = np.take_along_axis(first, order, axis=1)
    followed = nodes < 0
    seen = np.zeros((len(queries), n), dtype=bool)
    seen[:, starts] = True
    while len(rows):
        at = np.argmin(followed[rows], axis=1)  # the nearest not yet followed
        going = ~followed[rows, at]
        rows, at = rows[going], at[going]
        followed[rows, at] = True
        near = links[nodes[rows, at]]
        new = (near >= 0) & ~seen[rows[:, None], near]
        r, c = np.nonzero(new)
        seen[rows[r], near[r, c]] = True
        gap = np.full(near.shape, np.inf, dtype=np.float32)
        gap[r, c] = norms[near[r, c]] - 2 * np.einsum("ij,ij->i", data[near[r, c]], queries[rows[r]])
        gaps = np.concatenate([far[rows], gap], axis=1)
        order = np.argsort(gaps, axis=1, kind="stable")[:, :beam]
        far[rows] = np.take_along_axis(gaps, order, axis=1)
        nodes[rows] = np.take_along_axis(np.concatenate([nodes[rows], np.where(new, near, np.int32(-1))], axis=1), order, axis=1)
        followed[rows] = np.take_along_axis(np.concatenate([followed[rows], ~new], axis=1), order, axis=1)
    return nodes, far


def _pruned(graph: Graph, own: np.ndarray, found: np.ndarray) -> np.ndarray:
    """A diverse choice of at most ``DEGREE`` of the nodes ``found`` for each node ``own``."""
    vectors, norms = graph.data[found], graph.norms[found]
    between = norms[:, :, None] + norms[:, None, :] - 2 * vectors @ vectors.transpose(0, 2, 1)
    gap = graph.norms[own][:, None] + norms - 2 * np.einsum("ijk,ik->ij", vectors, graph.data[own])
    gap[found < 0] = np.inf
    kept, rows = np.full((len(own), DEGREE), -1), np.arange(len(own))
    left = gap.copy()
    for k in range(DEGREE):
        nearest = np.argmin(left, axis=1)
        some = left[rows, nearest] < np.inf
        if not some.any():
            break
        kept[some, k] = found[rows, nearest][some]
        left[RELAXATION ** 2 * between[rows, nearest] <= gap] = np.inf
        left[rows, nearest] = np.inf
    return kept


def _link_back(graph: Graph, new: np.ndarray) -> None:
    """Link the neighbours of ``new`` nodes back to them."""
    source, target = np.repeat(new, DEGREE), graph.links[new].ravel()
    source, target = source[target >= 0], target[target >= 0]
    gap = ((graph.data[source] - graph.data[target]) ** 2).sum(axis=1)
    order = np.lexsort((gap, target))
    source, target = source[order], target[order]
    nodes, begins, counts = np.unique(target, return_index=True, return_counts=True)
    rank = np.arange(len(target)) - np.repeat(begins, counts)
    added = np.full((len(nodes), DEGREE), -1)  # more than a node may have would not stay
    fits = rank < DEGREE
    added[np.repeat(np.arange(len(nodes)), counts)[fits], rank[fits]] = source[fits]
    links = np.concatenate([graph.links[nodes], added], axis=1)
    full = (links >= 0).sum(axis=1) > DEGREE
    compact = np.take_along_axis(links, np.argsort(links < 0, axis=1, kind="stable"), axis=1)
    graph.links[nodes[~full]] = compact[~full, :DEGREE]
    for at in np.array_split(np.flatnonzero(full), max(1, full.sum() // BATCH)):
        graph.links[nodes[at]] = _pruned(graph, nodes[at], links[at])


def build_graph(data: np.ndarray) -> np.ndarray:
    """Links of every vector; the vectors should come in no particular order."""
    graph = Graph(data, (data ** 2).sum(axis=1), np.full((len(data), DEGREE), -1, dtype=np.int32))
    done = 1
    while done < len(data):
        new = np.arange(done, min(len(data), 2 * done, done + BATCH))
        found, _ = _beam_search(graph, done, data[new], BEAM)
        graph.links[new] = _pruned(graph, new, found)
        _link_back(graph, new)
        done += len(new)
    return graph.links


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id``, ``vector`` and ``dim`` of the vectors that have a direction."""
    vector = F.col(vector_col)
    return (vectors.where(F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
                          & F.exists(vector, lambda x: x != 0))
            .select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector"), F.size(vector).alias("dim")))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def build_index(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                most_rows: int = MOST_ROWS, least_rows: int = LEAST_ROWS) -> DataFrame:
    """The index: ``vec_id``, ``vector``, ``shard``, ``dim``, ``node`` and ``links`` of every vector.

    Vectors that are null, empty, all zero, or hold a null or non-finite component
    take no part.  Vectors of different lengths get graphs of their own.  Equal
    vectors of a shard share a node, and the one with the smallest id has its
    ``links``.
    """
    usable = _usable(vectors, id_col, vector_col)
    kind = dict(usable.dtypes)["vector"]
    total, cores = usable.count(), vectors.sparkSession.sparkContext.defaultParallelism
    shards = max(1, math.ceil(total / most_rows), min(cores, total // least_rows))

    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        matrix = _matrix(rows["vector"])
        _, first, node = np.unique(matrix, axis=0, return_index=True, return_inverse=True)
        shuffled = np.random.default_rng(0).permutation(len(first))
        place = np.empty_like(shuffled)
        place[shuffled] = np.arange(len(first))
        links = build_graph(_scaled(matrix[first[shuffled]], np.abs(matrix).max()))
        has_links = np.zeros(len(matrix), dtype=bool)
        has_links[first] = True
        node = place[node.ravel()]
        sizes = np.where(has_links, (links >= 0).sum(axis=1)[node], 0)
        own = links[node[has_links]]
        offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
        return pa.table({
            "vec_id": rows["vec_id"], "vector": rows["vector"], "shard": rows["shard"], "dim": rows["dim"],
            "node": node, "links": pa.ListArray.from_arrays(offsets, own[own >= 0])})

    return cut_lineage(
        usable.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
        .repartitionByRange(shards, "shard").groupBy("shard", "dim")
        .applyInArrow(build, f"vec_id long, vector {kind}, shard int, dim int, node long, links array<int>"))


class _Shard:
    """A shard's rows, ready to be searched."""

    def __init__(self, rows: pa.Table):
        matrix, node, self.ids = _matrix(rows["vector"]), rows["node"].to_numpy(), rows["vec_id"].to_numpy()
        self.first = np.append(np.flatnonzero(np.diff(node, prepend=-1)), len(node))
        self.vectors = matrix[self.first[:-1]].astype(np.float64)
        self.scale = np.abs(matrix).max()
        links = rows["links"].combine_chunks()
        sizes = links.value_lengths().to_numpy()[self.first[:-1]]  # the others have none
        table = np.full((len(sizes), DEGREE), -1, dtype=np.int32)
        table[np.repeat(np.arange(len(sizes)), sizes), ranges(np.zeros_like(sizes), sizes)] = links.flatten()
        data = _scaled(self.vectors, self.scale)
        self.graph = Graph(data, (data ** 2).sum(axis=1), table)

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, beam: int) -> pa.RecordBatch:
        """The ``k`` nearest rows found for each query, but for those with its own id."""
        found, _ = _beam_search(self.graph, len(self.vectors), _scaled(queries, self.scale), beam)
        query, column = np.nonzero(found >= 0)
        node = found[query, column]
        score = np.sqrt(((self.vectors[node] - queries[query]) ** 2).sum(axis=1))
        copies = np.minimum(np.diff(self.first)[node], k + 1)  # the smallest ids; one may be the query's
        row = ranges(self.first[node], copies)
        query, score, other = np.repeat(query, copies), np.repeat(score, copies), self.ids[row]
        others = other != ids[query]
        query, score, other = query[others], score[others], other[others]
        order = np.lexsort((other, score, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        order, query = order[rank < k], query[rank < k]
        return pa.RecordBatch.from_arrays([pa.array(ids[query]), pa.array(other[order]), pa.array(score[order])],
                                          names=["query_id", "vec_id", "score"])


def _search_shards(batches: Iterator[pa.RecordBatch], k: int, beam: int) -> Iterator[pa.RecordBatch]:
    """Search rows in order: those of a shard, then its queries, then the next shard."""
    key, waiting, shard = None, [], None
    for batch in batches:
        keys = np.column_stack([batch[name].to_numpy() for name in ("shard", "dim", "slice", "is_query")])
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(keys)]):
            if a == b:
                continue
            rows = pa.Table.from_batches([batch.slice(a, b - a)])
            own, is_query = tuple(keys[a, :3]), keys[a, 3]
            if own != key:
                key, waiting, shard = own, [], None
            if not is_query:
                waiting.append(rows)
            elif waiting or shard:
                if waiting:
                    shard, waiting = _Shard(pa.concat_tables(waiting)), []
                ids, vectors = rows["vec_id"].to_numpy(), _matrix(rows["vector"]).astype(np.float64)
                for at in range(0, len(ids), BATCH):
                    yield shard.search(ids[at:at + BATCH], vectors[at:at + BATCH], k, beam)


def nearest(index: DataFrame, queries: DataFrame, k: int = 10, beam: int = BEAM, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` nearest vectors found.

    ``score`` is the Euclidean distance in double precision; of equal ones, the
    smaller id comes first.  A vector with the query's own id is no result.  Queries
    that can't take part in an index get no rows, and fewer candidates than ``k``
    give fewer rows.
    """
    asked = _usable(queries, id_col, vector_col)
    shards = index.agg(F.max("shard")).first()[0]
    slices = max(1, math.ceil(asked.count() / QUERIES_PER_TASK))
    every = lambda last: F.explode(F.sequence(F.lit(0), F.lit(last)))
    asked = (asked.withColumn("shard", every(shards or 0))
             .withColumn("slice", F.pmod(F.xxhash64("vec_id"), F.lit(slices)).cast("int")).withColumn("is_query", F.lit(1)))
    stored = index.withColumn("slice", every(slices - 1)).withColumn("is_query", F.lit(0))
    order = ["shard", "dim", "slice", "is_query"]
    found = (stored.unionByName(asked, allowMissingColumns=True).repartition("shard", "dim", "slice")
             .sortWithinPartitions(*order, "node", "vec_id")
             .mapInArrow(lambda batches: _search_shards(batches, k, beam), "query_id long, vec_id long, score double"))
    best = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
