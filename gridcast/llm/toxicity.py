"""Toxicity of a text by its nearest labelled examples.

Texts and examples are TF-IDF vectors over all their words, hashed to a fixed number
of terms, with document frequencies counted over all documents.  A term weighs more
the better it tells the labels apart in the sample, but every term counts, so a copy
of an example is near to it whatever its words are.

The nearest examples by cosine come from an inverted index whose examples lie in
blocks, with the largest weight of each common term in each block.  Those maxima bound
every score in a block, so blocks that cannot hold one of the nearest are skipped and
the result is still exact.  The neighbours vote with their closeness; a logistic
curve, fitted to the examples' votes on each other, turns votes into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.fingerprints import xxh64
from gridcast.llm.textbatch import LOWER, NOT_LETTER, Slice, owner, ranges, slices, words
from gridcast.llm.training import fit_sigmoid, labelled_texts, sigmoid

BLOCK = 512
COMMON = 1 / 32  # share of the examples from which a term is kept as a full column
MAX_TEXTS = 500  # rows of scores in memory at a time
TERM_BITS = 20
TERMS = 1 << TERM_BITS


class Rows(NamedTuple):
    """Sparse rows: row i has the terms and values ``first[i]:first[i + 1]``."""

    first: np.ndarray
    term: np.ndarray
    value: np.ndarray

    @property
    def n(self) -> int:
        return len(self.first) - 1

    def cut(self, start: int, end: int) -> Rows:
        part = self.first[start:end + 1]
        return Rows(part - part[0], self.term[part[0]:part[-1]], self.value[part[0]:part[-1]])


def sparse(rows: np.ndarray | Rows) -> Rows:
    """Rows without their zeros."""
    if isinstance(rows, Rows):
        return rows
    row, term = np.nonzero(rows)
    return Rows(np.searchsorted(row, np.arange(len(rows) + 1)), term, rows[row, term])


class BlockMaxIndex:
    """Exact nearest neighbours by cosine among sparse unit vectors.

    Terms that many examples have are kept as full columns, the others as postings.
    """

    def __init__(self, vectors: np.ndarray | Rows):
        vectors = sparse(vectors)
        self.blocks = max(1, -(-vectors.n // BLOCK))
        self.width = self.blocks * BLOCK
        n_terms = int(vectors.term.max(initial=0)) + 1
        example, sizes = owner(vectors.first), np.bincount(vectors.term, minlength=n_terms)
        common = np.flatnonzero(sizes > vectors.n * COMMON)
        self.column = np.full(n_terms, -1, dtype=np.int32)
        self.column[common] = np.arange(len(common))
        at = self.column[vectors.term]
        full = at >= 0
        self.full = np.zeros((len(common), self.width), dtype=np.float32)
        self.full[at[full], example[full]] = vectors.value[full]
        self.most = self.full.reshape(len(common), self.blocks, BLOCK).max(axis=2)
        order = np.flatnonzero(~full)[np.argsort(vectors.term[~full], kind="stable")]
        self.example, self.weight = example[order].astype(np.int32), vectors.value[order]
        self.first = np.searchsorted(vectors.term[order], np.arange(n_terms + 1)).astype(np.int32)

    def nearest(self, queries: np.ndarray | Rows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Similarities and numbers of the ``k`` nearest examples of each query, best
        first; places that no example with a positive similarity takes hold 0 and -1."""
        queries = sparse(queries)
        n, known = queries.n, queries.term < len(self.column)
        query, term, value = owner(queries.first)[known], queries.term[known], queries.value[known]
        column = self.column[term]
        common = column >= 0
        shared = np.zeros((n, len(self.full)), dtype=np.float32)
        shared[query[common], column[common]] = value[common]
        query, term, value = query[~common], term[~common], value[~common]
        sizes = self.first[term + 1] - self.first[term]
        at = ranges(self.first[term], sizes)
        rare = np.bincount(np.repeat(query, sizes) * self.width + self.example[at],
                           np.repeat(value, sizes) * self.weight[at], n * self.width).reshape(n, self.blocks, BLOCK)
        bound = (rare.max(axis=2) + shared @ self.most) * (1 + 1e-5)  # room for rounding
        score, which = np.zeros((n, k)), np.full((n, k), -1)
        for block in np.argsort(-bound.sum(axis=0), kind="stable"):
            open_ = np.flatnonzero(bound[:, block] > score[:, -1])
            if not len(open_):
                continue
            names = np.arange(block * BLOCK, (block + 1) * BLOCK)
            found = rare[open_, block] + shared[open_] @ self.full[:, names[0]:names[-1] + 1]
            both = np.hstack([score[open_], found])
            names = np.hstack([which[open_], np.broadcast_to(names, found.shape)])
            best = np.argpartition(-both, k - 1, axis=1)[:, :k]
            best = np.take_along_axis(best, np.argsort(-np.take_along_axis(both, best, axis=1), axis=1), axis=1)
            score[open_] = np.take_along_axis(both, best, axis=1)
            which[open_] = np.where(score[open_] > 0, np.take_along_axis(names, best, axis=1), -1)
        return score, which


def label_evidence(counts: Rows, labels: np.ndarray) -> np.ndarray:
    """How much the presence of each term depends on the 0/1 labels, as a likelihood ratio."""
    label = labels[owner(counts.first)]
    ones, zeros = (np.bincount(counts.term[label == k], minlength=TERMS).astype(np.float64) for k in (1, 0))
    n_ones, n_zeros = float((labels == 1).sum()), float((labels == 0).sum())
    share = (ones + zeros) / (n_ones + n_zeros)

    def gain(seen: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return seen * np.log(np.maximum(seen, 1e-12) / np.maximum(expected, 1e-12))

    return np.maximum(0, 2 * (gain(ones, n_ones * share) + gain(n_ones - ones, n_ones * (1 - share))
                              + gain(zeros, n_zeros * share) + gain(n_zeros - zeros, n_zeros * (1 - share))))


class Model:
    """Term weights, index of the examples and calibration of their votes."""

    def __init__(self, counts: Rows, frequency: np.ndarray, n_docs: int, labels: np.ndarray,
                 rates: np.ndarray, ids: np.ndarray, neighbours: int):
        idf = np.log((1 + n_docs) / (1 + frequency)) + 1
        self.weight = (idf * np.sqrt(1 + label_evidence(counts, labels))).astype(np.float32)
        vectors = self.vectors(counts)
        self.labels, self.ids, self.k = labels, ids, neighbours
        self.index = BlockMaxIndex(vectors)
        shares = 1 / rates
        # The share of ones among examples without a word stands for texts without neighbours.
        bare = np.diff(counts.first) == 0
        self.bare = (shares[bare & (labels == 1)].sum() + 1) / (shares[bare].sum() + 2)
        found = [self.index.nearest(vectors.cut(i, min(i + MAX_TEXTS, vectors.n)), neighbours + 1)
                 for i in range(0, vectors.n, MAX_TEXTS)]
        score, which = (np.concatenate(part) for part in zip(*found))
        own = which == np.arange(vectors.n)[:, None]
        own[:, -1] |= ~own.any(axis=1)  # without the example itself
        rest = ~own
        score = score[rest].reshape(vectors.n, neighbours)
        which = which[rest].reshape(vectors.n, neighbours)
        known = score[:, 0] > 0
        self.curve = fit_sigmoid(self.votes(score, which)[known], labels[known], shares[known])

    def vectors(self, counts: Rows) -> Rows:
        """Unit TF-IDF vectors of term counts."""
        weight = np.log1p(counts.value) * self.weight[counts.term]
        row = owner(counts.first)
        size = np.sqrt(np.bincount(row, weight ** 2, counts.n))
        return Rows(counts.first, counts.term, weight / size[row])

    def votes(self, score: np.ndarray, which: np.ndarray) -> np.ndarray:
        """Log-odds of label 1 among neighbours weighted by closeness, which grows so
        fast near 1 that a near copy outweighs many texts that share some words."""
        close = np.clip(score, 0, 1)
        weight = np.where(which >= 0, (close / (1.02 - close)) ** 2, 0)
        ones, total = (weight * self.labels[which]).sum(axis=1), weight.sum(axis=1) + 1e-9
        return np.log((ones + 0.01 * total) / (total - ones + 0.01 * total))

    def score(self, counts: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probability, neighbours' similarities and neighbours of each count row."""
        score, which = self.index.nearest(self.vectors(counts), self.k)
        slope, offset = self.curve
        chance = sigmoid(slope * self.votes(score, which) + offset)
        return np.where(score[:, 0] > 0, chance, self.bare), score, which


def term_counts(part: Slice) -> Rows:
    """How often each text has each hashed word (words are runs of letters)."""
    of = words(part, NOT_LETTER)
    term = xxh64(LOWER[part.data], of.starts, of.ends - of.starts) >> np.uint64(64 - TERM_BITS)
    found, count = np.unique(owner(of.first) << TERM_BITS | term.astype(np.int64), return_counts=True)
    return Rows(np.searchsorted(found, np.arange(part.n + 1) << TERM_BITS), found & (TERMS - 1), count)


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """Number of documents with each term, and of all documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(TERMS + 1, dtype=np.int64)  # the last one counts documents
        for batch in batches:
            total[TERMS] += batch.num_rows
            for part in slices(batch.column(0)):
                np.add.at(total, term_counts(part).term, 1)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(total[some])],
                                         names=["term", "n"])

    found = (docs.select("text").mapInArrow(run, "term int, n long")
             .groupBy("term").agg(F.sum("n").alias("n")).toArrow())
    total = np.zeros(TERMS + 1, dtype=np.int64)
    total[found["term"].to_numpy()] = found["n"].to_numpy()
    return total[:TERMS], int(total[TERMS])


def train(docs: DataFrame, labels: DataFrame, label: str, per_label: int = 2000,
          neighbours: int = 15) -> Model | None:
    """Fit to a sample of about ``per_label`` documents of each label.

    ``labels`` has ``doc_id`` and the 0/1 column ``label``.  Returns
    None if the sample lacks a label.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0), max_texts=MAX_TEXTS):
                counts = term_counts(part)
                rows = [counts.cut(i, i + 1) for i in range(part.n)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(k).slice(part.first, part.n) for k in (1, 2, 3)]
                    + [pa.array([row.term.astype("<i4").tobytes() for row in rows], pa.binary()),
                       pa.array([row.value.astype("<i4").tobytes() for row in rows], pa.binary())],
                    names=["id", "label", "rate", "terms", "counts"])

    rows = sorted(labelled_texts(docs, labels, label, per_label).select("text", "doc_id", label, "rate")
                  .mapInArrow(run, "id long, label int, rate double, terms binary, counts binary").collect(),
                  key=lambda r: (r["id"] is None, r["id"], r["label"], bytes(r["terms"])))
    if {r["label"] for r in rows} != {0, 1}:
        return None
    term, count = (np.frombuffer(b"".join(bytes(r[name]) for r in rows), "<i4").astype(np.int64)
                   for name in ("terms", "counts"))
    first = np.concatenate([[0], np.cumsum([len(r["terms"]) // 4 for r in rows])])
    return Model(Rows(first, term, count), *document_frequencies(docs), np.array([r["label"] for r in rows]),
                 np.array([r["rate"] for r in rows]),
                 np.array([-1 if r["id"] is None else r["id"] for r in rows]), neighbours)


def score(docs: DataFrame, model: Model | None, evidence: int = 3, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """``doc_id``, ``score`` (probability of label 1) and ``evidence`` of every whole text.

    The evidence lists the nearest examples' ids, labels and similarities.  A text
    that shares no word with an example, null and empty ones too, gets the share of
    label 1 among examples without words and no evidence.  Without a model, the score is 0.
    """
    kind = "array<struct<doc_id: bigint, label: int, similarity: double>>"
    if model is None:
        return docs.select(docs[id_col].cast("bigint").alias("doc_id"), F.lit(0.0).alias("score"),
                           F.array().cast(kind).alias("evidence"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in slices(batch.column(1), max_texts=MAX_TEXTS):
                chance, score, which = model.score(term_counts(part))
                which = which[:, :evidence]
                real = which >= 0
                near = pa.StructArray.from_arrays(
                    [pa.array(model.ids[which][real]), pa.array(model.labels[which][real].astype(np.int32)),
                     pa.array(score[:, :evidence][real])], names=["doc_id", "label", "similarity"])
                ends = np.concatenate([[0], np.cumsum(real.sum(axis=1))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, part.n), pa.array(chance),
                     pa.ListArray.from_arrays(pa.array(ends), near)], names=["doc_id", "score", "evidence"])

    return (docs.select(docs[id_col].cast("bigint").alias("doc_id"), docs[text_col].alias("text"))
            .mapInArrow(run, f"doc_id long, score double, evidence {kind}"))
