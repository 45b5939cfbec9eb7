"""Document quality by naive Bayes support vectors over n-gram indicators.

The features of a text say which n-grams it has: hashed byte trigrams, and pairs
of neighbouring word shapes (letter case, first and last characters, and whether
a word repeats the one before).  Every indicator is scaled by its log-count
ratio between the classes.  A linear hinge-loss model is fitted to the scaled,
length-normalised indicators by dual coordinate descent, and its margins are
calibrated on held-out parts of the sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridcast.llm.textbatch import LOWER, Slice, byte_strings, owner, slices, words
from gridcast.llm.training import fit_sigmoid, labelled_texts, sigmoid

TRIGRAMS = 1 << 13
SHAPES = 1 << 12
FEATURES = TRIGRAMS + SHAPES
MAX_TEXTS = 500  # indicator rows in memory at a time

# Byte classes of word shapes: 0 other, 1 lower case, 2 upper case, 3 digit, 4 beyond ASCII,
# and a class of its own for each of a few marks.
_CLASS = np.zeros(256, dtype=np.int64)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58], _CLASS[128:] = 1, 2, 3, 4
for _i, _c in enumerate(b".,!|#$%&*<>", 5):
    _CLASS[_c] = _i


class Model(NamedTuple):
    weights: np.ndarray
    slope: float
    offset: float


def indicators(part: Slice) -> np.ndarray:
    """One row per text of a slice: 1 for each n-gram that it has."""
    found = np.zeros((part.n, FEATURES), dtype=np.uint8)
    flat = found.reshape(-1)
    low = LOWER[part.data].astype(np.int64)
    if len(low) >= 3:
        gram = (low[:-2] << 16) | (low[1:-1] << 8) | low[2:]
        bucket = ((gram * 0x9E3779B1) >> 7) & (TRIGRAMS - 1)
        doc = owner(part.offsets)
        inside = doc[:-2] == doc[2:]
        flat[(doc[:-2] * FEATURES + bucket)[inside]] = 1
    of = words(part)
    if len(of.starts) >= 2:
        same = byte_strings(part.data, of.starts, of.ends).dictionary_encode().indices.to_numpy()
        second = np.minimum(of.starts + 1, of.ends - 1)
        shape = (_CLASS[part.data[of.starts]] * 16 + _CLASS[part.data[second]]) * 16 \
            + _CLASS[part.data[of.ends - 1]]
        pair = (shape[:-1] * 4096 + shape[1:]) * 2 + (same[:-1] == same[1:])
        bucket = TRIGRAMS + (((pair * 0x9E3779B1) >> 9) & (SHAPES - 1))
        doc = owner(of.first)
        inside = doc[:-1] == doc[1:]
        flat[(doc[:-1] * FEATURES + bucket)[inside]] = 1
    return found


def fit_hinge(rows: np.ndarray, ratio: np.ndarray, y: np.ndarray, cost: float = 1.0,
              rounds: int = 30) -> np.ndarray:
    """Weights of an L2-regularised hinge-loss model (``y`` is -1 or 1) by dual coordinate descent.

    The features are the indicators, scaled by ``ratio`` and the row's length.  The
    weights returned apply to unscaled indicators; the last one is the bias.
    """
    has = [np.flatnonzero(row).astype(np.int32) for row in rows]
    size = np.maximum(np.sqrt([len(h) for h in has]), 1)
    step = ratio.astype(np.float64) ** 2
    square = np.array([step[h].sum() for h in has]) / size ** 2 + 1
    weights, bias, alpha = np.zeros(len(ratio)), 0.0, np.zeros(len(rows))
    order = np.random.default_rng(0)
    for _ in range(rounds):
        moved = 0.0
        for i in order.permutation(len(rows)):
            h = has[i]
            slope = y[i] * (weights[h].sum() / size[i] + bias) - 1
            new = min(max(alpha[i] - slope / square[i], 0.0), cost)
            if new != alpha[i]:
                change = (new - alpha[i]) * y[i]
                weights[h] += change / size[i] * step[h]
                bias += change
                moved = max(moved, abs(new - alpha[i]))
                alpha[i] = new
        if moved < 1e-3:
            break
    return np.append(weights, bias).astype(np.float32)


def fit(rows: np.ndarray, labels: np.ndarray, stands_for: np.ndarray) -> Model:
    """Fit ratios, hinge-loss weights and calibration to indicator rows.

    ``stands_for`` is the number of documents behind each row.  It weighs the rows of
    the calibration, so a sample that evens the labels out gives the scores of all rows.
    """
    if len(set(labels.tolist())) < 2:  # nothing to tell apart: the smoothed share of ones
        share = (labels.sum() + 1) / (len(labels) + 2)
        return Model(np.zeros(FEATURES + 1, np.float32), 0.0, float(np.log(share / (1 - share))))

    def weights(rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
        p = rows[labels == 1].sum(axis=0, dtype=np.float64) + 1
        q = rows[labels == 0].sum(axis=0, dtype=np.float64) + 1
        ratio = np.log((p / p.sum()) / (q / q.sum())).astype(np.float32)
        return fit_hinge(rows, ratio, np.where(labels == 1, 1, -1))

    margins, part = np.zeros(len(labels)), np.arange(len(labels)) % 3
    for k in range(3):
        if len(set(labels[part != k].tolist())) == 2:
            margins[part == k] = score_rows(rows[part == k], weights(rows[part != k], labels[part != k]))
    return Model(weights(rows, labels), *fit_sigmoid(margins, labels, stands_for))


def score_rows(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    size = np.maximum(np.sqrt(rows.sum(axis=1, dtype=np.float32)), 1)
    return rows @ weights[:-1] / size + weights[-1]


def train(docs: DataFrame, labels: DataFrame, label: str, per_label: int = 1500) -> Model:
    """Fit to a sample of about ``per_label`` documents of each label.

    ``labels`` has ``doc_id`` and the 0/1 column ``label``.  Only the
    indicator rows, of fixed size, reach the driver.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0), max_texts=MAX_TEXTS):
                bits = np.packbits(indicators(part), axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(k).slice(part.first, part.n) for k in (1, 2, 3)),
                     pa.array([row.tobytes() for row in bits], pa.binary())], names=["id", "label", "rate", "bits"])

    found = sorted(labelled_texts(docs, labels, label, per_label).select("text", "doc_id", label, "rate")
                   .mapInArrow(run, "id long, label int, rate double, bits binary").collect(),
                   key=lambda r: (r["id"] is None, r["id"], r["label"], bytes(r["bits"])))
    rows = np.unpackbits(np.frombuffer(b"".join(bytes(r["bits"]) for r in found), np.uint8)
                         .reshape(len(found), FEATURES // 8), axis=1)
    return fit(rows, np.array([r["label"] for r in found], dtype=np.int64),
               1 / np.array([r["rate"] for r in found], dtype=np.float64))


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score``, the estimated probability of label 1, of every whole text.

    A null or empty text has no n-grams and gets the score of the bias alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, slope, offset = shared.value
        for batch in batches:
            for part in slices(batch.column(1), max_texts=MAX_TEXTS):
                margins = score_rows(indicators(part), weights)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, part.n),
                     pa.array(sigmoid(slope * margins.astype(np.float64) + offset))], names=["doc_id", "score"])

    return (docs.select(docs[id_col].cast("bigint").alias("doc_id"), docs[text_col].alias("text"))
            .mapInArrow(run, "doc_id long, score double"))


def keep_good(docs: DataFrame, model: Model, least: float = 0.7, text_col: str = "text") -> DataFrame:
    """The documents, whole rows, whose score is at least ``least``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, slope, offset = shared.value
        for batch in batches:
            for part in slices(batch.column(text_col), max_texts=MAX_TEXTS):
                margins = score_rows(indicators(part), weights).astype(np.float64)
                yield batch.slice(part.first, part.n).filter(pa.array(sigmoid(slope * margins + offset) >= least))

    return docs.mapInArrow(run, docs.schema)
