"""Shared steps of the text classifiers: folds, bounded samples and calibration."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """Reproducible fold number of a document, from its id alone (null id: 0)."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds, F.lit(0))


def labelled_sample(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of every non-null label, or all where there are fewer.

    Rows are chosen by a hash of ``doc_id``, so the sample is reproducible.  Adds
    ``rate``, the share of its label's rows that each sampled row stands for.
    """
    rates = (rows.where(F.col(label).isNotNull()).groupBy(label).count()
             .select(F.col(label).alias("_label"), F.least(F.lit(1.0), per_label / F.col("count")).alias("rate")))
    place = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return (rows.join(F.broadcast(rates), F.col(label) == F.col("_label"))
            .where(place < F.col("rate")).drop("_label"))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_label: int) -> DataFrame:
    """``doc_id``, ``text``, ``label`` (int) and ``rate`` of a bounded sample of labelled documents.

    Only the labels are sampled and broadcast, so the texts aren't shuffled.
    """
    sample = labelled_sample(labels.select("doc_id", F.col(label).cast("int").alias(label)), label, per_label)
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray, weights: np.ndarray | None = None) -> tuple[float, float]:
    """Slope and offset of a logistic curve from margins to P(label = 1), by Newton steps."""
    weights = np.ones(len(margins)) if weights is None else weights
    ones = float(weights[labels == 1].sum())
    zeros = float(weights.sum()) - ones
    target = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    x = np.column_stack([margins, np.ones(len(margins))])
    at = np.array([0.0, np.log((ones + 1) / (zeros + 1))])
    for _ in range(50):
        p = sigmoid(x @ at)
        slope = x.T @ (weights * (p - target)) + 1e-3 * at * [1, 0]
        curve = (x * (weights * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        at -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return float(at[0]), float(at[1])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))
