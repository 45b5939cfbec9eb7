"""Language of a text by multinomial naive Bayes over hashed character n-grams.

The n-grams are runs of one to three characters of the lower-cased text.  Training
counts them per language on a bounded sample.  Scoring looks up each n-gram's row
in the matrix of log-probabilities, which has a fixed size per language, and adds
the rows up per text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.textbatch import NOT_LETTER, Slice, owner, slices
from gridcast.llm.training import labelled_sample

BUCKETS = 1 << 14
UNKNOWN = "und"

# Lower case of the characters that two bytes can number, where it is a single one.
_LOWER = np.array([ord(chr(c).lower()) if len(chr(c).lower()) == 1 else c for c in range(1 << 16)])


class Model(NamedTuple):
    languages: list[str]
    log_probs: np.ndarray  # one row per n-gram bucket, one column per language
    priors: np.ndarray


def grams(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and document of every n-gram that has a letter in it."""
    chars = np.frombuffer(part.data.tobytes().decode().encode("utf-32-le"), "<u4").astype(np.int64)
    low = np.where(chars < len(_LOWER), _LOWER[np.minimum(chars, len(_LOWER) - 1)], chars)
    doc = owner(part.offsets)[(part.data & 0xC0) != 0x80]
    letter = ~NOT_LETTER[np.minimum(low, 255)]
    buckets, docs = [], []
    for n in (1, 2, 3):
        if len(low) < n:
            continue
        size = len(low) - n + 1
        code, any_letter = np.zeros(size, np.int64), np.zeros(size, bool)
        for k in range(n):
            code = (code << 21) | low[k:k + size]
            any_letter |= letter[k:k + size]
        keep = any_letter & (doc[:size] == doc[n - 1:])
        buckets.append(((code[keep] * 0x9E3779B97F4A7C1) >> 40) & (BUCKETS - 1))
        docs.append(doc[:size][keep])
    if not buckets:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(buckets), np.concatenate(docs)


def train(labelled: DataFrame, label: str = "lang", per_language: int = 2000) -> Model:
    """Count n-grams on about ``per_language`` texts of each language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch.column(1).to_pylist(), dtype=object)
            for part in slices(batch.column(0)):
                bucket, doc = grams(part)
                own = names[part.first:part.first + part.n]
                for name in set(own):
                    counts = np.bincount(bucket[(own == name)[doc]], minlength=BUCKETS)
                    totals[name] = totals.get(name, 0) + counts
        for name, counts in totals.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict(
                {"lang": [name] * len(at), "bucket": pa.array(at), "n": pa.array(counts[at])})

    usable = labelled.where(F.col("text").isNotNull()).select("doc_id", "text", F.col(label).alias("lang"))
    sizes = {r["lang"]: r["count"] for r in
             usable.where("lang is not null").groupBy("lang").count().collect()}
    languages = sorted(sizes)
    counts = np.ones((BUCKETS, len(languages)))
    place = {name: k for k, name in enumerate(languages)}
    for row in (labelled_sample(usable, "lang", per_language).select("text", "lang")
                .mapInArrow(run, "lang string, bucket long, n long")
                .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toLocalIterator()):
        counts[row["bucket"], place[row["lang"]]] += row["n"]
    total = sum(sizes.values())
    return Model(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32),
                 np.log([sizes[name] / total for name in languages]))


def predict(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (its posterior probability) of every whole text.

    A text that is null or has no letter, and any text if no language was
    learned, gets ``und`` with score 0.  Of equally likely languages, the first
    by name wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, log_probs, priors = shared.value
        names = np.array([*languages, UNKNOWN], dtype=object)
        for batch in batches:
            for part in slices(batch.column(1)):
                bucket, doc = grams(part)
                points = np.column_stack(
                    [np.bincount(doc, log_probs[bucket, k], part.n) for k in range(len(languages))]
                    or [np.zeros((part.n, 0))]) + priors
                text = part.data.tobytes()
                known = np.array([_has_letter(text[a:b]) for a, b in
                                  zip(part.offsets[:-1], part.offsets[1:])]) & bool(languages)
                if languages:
                    best = points.argmax(axis=1)
                    chance = 1 / np.exp(points - points.max(axis=1, keepdims=True)).sum(axis=1)
                else:
                    best, chance = np.zeros(part.n, np.int64), np.zeros(part.n)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, part.n),
                     pa.array(names[np.where(known, best, -1)], pa.string()),
                     pa.array(np.where(known, chance, 0.0))], names=["doc_id", "lang_pred", "score"])

    return (docs.select(docs[id_col].cast("bigint").alias("doc_id"), docs[text_col].alias("text"))
            .mapInArrow(run, "doc_id long, lang_pred string, score double"))


def _has_letter(text: bytes) -> bool:
    head = np.frombuffer(text[:256], np.uint8)
    if ((head < 128) & ~NOT_LETTER[head]).any():
        return True
    return any(c.isalpha() for c in text.decode())
