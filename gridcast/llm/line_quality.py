"""Quality rules: counts over words and lines, and a line-labelling model.

A linear-chain conditional random field marks every line of a text as content or
boilerplate, from how the line looks and from its neighbours.  Viterbi decoding
finds the likeliest marks of the whole text, and the share of its bytes in
content lines decides whether it stays.  The model learns from documents labelled
as good or poor, whose lines stand for content and boilerplate.  They are joined end
to end in mixed order, so that the model also sees where one kind follows the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridcast.llm.textbatch import Slice, Words, byte_strings, owner, slices, sums, words
from gridcast.llm.training import labelled_texts

MIN_WORDS = 50
SLICE_BYTES = 4 << 20
JOINED = 8  # texts in one training sequence
CONTENT = 1

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_UPPER = np.zeros(256, dtype=bool)
_UPPER[65:91] = True
_END = np.zeros(256, dtype=bool)
_END[list(b".!?:;")] = True


class Model(NamedTuple):
    emit: np.ndarray  # features x labels
    move: np.ndarray  # label of a line x label of the next


class Lines(NamedTuple):
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # first line of each document
    word_first: np.ndarray  # first word of each line


def lines(part: Slice, of: Words) -> Lines:
    """The texts split at line feeds; an empty text has no line."""
    d, doc_sizes = part.data, np.diff(part.offsets)
    feeds = np.flatnonzero(d == 0x0A)
    starts = np.sort(np.concatenate([part.offsets[:-1][doc_sizes > 0], feeds + 1]))
    starts = starts[starts < len(d) + 1]
    # A feed at the end of a text leaves an empty last line, which holds nothing.
    starts = np.unique(starts[starts < len(d)])
    ends = np.append(starts[1:], len(d))
    ends = ends - (d[ends - 1] == 0x0A) if len(starts) else ends[:0]
    return Lines(starts, ends, np.searchsorted(starts, part.offsets),
                 np.searchsorted(of.starts, np.append(starts, len(d))))


def _joint(codes: list[np.ndarray]) -> np.ndarray:
    """One number per combination of codes."""
    out = np.zeros(len(codes[0]), dtype=np.int64)
    for code in codes:
        size = int(code.max(initial=0)) + 1
        if int(out.max(initial=0)) + 1 > (1 << 62) // size:
            out = np.unique(out, return_inverse=True)[1]
        out = out * size + code
    return out


class Counts(NamedTuple):
    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray


def measure(part: Slice) -> tuple[Counts, np.ndarray, Lines]:
    """Rule counts of each text, and the features of its lines."""
    d, of = part.data, words(part)
    cut = lines(part, of)
    n_words, doc = np.diff(of.first), owner(of.first)
    code = byte_strings(d, of.starts, of.ends).dictionary_encode().indices.to_numpy().astype(np.int64) \
        if len(doc) else np.zeros(0, np.int64)

    again = np.zeros(len(doc), dtype=bool)
    if len(doc) > 2:
        inside = np.flatnonzero(doc[:-2] == doc[2:])
        if len(inside):
            key = _joint([doc[inside], code[inside], code[inside + 1], code[inside + 2]])
            _, which, times = np.unique(key, return_inverse=True, return_counts=True)
            for k in range(3):
                again[inside[times[which] > 1] + k] = True

    line_doc, line_words = owner(cut.first), np.diff(cut.word_first)
    repeated = np.zeros(len(line_doc), dtype=bool)
    if len(line_doc):
        same = byte_strings(d, cut.starts, cut.ends).dictionary_encode().indices.to_numpy()
        key = _joint([line_doc, same.astype(np.int64)])
        repeated[:] = True
        repeated[np.unique(key, return_index=True)[1]] = False
        repeated &= line_words > 0

    chars = np.concatenate([[0], np.cumsum((d & 0xC0) != 0x80)])
    counts = Counts(n_words, sums(chars[of.ends] - chars[of.starts], of.first),
                    sums(_SYMBOL[d], part.offsets), sums(repeated, cut.first), sums(again, of.first))

    bounds = np.append(cut.starts, len(d))
    size = np.maximum(np.diff(bounds), 1)
    echo = np.zeros(len(doc), dtype=bool)
    echo[1:] = (code[1:] == code[:-1]) & (doc[1:] == doc[:-1])
    some = np.maximum(line_words, 1)
    last = d[np.maximum(cut.ends - 1, 0)] if len(d) else np.zeros(0, np.uint8)
    levels = [
        np.digitize(sums(_SYMBOL[d], bounds) / size, [0.005, 0.02, 0.05, 0.1]),
        np.digitize(sums(_UPPER[d], bounds) / size, [0.03, 0.1, 0.3, 0.6]),
        np.digitize(sums(echo, cut.word_first) / some, [0.01, 0.1, 0.5]),
        np.digitize(sums(again, cut.word_first) / some, [0.01, 0.2, 0.6]),
        np.digitize(line_words, [1, 3, 8, 20, 60]),
        np.digitize(size / some, [4, 6, 8, 12]),
        _END[last].astype(np.int64), repeated.astype(np.int64)]
    features = [np.ones(len(line_doc))]
    for level, n in zip(levels, (5, 5, 4, 4, 6, 5, 2, 2)):
        features.append((level[:, None] == np.arange(1, n)).astype(float))
    return counts, np.column_stack(features), cut


def _steps(first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each line number, the documents that have such a line, and those lines."""
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    for turn in range(int(sizes.max(initial=0))):
        docs = order[:np.searchsorted(-sizes[order], -turn, "left")]
        yield docs, first[docs] + turn


def viterbi(points: np.ndarray, move: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The likeliest labels of the lines of each document (of equal ones, the higher)."""
    best, back = points.copy(), np.zeros(points.shape, dtype=np.int64)
    turns = list(_steps(first))
    for _, at in turns[1:]:
        paths = best[at - 1][:, :, None] + move
        back[at] = paths.shape[1] - 1 - paths[:, ::-1].argmax(axis=1)
        best[at] += paths.max(axis=1)
    label = np.zeros(len(points), dtype=np.int64)
    ends = first[1:][np.diff(first) > 0] - 1
    label[ends] = points.shape[1] - 1 - best[ends][:, ::-1].argmax(axis=1)
    is_end = np.zeros(len(points) + 1, dtype=bool)
    is_end[ends] = True
    for _, at in reversed(turns[1:]):
        label[at - 1] = back[at, label[at]]
    return label


def fit(features: np.ndarray, labels: np.ndarray, first: np.ndarray, rounds: int = 300) -> Model:
    """Maximise the regularised likelihood by gradient steps over forward and backward sums."""
    n = len(labels)
    emit, move = np.zeros((features.shape[1], 2)), np.zeros((2, 2))
    steps = [at for _, at in _steps(first)]
    one_hot = np.eye(2)[labels]
    inner = np.ones(n, dtype=bool)
    inner[first[:-1][np.diff(first) > 0]] = False
    inner = np.flatnonzero(inner)
    seen = one_hot[inner - 1].T @ one_hot[inner]
    moments = [np.zeros_like(emit), np.zeros_like(move)]
    for _ in range(rounds):
        local = features @ emit
        local = np.exp(local - local.max(axis=1, keepdims=True))
        jump = np.exp(move)
        ahead, behind = local.copy(), np.ones((n, 2))
        for turn, at in enumerate(steps):
            if turn:
                ahead[at] *= ahead[at - 1] @ jump
            ahead[at] /= ahead[at].sum(axis=1, keepdims=True)
        for at in reversed(steps[1:]):
            sent = (behind[at] * local[at]) @ jump.T
            behind[at - 1] = sent / sent.sum(axis=1, keepdims=True)
        chance = ahead * behind
        chance /= chance.sum(axis=1, keepdims=True)
        pair = ahead[inner - 1][:, :, None] * jump * (local[inner] * behind[inner])[:, None, :]
        pair /= pair.sum(axis=(1, 2), keepdims=True)
        slopes = [features.T @ (one_hot - chance) / n - 1e-4 * emit,
                  (seen - pair.sum(axis=0)) / n - 1e-4 * move]
        for k, weights in enumerate((emit, move)):
            moments[k] = 0.9 * moments[k] + slopes[k]
            weights += 0.5 * moments[k]
    return Model(emit, move)


def train(docs: DataFrame, labels: DataFrame, label: str, per_label: int = 1000) -> Model | None:
    """Fit to the joined lines of about ``per_label`` documents of each label (1 good, 0 poor).

    Returns None if a label is missing.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0), SLICE_BYTES):
                _, features, cut = measure(part)
                bits = np.packbits(features.astype(bool), axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(part.first, part.n), batch.column(2).slice(part.first, part.n),
                     pa.array([bits[a:b].tobytes() for a, b in zip(cut.first[:-1], cut.first[1:])],
                              pa.binary())], names=["id", "label", "bits"])

    rows = (labelled_texts(docs, labels, label, per_label).select("text", "doc_id", label)
            .mapInArrow(run, "id long, label int, bits binary").where("length(bits) > 0").collect())
    rows.sort(key=lambda r: (r["id"] is None, r["id"], r["label"]))
    if {r["label"] for r in rows} != {0, 1}:
        return None
    rows = [rows[i] for i in np.random.default_rng(0).permutation(len(rows))]
    n_features = measure(Slice(0, np.frombuffer(b"a", np.uint8), np.array([0, 1])))[1].shape[1]
    width = -(-n_features // 8)
    bits = np.frombuffer(b"".join(bytes(r["bits"]) for r in rows), np.uint8).reshape(-1, width)
    sizes = np.array([len(r["bits"]) // width for r in rows])
    ends = np.concatenate([[0], np.cumsum(sizes)])
    return fit(np.unpackbits(bits, axis=1)[:, :n_features].astype(float),
               np.repeat([r["label"] for r in rows], sizes), np.unique([*ends[::JOINED], ends[-1]]))


def judge(docs: DataFrame, model: Model | None, min_content: float = 0.5, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """Counts, rule failures and the verdict on every whole text.

    ``base_failed``: under 50 words, or over half of the words lie in three-word
    windows that the text repeats.  ``kept``: the rules hold and content lines have at
    least ``min_content`` of the text's bytes.  Null and empty texts have no words.
    Without a model every line counts as content.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in slices(batch.column(1), SLICE_BYTES):
                counts, features, cut = measure(part)
                good = np.ones(len(features), dtype=np.int64)
                if model is not None:
                    good = viterbi(features @ model.emit, model.move, cut.first)
                size = cut.ends - cut.starts
                share = sums(size * (good == CONTENT), cut.first) / np.maximum(sums(size, cut.first), 1)
                failed = ((counts.n_words < MIN_WORDS)
                          | (100 * counts.n_repeat_words > 50 * counts.n_words))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, part.n), *map(pa.array, counts), pa.array(failed),
                     pa.array(~failed & (share >= min_content)), pa.array(share)], names=names)

    names = ["doc_id", *Counts._fields, "base_failed", "kept", "content_share"]
    return (docs.select(docs[id_col].cast("bigint").alias("doc_id"), docs[text_col].alias("text"))
            .mapInArrow(run, "doc_id long, " + ", ".join(f"{n} long" for n in Counts._fields)
                        + ", base_failed boolean, kept boolean, content_share double"))
