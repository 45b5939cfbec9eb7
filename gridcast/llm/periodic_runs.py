"""Stretches of a text in which the same few words come again and again.

A run is a stretch of consecutive words that repeats with a period: words one
period apart are equal.  It counts from four periods and six words on, and is as
long as it can be.  Such stretches come from broken generators, templates and
padding; language models learn to loop from them.

One pass goes over the words of a text.  Each word is compared with earlier
occurrences of it, and for every distance (lag) at which words match just now it
is known for how many words they have done so.  When the words at a lag stop
matching, the run is reported at once if it is long enough.

A frequent word has too many earlier occurrences to follow all.  Inside a run of
period p, the nearest earlier occurrence of the last k >= p words lies exactly p
words back.  So for each width k = 1, 2, 4, ... only that nearest occurrence is
followed, where its lag is over k / 2 and at most k.  No run is lost, and the
work for a text of n words grows with n log n, whatever they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gridcast.llm.textbatch import Slice, Words, byte_strings, owner, ranges, slices, words

MIN_WORDS = 6
MIN_PERIODS = 4
RUNS = "array<struct<start:long, length:long, period:long>>"


def _lags_to_follow(codes: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words and the lags at which they may continue a run, by word, each pair once.

    ``codes`` are equal for equal words.  A stretch of words gets its name from the
    names of its two halves, so equal names mean equal words, not just equal hashes.
    """
    at, name, width = np.arange(len(codes)), codes.astype(np.int64), 1
    found = [(at[:0], at[:0])]
    while len(at):
        order = np.lexsort((name, doc[at])) if width == 1 else np.argsort(name, kind="stable")
        place, own = at[order], name[order]
        new = np.ones(len(order) + 1, dtype=bool)  # does another name start here?
        new[1:-1] = own[1:] != own[:-1]
        if width == 1:
            new[1:-1] |= doc[place[1:]] != doc[place[:-1]]
        lag = np.diff(place, prepend=0)
        near = ~new[:-1] & (2 * lag > width) & (lag <= width)
        found.append((place[near], lag[near]))

        again = ~(new[:-1] & new[1:])  # a name that comes once is in no run
        named = np.full(len(codes), -1)
        named[place[again]] = np.cumsum(new[:-1])[again]
        at = np.flatnonzero(named >= 0)
        at = at[at >= width]
        at = at[(named[at - width] >= 0) & (doc[at - width] == doc[at])]
        name = named[at - width] * (len(order) + 1) + named[at]
        width *= 2
    at, lag = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(at, kind="stable")
    return at[order], lag[order]


def _follow(at: np.ndarray, lags: np.ndarray) -> list[tuple[int, int, int]]:
    """First word, length and period of every run, given the lags to follow at each word."""
    runs = []

    def end(word: int, lag: int, matched: int) -> None:
        length = matched + lag
        if length >= max(MIN_WORDS, MIN_PERIODS * lag):
            runs.append((word + 1 - length, length, lag))

    widths = 1 << np.ceil(np.log2(np.maximum(lags, 1))).astype(np.int64)
    before: dict[int, int] = {}  # lag: words matched up to the last word
    active: dict[int, int] = {}  # the same up to this word
    now = -1
    for word, lag, width in zip(at.tolist(), lags.tolist(), widths.tolist()):
        if word != now:
            for old in before.keys() - active.keys():
                end(now - 1, old, before[old])
            before, active = active, {}
            if word != now + 1:
                for old, matched in before.items():
                    end(now, old, matched)
                before = {}
            now = word
        active[lag] = before.get(lag, width - 1) + 1
    for old in before.keys() - active.keys():
        end(now - 1, old, before[old])
    for old, matched in active.items():
        end(now, old, matched)
    return runs


def _runs_of(part: Slice, found: Words) -> np.ndarray:
    """Columns start, length and period of all runs of a slice, by start, then period."""
    codes = byte_strings(part.data, found.starts, found.ends).dictionary_encode().indices
    runs = _follow(*_lags_to_follow(codes.to_numpy(), owner(found.first)))
    runs = np.array(runs, dtype=np.int64).reshape(-1, 3)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(part: Slice, found: Words, runs: np.ndarray) -> pa.Array:
    """Each text with only the first period of every run, words joined by one space."""
    begins, length, period = runs.T
    change = np.zeros(len(found.starts) + 1, dtype=np.int64)
    np.add.at(change, begins + period, 1)
    np.add.at(change, begins + length, -1)
    kept = np.cumsum(change[:-1]) == 0
    doc = owner(found.first)[kept]
    last = np.ones(len(doc), dtype=bool)
    last[:-1] = doc[1:] != doc[:-1]
    starts = found.starts[kept]
    sizes = found.ends[kept] - starts + ~last  # room for the space after each word but the last
    data = np.append(part.data, np.uint8(0))[ranges(starts, sizes)]
    data[np.cumsum(sizes)[~last] - 1] = 0x20
    offsets = np.zeros(part.n + 1, dtype=np.int64)
    np.cumsum(np.bincount(doc, sizes, part.n).astype(np.int64), out=offsets[1:])
    return pa.Array.from_buffers(pa.large_string(), part.n,
                                 [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def find_periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of every whole text.

    ``runs`` has ``start`` (number of the first word, from 0), ``length`` and
    ``period`` in words of every run, by start, then period.  ``collapsed`` is the
    text with the first period of each run only, its words joined by one space.
    Runs may overlap.  A text that is null, empty or without words has no runs and
    an empty ``collapsed``.  Ids are passed on as they are, repeated or null, and
    other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                found = words(part)
                runs = _runs_of(part, found)
                doc = np.searchsorted(found.first, runs[:, 0], "right") - 1
                first = np.searchsorted(doc, np.arange(part.n + 1)).astype(np.int32)
                columns = [runs[:, 0] - found.first[doc], runs[:, 1], runs[:, 2]]
                fields = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, part.n), pa.ListArray.from_arrays(first, fields),
                     pc.cast(_collapsed(part, found, runs), pa.string())], names=["doc_id", "runs", "collapsed"])

    return (docs.select(docs[id_col].cast("bigint").alias("doc_id"), docs[text_col].alias("text"))
            .mapInArrow(run, f"doc_id long, runs {RUNS}, collapsed string"))
