"""Periodic runs against a brute-force search over all stretches."""

from __future__ import annotations

import random
import re

from gridcast.llm.periodic_runs import find_periodic_runs


def _brute_force(text: str | None) -> tuple[list[tuple[int, int, int]], str]:
    w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs, dropped = [], set()
    for q in range(1, len(w) // 4 + 1):
        start = 0
        while start + q < len(w):
            end = start + q
            while end < len(w) and w[end] == w[end - q]:
                end += 1
            shortest = min(p for p in range(1, q + 1) if all(w[i] == w[i - p] for i in range(start + p, end)))
            if end - start >= max(6, 4 * q) and shortest == q:
                runs.append((start, end - start, q))
                dropped.update(range(start + q, end))
            start = end - q + 1
    return sorted(runs, key=lambda r: (r[0], r[2])), " ".join(x for i, x in enumerate(w) if i not in dropped)


def test_runs_equal_brute_force(spark):
    rng = random.Random(5)
    texts = [None, "", " \n\t ", "a", "a a a a a", "a a a a a a", "é é é é é é x", "a b " * 4 + "a", "ab " * 100]
    for _ in range(300):  # made-up texts: loops within loops, broken here and there
        words = [rng.choice("abc") for _ in range(rng.randrange(1, 8))]
        for _ in range(rng.randrange(1, 4)):
            words = words * rng.randrange(1, 7) + [rng.choice("abcd") for _ in range(rng.randrange(4))]
        texts.append(rng.choice([" ", "  ", "\n"]).join(words[:150]))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    got = {r["doc_id"]: ([tuple(x) for x in r["runs"]], r["collapsed"])
           for r in find_periodic_runs(docs.repartition(3)).collect()}
    assert got == {i: _brute_force(t) for i, t in enumerate(texts)}


def test_long_text_of_frequent_words(spark):
    words = ["the", "of"] * 100_000 + ["end"] + ["the"] * 300_000
    docs = spark.createDataFrame([(None, " ".join(words))], "doc_id long, text string")
    (found,) = find_periodic_runs(docs).collect()
    assert [tuple(r) for r in found["runs"]] == [(0, 200_000, 2), (200_001, 300_000, 1)]
    assert found["doc_id"] is None and found["collapsed"] == "the of end the"


def test_no_documents(spark):
    assert find_periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
