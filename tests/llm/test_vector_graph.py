"""Nearest neighbours from graphs against the exact ones."""

from __future__ import annotations

import numpy as np
import pytest

from gridcast.llm.vector_graph import build_index, nearest

SCHEMA = "vec_id long, embedding array<float>, rank int"


def _exact(vectors: dict[int, np.ndarray], query: int, k: int) -> list[tuple[float, int]]:
    gaps = [(float(np.sqrt(((v - vectors[query]) ** 2).sum())), i) for i, v in vectors.items()
            if i != query and len(v) == len(vectors[query])]
    return sorted(gaps)[:k]


@pytest.mark.parametrize("most_rows", [300, 5000])
def test_recall_and_scores(spark, most_rows):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 24))
    vectors = centres[rng.integers(0, 20, 2000)] + 0.3 * rng.normal(size=(2000, 24))
    vectors[500:900] = vectors[0]  # many copies
    vectors = vectors.astype(np.float32)
    rows = spark.createDataFrame([(i, v.tolist(), 7) for i, v in enumerate(vectors)], SCHEMA)
    index = build_index(rows, most_rows=most_rows, least_rows=most_rows)
    assert index.count() == 2000
    known = dict(enumerate(vectors.astype(np.float64)))
    found: dict[int, list] = {}
    for r in nearest(index, rows.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        assert r["score"] == pytest.approx(np.linalg.norm(known[r["query_id"]] - known[r["vec_id"]]), rel=1e-12)
        found.setdefault(r["query_id"], []).append((r["score"], r["vec_id"]))
    assert set(found) == set(range(0, 2000, 50))
    hits = 0
    for query, rows in found.items():
        assert rows == sorted(rows) and len(rows) == 10 and query not in {i for _, i in rows}
        hits += len({i for _, i in rows} & {i for _, i in _exact(known, query, 10)})
    assert hits >= 0.95 * 10 * len(found)
    assert [i for _, i in found[0]] == list(range(500, 510))  # the copies with the smallest ids


def test_odd_vectors(spark):
    rows = [(1, [1.0, 0.0], 0), (2, [0.0, 1.0], 0), (3, [1.0, 0.0], 0), (4, None, 0), (5, [], 0), (6, [0.0, 0.0], 0),
            (7, [1.0, None], 0), (8, [float("nan"), 1.0], 0), (9, [float("inf"), 1.0], 0), (10, [1.0, 2.0, 3.0], 0),
            (11, [1.0, 2.0, 4.0], 0), (12, [5.0], 0)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = [tuple(r)[:3] for r in nearest(build_index(table), table).collect()]
    assert sorted(got) == [(1, 1, 3), (1, 2, 2), (2, 1, 1), (2, 2, 3), (3, 1, 1), (3, 2, 2), (10, 1, 11), (11, 1, 10)]


def test_no_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    some = spark.createDataFrame([(1, [1.0], 0)], SCHEMA)
    assert nearest(build_index(none), some).count() == 0
    assert nearest(build_index(some), none).count() == 0
