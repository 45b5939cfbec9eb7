"""Near duplicates, repeated passages and benchmark leaks against brute force."""

from __future__ import annotations

import hashlib
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from gridcast.llm import decontamination, simhash_dedup, substring_dedup
from gridcast.llm.components import connected_components


def _texts(n: int, seed: int) -> list[tuple[int, str]]:
    """Made-up texts that share passages, with small changes."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 7)))
    passages = [" ".join(word() for _ in range(40)) for _ in range(12)]
    rows = []
    for i in range(n):
        words = " ".join(rng.choice(passages) for _ in range(rng.randrange(1, 4))).split(" ")
        if rng.random() < 0.5:
            words[rng.randrange(len(words))] = word()
        rows.append((i, rng.choice([" ", "  ", "\n"]).join(words)))
    return rows


def _fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("crowded", [1, 2000])
def test_near_duplicates(spark, crowded):
    rows = _texts(150, 1) + [(900, None), (901, ""), (902, "One"), (903, "one two É"), (904, "x" * 5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r[0]: (r[1] % (1 << 64), r[2]) for r in
           simhash_dedup.near_duplicates(docs, 4, 6, crowded=crowded).collect()}
    prints = {i: _fingerprint(t) for i, t in rows}
    assert {i: g[0] for i, g in got.items()} == prints
    group = {i: i for i in prints}
    for _ in prints:
        new = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 6) for i in prints}
        if new == group:
            break
        group = new
    assert {i: g[1] for i, g in got.items()} == group


def test_one_of_each_group_stays(spark):
    rows = [(2, "a b c d e", 1), (1, "a b c d e", 2), (1, "a b c d e", 2), (None, "a b c d e", 3), (5, "q r s t u", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    kept = simhash_dedup.keep_one_of_each_group(docs, 4, 4)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 1, 5]
    assert simhash_dedup.keep_one_of_each_group(docs.limit(0), 4, 4).isEmpty()


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(1000, 1000 + i) for i in range(200)] + [(7, 7), (None, 3)]
    got = {r["node"]: r["component"] for r in
           connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(61), 0), **dict.fromkeys(range(1000, 1200), 1000)}


def test_repeated_passages(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "SORT_STRINGS", 500)
    rows = _texts(120, 2) + [(900, None), (901, "a" * 400), (902, "a" * 49), (903, "b" + "a" * 60), (903, "a" * 70)]
    random.Random(0).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    texts, first = [(i, (t or "").encode()) for i, t in rows], {}
    for i, t in texts:
        for k in range(len(t) - 49):
            first[t[k:k + 50]] = min(first.get(t[k:k + 50], i), i)
    want = []
    for i, t in texts:
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - 49):
            gone[k:k + 50] |= first[t[k:k + 50]] < i
        kept = np.frombuffer(t, np.uint8)[~gone].tobytes()
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        want.append((i, len(t), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    found = substring_dedup.remove_repeated_passages(docs).drop("kept")
    assert sorted(map(tuple, found.collect())) == sorted(want)
    assert sum(w[2] for w in want) > 1000
    assert substring_dedup.remove_repeated_passages(docs.limit(0)).isEmpty()


def test_repeated_passages_over_many_shards(spark, monkeypatch):
    docs = spark.createDataFrame(_texts(120, 4), "doc_id long, text string").repartition(4)
    want = sorted(map(tuple, substring_dedup.remove_repeated_passages(docs).collect()))
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", substring_dedup.CHUNK_BYTES // 50)
    assert sorted(map(tuple, substring_dedup.remove_repeated_passages(docs).collect())) == want
    assert sum(r[2] for r in want) > 1000


def test_surroundings_of_many_shards_are_made_together():
    texts = [t.encode() for _, t in _texts(60, 5)]
    offsets, shards = np.cumsum([0, *map(len, texts)]), 300
    data = np.frombuffer(b"".join(texts), np.uint8)
    anchors = np.unique(substring_dedup.anchor_runs(data, offsets).hash)
    sizes = np.diff(substring_dedup._shard_parts(anchors, shards))
    chunk = pa.RecordBatch.from_pylist([{
        "chunk": 0, "ids": np.arange(60).tobytes(), "offsets": offsets.tobytes(),
        "text": pa.compress(data.tobytes(), "zstd", asbytes=True),
        "lists": [{"shard": s, "shared": np.packbits(np.ones(n, bool)).tobytes()} for s, n in enumerate(sizes) if n]}])
    made = list(substring_dedup._surroundings(shards)([chunk]))
    assert len(made) <= 16
    assert [s for batch in made for s in batch["shard"].to_pylist()] == np.flatnonzero(sizes).tolist()


def test_benchmark_leaks(spark):
    rng = random.Random(3)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    item, other = words(40), words(25)
    changed = item.copy()
    changed[20] = "different"
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(other)), (3, None), (4, ""), (5, "two words")],
                                  "item_id long, text string")
    rows = [(1, words(100) + [w.upper() for w in item] + words(9)), (2, words(50) + changed), (3, words(200)),
            (4, words(30) + item[:15]), (5, ["Two", "words"]), (6, ["two", "words", "more"]), (7, []), (8, other + item)]
    docs = spark.createDataFrame([(i, "  ".join(t)) for i, t in rows] + [(9, None)], "doc_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["similarity"] for r in decontamination.find_leaks(docs, items).collect()}
    # The word changed in the second document leaves 31 of 41 shingles: under 0.8.
    assert got == {(1, 1): 1.0, (5, 5): 1.0, (8, 1): 1.0, (8, 2): 1.0}
    clean = decontamination.drop_leaks(docs, items)
    assert sorted(r["doc_id"] for r in clean.collect()) == [2, 3, 4, 6, 7, 9]
    assert decontamination.drop_leaks(docs, items.limit(0)).count() == 9


def test_benchmark_leaks_against_all_windows(spark):
    rng = random.Random(11)  # made-up items and texts that hold changed parts of them
    words = lambda n, of=10**6: [f"w{rng.randrange(of)}" for _ in range(n)]
    items = [words(rng.choice([7, 30, 45, 60])) for _ in range(25)] + [words(40, 2), ["la"] * 30]
    texts = [["la"] * 300, ["la"] * 28, items[3][4:], words(60, 2) + items[25]]
    for _ in range(300):
        item = rng.choice(items).copy()
        for _ in range(rng.randrange(3)):
            item[rng.randrange(len(item))] = "other"
        half = rng.randrange(len(item))
        item = rng.choice([item, item[half:] + item[:half], item[rng.randrange(8):]])
        texts.append(words(rng.randrange(30)) + item + words(rng.randrange(30)))
    shingles = lambda text: [" ".join(text[i:i + 5]) for i in range(max(len(text) - 4, 1))]
    want = {}
    for i, text in enumerate(texts):
        own = shingles(text)
        for j, item in enumerate(map(shingles, items)):
            if set(own) & set(item):
                sides = ((Counter(own[max(a, 0):a + len(item)]), Counter(item)) for a in range(1 - len(item), len(own)))
                best = max((a & b).total() / (a | b).total() for a, b in sides)
                if best >= 0.8:
                    want[i, j] = pytest.approx(best)
    found = decontamination.find_leaks(
        spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]): r["similarity"] for r in found} == want and len(want) > 80


def test_fingerprints_of_similar_windows_lie_within_the_radius():
    rng = np.random.default_rng(4)
    hashes = rng.integers(0, 1 << 64, (4000, 45), dtype=np.uint64)  # 40 shingles each, 35 of them shared
    sides = [decontamination.simhash(part.ravel(), np.arange(0, part.size + 1, 40)) for part in (hashes[:, :40], hashes[:, 5:])]
    assert (np.bitwise_count(sides[0] ^ sides[1]) <= 20).mean() > 0.999


def test_a_long_text_of_one_word_is_searched_quickly(spark):
    items = spark.createDataFrame([(1, "word " * 2000)], "item_id long, text string")
    began = time.monotonic()
    (found,) = decontamination.find_leaks(spark.createDataFrame([(1, "word " * 100_000)], "doc_id long, text string"), items).collect()
    assert found["similarity"] == 1 and found["first_word"] == 0 and time.monotonic() - began < 20
