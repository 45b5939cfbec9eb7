"""BPE automaton and token files against the tokenizers library."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import subprocess
import sys
import time
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridcast.llm.bpe_automaton import Automaton, encode_documents
from gridcast.llm.token_files import read_token_files, write_token_files

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = ["", None, "a<|endoftext|>b  <|endoftext|> c", "  two  spaces ", "\n\n\nA\n \nB   x　y", "x\n ",
       "don't can't I'LL ''s", "a" * 500, "=====---   ====", "日本語 テスト Привет 🙂🙂 x🙂", "12345 67.8½ ²",
       "\t\tx\r\n\r\ny \n", "a\u0085 b", "\x1c \x1d a\x1f b", "\n", "\n ", "é é. É,"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


@pytest.fixture(scope="module")
def automaton():
    with open(FILE, encoding="utf-8") as f:
        return Automaton.from_json(f.read())


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from("abest '\n\té.,1<|>endoftx 日"), max_size=30), min_size=1))
def test_automaton_encodes_like_the_library(library, automaton, texts):
    ids, sizes = automaton.encode_pieces(texts)
    want = [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert sizes.tolist() == [len(w) for w in want]
    assert ids.tolist() == list(itertools.chain(*want))


def test_very_long_words(library, automaton):
    rng = random.Random(1)
    words = ["".join(rng.choices(letters, k=n)) for letters, n in
             [("ACGT", 200_000), ("abcdefghijklmnopqrstuvwxyz", 50_000), ("é日я", 20_000), ("a", 30_000), ("-=", 9_000),
              ("etaoin", 99), ("etaoin", 100), ("etaoin", 8192), ("etaoin", 8193)]]
    want = [library.encode(w, add_special_tokens=False).ids for w in words]
    began = time.monotonic()
    ids, sizes = automaton.encode_pieces(words)
    assert time.monotonic() - began < 20
    assert sizes.tolist() == [len(w) for w in want] and ids.tolist() == list(itertools.chain(*want))


def test_transitions_equal_the_written_out_automaton():
    merges = [("a", "a"), ("a", "b"), ("aa", "b"), ("b", "ab"), ("aa", "aa")]
    vocabulary = {t: i for i, t in enumerate(["a", "b", *[x + y for x, y in merges]])}
    made = Automaton(vocabulary, merges, {})
    after = {0: {0, 1}, 1: {0, 1}}  # token: tokens that may follow it
    for u, v in merges:
        u, v, w = vocabulary[u], vocabulary[v], vocabulary[u + v]
        if v not in after[u]:
            continue
        after[w] = set(after[v])
        after[u].discard(v)
        for follow in after.values():
            if u in follow:
                follow.add(w)
    pairs = np.array(list(itertools.product(after, after)))
    assert made.follows(*pairs.T).tolist() == [b in after[a] for a, b in pairs]


def test_documents_round_trip(spark, library):
    rows = [(i, t, "old") for i, t in enumerate(ODD)] + [(0, "again", "old")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = {(r["doc_id"], r["text"]): r for r in encode_documents(docs, FILE).collect()}
    assert len(got) == len(rows)
    for i, text, _ in rows:
        row, text = got[i, text], text or ""
        ids = library.encode(text, add_special_tokens=False).ids
        assert (row["n_tokens"], row["token_ids"]) == (len(ids), ids)
        assert row["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert encode_documents(docs.limit(0), FILE).isEmpty()


def test_token_files_are_read_back(spark, library, tmp_path):
    rows = [(i * 7 % 17, t) for i, t in enumerate(ODD)] + [(None, "no id"), (3, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    write_token_files(docs, str(tmp_path / "files"), FILE)
    got = sorted(read_token_files(spark, str(tmp_path / "files"), with_ids=True).collect(), key=lambda r: r["start"])
    start = 0
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    for row, (doc_id, text) in zip(got, order, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        assert (row["doc_id"], row["start"], row["n_tokens"], row["token_ids"]) == (doc_id, start, len(ids), ids)
        assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    write_token_files(docs.limit(0), str(tmp_path / "none"), FILE)
    assert read_token_files(spark, str(tmp_path / "none")).isEmpty()


def test_a_task_encodes_in_one_thread():
    script = """
import os, sys
from gridcast.llm.token_files import encode_pieces
spec = open(sys.argv[1], encoding="utf-8").read()
encode_pieces(spec, ["one"])
before = len(os.listdir("/proc/self/task"))
encode_pieces(spec, [f" word{i}" for i in range(20_000)])
print(len(os.listdir("/proc/self/task")) - before, os.environ["TOKENIZERS_PARALLELISM"])
"""
    settings = {k: v for k, v in os.environ.items() if k != "TOKENIZERS_PARALLELISM"}
    settings["PYTHONPATH"] = os.pathsep.join(sys.path)
    ran = subprocess.run([sys.executable, "-c", script, FILE], env=settings, capture_output=True, text=True, check=True)
    assert ran.stdout.split() == ["0", "false"]
