"""Token ids of a corpus as flat binary files that can be memory-mapped.

The folder holds, for each part of the corpus in ascending ``doc_id`` order,

* ``*.tok``: the ids of all its documents end to end, as little-endian unsigned
  16-bit integers, or 32-bit ones where the vocabulary needs them;
* ``*.off``: signed 64-bit offsets, in ids from the start of the part, of every
  document and of the end;
* ``*.doc``: the 64-bit ``doc_id`` of every document (the least 64-bit integer
  stands for null).

``index.json`` lists the parts with the number of ids before each, which are
prefix sums of the part sizes.  It is written last and names the files of the
attempts that succeeded, so repeated tasks do no harm.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from gridcast.llm.pieces import encode_slice
from gridcast.llm.textbatch import slices

NULL_ID = np.iinfo(np.int64).min
SLICE_BYTES = 4 << 20
KNOWN_PIECES = 400_000  # kept from one slice to the next


@lru_cache(maxsize=2)
def _tokenizer(text: str):
    """The tokenizer, and the ids of pieces that this process has encoded with it."""
    from tokenizers import Tokenizer

    made = Tokenizer.from_str(text)
    made.no_truncation()
    made.no_padding()
    return made, {}


def encode_pieces(spec: str, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the pieces end to end, and the number of ids of each."""
    # Spark keeps every core busy with a task of its own; more threads only add CPU time.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer, known = _tokenizer(spec)
    new = [p for p in pieces if p not in known]
    for piece, coded in zip(new, tokenizer.encode_batch_fast(new, add_special_tokens=False)):
        known[piece] = array("I", coded.ids).tobytes()
    coded = [known[p] for p in pieces]
    if len(known) > KNOWN_PIECES:
        known.clear()
    return np.frombuffer(b"".join(coded), np.uint32), np.fromiter(map(len, coded), np.int64, len(coded)) // 4


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    if "://" in folder or folder.startswith("file:"):
        return fs.FileSystem.from_uri(folder)
    return fs.LocalFileSystem(), folder


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0,
                      id_col: str = "doc_id", text_col: str = "text") -> dict:
    """Encode every whole text, end it with ``end_id`` and write the files.

    ``folder`` must be new and reachable from every executor.  A null text has
    only the end id.  Null ids come first; documents with equal ids are ordered
    by text.  Other columns are ignored.  Returns the content of ``index.json``.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = f.read()
    specials = tuple(t["content"].encode() for t in json.loads(spec).get("added_tokens", []))
    dtype = "<u2" if max(_tokenizer(spec)[0].get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
    shared = docs.sparkSession.sparkContext.broadcast(spec)
    store, path = _open(folder)
    store.create_dir(path, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex[:8]}"
        store, path = _open(folder)
        n_docs = n_tokens = 0
        with (store.open_output_stream(f"{path}/{name}.tok") as tokens,
              store.open_output_stream(f"{path}/{name}.off") as offsets,
              store.open_output_stream(f"{path}/{name}.doc") as ids):
            for batch in batches:
                keys = batch.column(0).fill_null(int(NULL_ID)).to_numpy()
                ids.write(keys.astype("<i8").tobytes())
                for piece in slices(batch.column(1), SLICE_BYTES):
                    flat, first = encode_slice(piece, partial(encode_pieces, shared.value), specials)
                    tokens.write(np.insert(flat, first[1:], end_id).astype(dtype).tobytes())
                    begins = first[:-1] + np.arange(piece.n) + n_tokens
                    offsets.write(begins.astype("<i8").tobytes())
                    n_docs += piece.n
                    n_tokens += len(flat) + piece.n
            offsets.write(np.array([n_tokens], "<i8").tobytes())
        if n_docs:
            yield pa.RecordBatch.from_pydict(
                {"part": [part], "name": [name], "docs": [n_docs], "tokens": [n_tokens]})

    parts = (docs.select(docs[id_col].cast("bigint").alias("id"), docs[text_col].alias("text"))
             .repartitionByRange("id").sortWithinPartitions("id", "text")
             .mapInArrow(write, "part long, name string, docs long, tokens long").collect())
    index, base = {"dtype": dtype, "end_id": end_id, "parts": []}, 0
    for row in sorted(parts):
        index["parts"].append({"name": row["name"], "docs": row["docs"],
                               "tokens": row["tokens"], "start": base})
        base += row["tokens"]
    with store.open_output_stream(f"{path}/index.json") as out:
        out.write(json.dumps(index).encode())
    return index


def map_file(folder: str, name: str, dtype: str) -> np.ndarray:
    """A file's integers: memory-mapped on a mounted file system, read elsewhere."""
    store, path = _open(folder)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(f"{path}/{name}", dtype=dtype, mode="r")
    with store.open_input_file(f"{path}/{name}") as f:
        return np.frombuffer(f.read(), dtype)


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = False) -> DataFrame:
    """One row per document of the files: ``doc_id``, ``start`` (ids before it in
    the corpus), ``n_tokens`` with the end id, ``ids_crc32`` (of its ids as
    little-endian unsigned 32-bit integers) and, if asked for, ``token_ids``.
    """
    store, path = _open(folder)
    with store.open_input_file(f"{path}/index.json") as f:
        index = json.loads(f.read())
    shared = spark.sparkContext.broadcast(index)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dtype = shared.value["dtype"]
        for number in (n for batch in batches for n in batch.column(0).to_pylist()):
            part = shared.value["parts"][number]
            tokens = map_file(folder, part["name"] + ".tok", dtype)
            offsets = map_file(folder, part["name"] + ".off", "<i8")
            docs = map_file(folder, part["name"] + ".doc", "<i8")
            for at in range(0, len(docs), 1000):
                own = offsets[at:at + 1001]
                ids = docs[at:at + 1000]
                out = {
                    "doc_id": pa.array(np.asarray(ids), mask=np.asarray(ids) == NULL_ID),
                    "start": pa.array(own[:-1] + part["start"]),
                    "n_tokens": pa.array(np.diff(own)),
                    "ids_crc32": pa.array([zlib.crc32(tokens[a:b].astype("<u4").tobytes())
                                           for a, b in zip(own[:-1], own[1:])], pa.int64())}
                if with_ids:
                    out["token_ids"] = pa.array(
                        [tokens[a:b].astype(np.int64) for a, b in zip(own[:-1], own[1:])],
                        pa.list_(pa.int64()))
                yield pa.RecordBatch.from_pydict(out)

    n = len(index["parts"])
    return spark.range(0, n, 1, max(1, n)).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long"
        + ", token_ids array<long>" * with_ids)
