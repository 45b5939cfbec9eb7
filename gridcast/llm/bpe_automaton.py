"""Byte-pair encoding and decoding by a deterministic tokenization automaton.

The automaton reads tokens.  It accepts exactly the token sequences that the
merges produce, so a word has one accepted path, and its labels are the word's
tokens.  It grows by one gadget per merge, in merge order.  At first one state
has an arc to itself for every single-byte token.  The gadget of the merge
``u v -> w``

* removes the ``v`` arc from the state that ``u`` arcs lead to, since ``v`` can
  no longer follow ``u``;
* lets ``w`` leave every state that ``u`` leaves;
* leads ``w`` to a copy of the state that ``v`` arcs led to before.

The state after an arc depends on its label alone.  Written out, a vocabulary
of 50,000 tokens has about a billion arcs, so the transition table keeps the
gadgets: whether ``w`` leaves the state after ``x`` follows from the gadgets
that made ``x`` and ``w`` and from the removed arcs, in a few table reads.
Words are encoded together, one byte position after another, in numpy; a word of
100 bytes or more is encoded by itself, in time proportional to its length.

Pre-splitting follows the byte-level pre-tokenizer.  Special tokens in a text
become their own ids.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from gridcast.llm.pieces import encode_slice
from gridcast.llm.textbatch import ranges, slices

SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SLICE_BYTES = 16 << 20
LONG_WORD = 100  # bytes from which a word is encoded by itself
BLOCK = 1 << 13
_ALWAYS = np.int64(1) << 40


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class IntTable:
    """A fixed map from non-negative integers to integers, read in bulk."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        bits = max(4, int(len(keys) * 4).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.full(1 << bits, -1, dtype=np.int64)
        self.values = np.full(1 << bits, -1, dtype=np.int64)
        keys, values, at = keys.astype(np.int64), values.astype(np.int64), self._slot(keys)
        while len(keys):
            free = self.keys[at] < 0
            self.keys[at[free]] = keys[free]
            placed = self.keys[at] == keys
            self.values[at[placed]] = values[placed]
            keys, values, at = keys[~placed], values[~placed], (at[~placed] + 1) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        spread = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (spread >> self.shift).astype(np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, -1 where there is none."""
        at = self._slot(keys)
        found = self.keys[at]
        out = np.where(found == keys, self.values[at], -1)
        left = np.flatnonzero((found != keys) & (found >= 0))
        while len(left):
            at[left] = (at[left] + 1) & self.mask
            found = self.keys[at[left]]
            hit = found == keys[left]
            out[left[hit]] = self.values[at[left[hit]]]
            left = left[~hit & (found >= 0)]
        return out


class Automaton:
    """The compiled automaton of one vocabulary file's model."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]],
                 specials: dict[str, int]):
        letters = byte_letters()
        size = max([*vocabulary.values(), *specials.values()], default=-1) + 1
        self.size = size
        labels = [b""] * size
        for token, i in vocabulary.items():
            labels[i] = bytes(letters[c] for c in token)
        for token, i in specials.items():
            labels[i] = token.encode()
        self.labels = pa.array(labels, pa.large_binary())
        self.specials = specials
        self.special_split = (regex.compile("(" + "|".join(map(regex.escape, specials)) + ")")
                              if specials else None)
        self._compile([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges])
        arcs = {i: labels[i] for i in vocabulary.values() if self.live[i]}
        self._spell(arcs)

    def _compile(self, gadgets: list[tuple[int, int, int]]) -> None:
        """Add the merge gadgets in order."""
        self.left = np.full(self.size, -1, dtype=np.int64)
        self.right = np.full(self.size, -1, dtype=np.int64)
        self.born = np.full(self.size, -1, dtype=np.int64)
        for rank, (u, v, w) in enumerate(gadgets):
            if self.born[w] >= 0:
                raise ValueError("two merges make the same token")
            self.left[w], self.right[w], self.born[w] = u, v, rank
        u, v, w = np.array(gadgets, dtype=np.int64).reshape(-1, 3).T
        self.removed = IntTable(u * self.size + v, np.arange(len(u)))
        # A merge whose pair can no longer meet when its turn comes adds no arc.
        self.live = np.ones(self.size, dtype=bool)
        self.live[w] = self.follows(u, v, np.arange(len(u)))
        for i in w[~(self.live[u] & self.live[v])]:
            self.live[i] = False

    def _spell(self, arcs: dict[int, bytes]) -> None:
        """A byte tree that finds every arc label at a position of a word."""
        nodes, ends = {b"": 0}, {}
        for i, label in arcs.items():
            for n in range(1, len(label) + 1):
                nodes.setdefault(label[:n], len(nodes))
            ends[nodes[label]] = i
        self.next = IntTable(np.array([nodes[x[:-1]] * 256 + x[-1] for x in nodes if x]),
                             np.array([n for x, n in nodes.items() if x]))
        self.token_at = np.full(len(nodes), -1, dtype=np.int64)
        self.token_at[list(ends)] = list(ends.values())

    def follows(self, x: np.ndarray, w: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
        """Whether a ``w`` arc leaves the state after ``x``, once the gadgets up to
        ``before`` are in place (all by default)."""
        time = np.full(len(x), _ALWAYS) if before is None else before.astype(np.int64)
        out = np.ones(len(x), dtype=bool)
        todo = np.arange(len(x))
        while len(todo):
            gone = self.removed.get(x * self.size + w)
            gone = (gone >= 0) & (gone < time)
            out[todo[gone]] = False
            born_x, born_w = self.born[x], self.born[w]
            on = np.flatnonzero(~gone & ((born_x >= 0) | (born_w >= 0)))
            todo, x, w, born_x, born_w = todo[on], x[on], w[on], born_x[on], born_w[on]
            by_w = born_w >= born_x  # the younger token's gadget decides
            time = np.where(by_w, born_w + 1, born_x)
            x, w = np.where(by_w, x, self.right[x]), np.where(by_w, self.left[w], w)
        return out

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pre-split words end to end, and the number of ids of each."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(lengths, kind="stable")
        sizes = np.zeros(len(words), dtype=np.int64)
        found, owners = [], []
        cuts = np.flatnonzero(np.diff(lengths[order], prepend=-1, append=-1))
        for begin, end in zip(cuts[:-1], cuts[1:]):
            group, length = order[begin:end], int(lengths[order[begin]])
            if length >= LONG_WORD:
                for i in group:
                    found.append(self._long_word(np.frombuffer(words[i], np.uint8)))
                    owners.append(np.full(len(found[-1]), i))
                    sizes[i] = len(found[-1])
                continue
            text = np.frombuffer(b"".join([words[i] for i in group]), np.uint8)
            last = self._last_tokens(text.reshape(len(group), length).T.astype(np.int64))
            # Arc labels backwards from the end of each word.
            at, rows = np.full(len(group), length), np.arange(len(group))
            while len(rows):
                token = last[at[rows], rows]
                found.append(token)
                owners.append(group[rows])
                sizes[group[rows]] += 1
                at[rows] -= self.label_sizes[token]
                rows = rows[at[rows] > 0]
        if not found:
            return np.zeros(0, np.int64), sizes
        ids, owners = np.concatenate(found)[::-1], np.concatenate(owners)[::-1]
        return ids[np.argsort(owners, kind="stable")], sizes

    def _last_tokens(self, text: np.ndarray) -> np.ndarray:
        """For words of one length, the label that enters the state after each prefix."""
        length, n = text.shape
        last = np.full((length + 1, n), -1, dtype=np.int64)
        for start in range(length):
            rows, node = np.arange(n), np.zeros(n, dtype=np.int64)
            for end in range(start + 1, length + 1):
                node = self.next.get(node * 256 + text[end - 1, rows])
                rows, node = rows[node >= 0], node[node >= 0]
                if not len(rows):
                    break
                token = self.token_at[node]
                here = np.flatnonzero((token >= 0) & (last[end, rows] < 0))
                at, token = rows[here], token[here]
                if start:
                    open_ = self.follows(last[start, at], token)
                    at, token = at[open_], token[open_]
                last[end, at] = token
        return last

    def _long_word(self, text: np.ndarray) -> np.ndarray:
        """The arc labels of one word, last one first.

        For a block of places, all labels that the word holds there are found at once,
        and so are the neighbours that the automaton allows; only the walk goes place by place.
        """
        last, longest = [-1] * (len(text) + 1), int(self.label_sizes.max())
        for base in range(0, len(text), BLOCK):
            start, end, token = self._labels_in(text, max(base - longest, 0), min(base + BLOCK, len(text)))
            by_end = np.argsort(end, kind="stable")
            ends, before = end[by_end], token[by_end]
            order = np.argsort(start, kind="stable")
            order = order[np.searchsorted(start[order], base):]
            start, end, token = start[order], end[order], token[order]
            first = np.searchsorted(ends, start)
            n = np.searchsorted(ends, start, "right") - first
            pair = np.unique(before[ranges(first, n)] * self.size + np.repeat(token, n))
            allowed = set(pair[self.follows(*np.divmod(pair, self.size))].tolist())
            for i, j, t in zip(start.tolist(), end.tolist(), token.tolist()):
                if last[j] < 0 and (not i or last[i] * self.size + t in allowed):
                    last[j] = t
        out, at, sizes = [], len(text), self.label_sizes
        while at:
            out.append(last[at])
            at -= int(sizes[last[at]])
        return np.array(out, dtype=np.int64)

    def _labels_in(self, text: np.ndarray, low: int, high: int) -> np.ndarray:
        """Start, end and token of every arc label that a word holds from ``low`` up to ``high``."""
        found, place, depth = [], np.arange(low, high), 0
        node = np.zeros(len(place), dtype=np.int64)
        while len(place):
            node = self.next.get(node * 256 + text[place + depth])
            depth += 1
            on = node >= 0
            place, node = place[on], node[on]
            token = self.token_at[node]
            found.append(np.stack([place, place + depth, token])[:, token >= 0])
            on = place + depth < len(text)
            place, node = place[on], node[on]
        return np.concatenate(found, axis=1)

    @property
    def label_sizes(self) -> np.ndarray:
        if not hasattr(self, "_label_sizes"):
            self._label_sizes = np.diff(np.frombuffer(self.labels.buffers()[1], np.int64))
        return self._label_sizes

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts end to end, and the number of ids of each text."""
        index: dict[bytes, int] = {}
        parts, counts = [], np.zeros(len(pieces), dtype=np.int64)
        for i, piece in enumerate(pieces):
            if piece.isalpha() or piece[:1] == " " and piece[1:].isalpha():
                parts.append(index.setdefault(piece.encode(), len(index)))
                counts[i] = 1
                continue
            before = len(parts)
            for text in self.special_split.split(piece) if self.special_split else [piece]:
                if text in self.specials:
                    parts.append(-1 - self.specials[text])
                else:
                    parts.extend(index.setdefault(w.encode(), len(index))
                                 for w in SPLIT.findall(text))
            counts[i] = len(parts) - before
        ids, sizes = self.encode_words(list(index))
        # Special tokens join the words as further one-id entries.
        special_ids = sorted(set(self.specials.values()))
        entry = {-1 - s: len(index) + k for k, s in enumerate(special_ids)}
        which = np.array([p if p >= 0 else entry[p] for p in parts], dtype=np.int64)
        sizes = np.concatenate([sizes, np.ones(len(special_ids), np.int64)])
        ids = np.concatenate([ids, np.array(special_ids, dtype=np.int64)])
        lists = pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]), pa.array(ids))
        flat = lists.take(pa.array(which)).flatten().to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[which])])
        first = np.concatenate([[0], np.cumsum(counts)])
        return flat, np.diff(ends[first])

    def decode(self, ids: np.ndarray) -> bytes:
        """The labels of the arcs, one after another."""
        return b"".join(self.labels.take(pa.array(ids)).to_pylist())

    @classmethod
    def from_json(cls, text: str) -> Automaton:
        """Compile the model of a ``tokenizers`` file with byte-level BPE."""
        spec = json.loads(text)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m)
                  for m in spec["model"]["merges"]]
        return cls(spec["model"]["vocab"], merges,
                   {t["content"]: t["id"] for t in spec.get("added_tokens", [])})


def encode_documents(docs: DataFrame, tokenizer_file: str, text_col: str = "text",
                     with_ids: bool = True) -> DataFrame:
    """Encode every whole text and decode it again.

    Adds ``n_tokens``, ``ids_sha256`` (ids as little-endian unsigned 32-bit
    integers), ``decoded_sha256`` (decoded text in UTF-8) and, if asked for,
    ``token_ids`` to the other columns; columns of these names are replaced.  A
    null text is an empty one: no ids.  Rows may repeat and come in any order.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(Automaton.from_json(f.read()))
    made = ["n_tokens", "ids_sha256", "decoded_sha256"] + ["token_ids"] * with_ids
    kept = [f for f in docs.schema.fields if f.name not in made]
    schema = ", ".join(
        [f"`{f.name}` {f.dataType.simpleString()}" for f in kept]
        + ["n_tokens bigint, ids_sha256 string, decoded_sha256 string"]
        + ["token_ids array<int>"] * with_ids)
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value
        specials = tuple(s.encode() for s in automaton.specials)
        for batch in batches:
            for part in slices(batch.column(text_col), SLICE_BYTES):
                ids, first = encode_slice(part, automaton.encode_pieces, specials)
                decoded = automaton.labels.take(pa.array(ids))
                _, at, text = decoded.buffers()
                at = np.frombuffer(at, np.int64)[first]
                text = memoryview(text) if text is not None else memoryview(b"")
                raw = memoryview(ids.astype("<u4")).cast("B")
                out = [batch.column(n).slice(part.first, part.n) for n in names]
                out += [
                    pa.array(np.diff(first)),
                    pa.array([hashlib.sha256(raw[4 * a:4 * b]).hexdigest()
                              for a, b in zip(first[:-1], first[1:])]),
                    pa.array([hashlib.sha256(text[a:b]).hexdigest()
                              for a, b in zip(at[:-1], at[1:])])]
                if with_ids:
                    out.append(pa.ListArray.from_arrays(first.astype(np.int32), pa.array(ids)))
                yield pa.RecordBatch.from_arrays(out, names=names + made)

    return docs.mapInArrow(run, schema)
