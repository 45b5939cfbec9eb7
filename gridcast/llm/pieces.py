"""Byte-level BPE of whole batches by encoding every distinct piece of text once.

A text is cut only where the pre-tokenizer always ends one word and begins the
next, whatever surrounds the cut, so the ids of the pieces, put together, are
the ids of the text.  Texts repeat most of their pieces, and an Arrow dictionary
finds the distinct ones exactly.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from gridcast.llm.textbatch import Slice

_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = True
_PUNCTUATION = np.zeros(256, dtype=bool)
_PUNCTUATION[0x21:0x7F] = True
_PUNCTUATION[48:58] = _PUNCTUATION[65:91] = _PUNCTUATION[97:123] = False
_PUNCTUATION[ord("'")] = False  # begins contractions
# First bytes of characters that are never white space.
_VISIBLE = np.zeros(256, dtype=bool)
_VISIBLE[0x21:0x7F] = _VISIBLE[0xC3:0xE0] = _VISIBLE[0xE4:0xEE] = True


def piece_starts(part: Slice, specials: tuple[bytes, ...] = ()) -> np.ndarray:
    """Sorted byte positions at which the texts of a slice may be cut.

    A cut goes before white space that follows a visible character, after a
    single line feed between visible characters, and between a letter and
    punctuation.  Special tokens are never cut.
    """
    d = part.data
    visible = _VISIBLE[d]
    # ends_visible[i]: the character that ends before byte i is not white space.
    ends_visible = np.zeros(len(d) + 1, dtype=bool)
    ends_visible[1:] = visible & (d < 0x80)
    ends_visible[2:] |= (d[:-1] >= 0xC3) & (d[:-1] < 0xE0)
    ends_visible[3:] |= (d[:-2] >= 0xE4) & (d[:-2] < 0xEE)
    cut = np.zeros(len(d) + 1, dtype=bool)
    cut[:-1] = (d <= 0x20) & ends_visible[:-1]
    cut[2:-1] |= (d[1:-1] == 0x0A) & ends_visible[1:-2] & visible[2:]
    cut[1:-1] |= _LETTER[d[:-1]] & _PUNCTUATION[d[1:]]
    raw = d.tobytes() if specials else b""
    for special in specials:
        at = raw.find(special)
        while at >= 0:
            cut[at + 1:at + len(special)] = False
            at = raw.find(special, at + 1)
    cut[part.offsets] = True
    cut[-1] = False
    return np.flatnonzero(cut)


def encode_slice(part: Slice, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
                 specials: tuple[bytes, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts of a slice, and where each text's ids begin.

    ``encode`` takes distinct pieces and returns their ids end to end and the
    number of ids of each.
    """
    starts = piece_starts(part, specials)
    if not len(starts):
        return np.zeros(0, np.int32), np.zeros(part.n + 1, np.int64)
    offsets = np.append(starts, len(part.data))
    pieces = pa.Array.from_buffers(pa.large_binary(), len(starts),
                                   [None, pa.py_buffer(offsets), pa.py_buffer(part.data)])
    coded = pieces.dictionary_encode()
    ids, sizes = encode(coded.dictionary.cast(pa.large_string()).to_pylist())
    lists = pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]),
                                          pa.array(ids.astype(np.int32)))
    which = coded.indices.to_numpy()
    flat = lists.take(coded.indices).flatten().to_numpy()
    begins = np.concatenate([[0], np.cumsum(sizes[which])])
    return flat, begins[np.searchsorted(starts, part.offsets)]
