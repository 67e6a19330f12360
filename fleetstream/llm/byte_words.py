"""Words of many texts at once, found by the kinds of their bytes.

All separators are ASCII, and UTF-8 never uses ASCII bytes inside other characters, so words can be
cut out of the texts' bytes without decoding them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

INSIDE, GAP, BREAK = 0, 1, 2

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def byte_kinds(gaps: bytes, breaks: bytes = b"") -> np.ndarray:
    """The kind of every byte: part of a word, gap between words, or break between word sequences."""
    kinds = np.full(256, INSIDE, np.uint8)
    kinds[list(gaps)] = GAP
    kinds[list(breaks)] = BREAK
    return kinds


class ByteWords:
    """Words of a slice of texts (large strings without nulls), with A-Z lower-cased.

    `distinct` holds each different word once and `codes` all words in order, as indices into it.
    `offsets` tells where each text begins and ends in `codes`. `joined` marks the words that are
    followed by another one in the same text without a break between.
    """

    def __init__(self, texts: pa.Array, kinds: np.ndarray):
        at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
        at = at - at[0]
        kind = kinds[raw]
        inside = kind == INSIDE
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        first = at[:-1][at[:-1] < len(raw)]
        begins[first] = inside[first]
        starts = np.flatnonzero(begins)
        ends = np.append(np.cumsum(inside)[starts] - 1, np.count_nonzero(inside))
        words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(_LOWER[raw[inside]]))
        encoded = words.dictionary_encode()
        self.distinct: list[str] = encoded.dictionary.to_pylist()
        self.codes = encoded.indices.to_numpy(zero_copy_only=False)
        self.offsets = np.searchsorted(starts, at)
        breaks = np.cumsum(kind == BREAK)[starts]
        self.joined = np.append(breaks[1:] == breaks[:-1], False)[: len(starts)]
        self.joined[self.offsets[1:][self.offsets[1:] > 0] - 1] = False

    def lengths(self) -> np.ndarray:
        """Number of words of each text."""
        return np.diff(self.offsets)

    def text_of_word(self) -> np.ndarray:
        """For every word, the index of its text."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths())

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every distinct word."""
        return hash_strings(self.distinct)


def hash_strings(strings: list[str]) -> np.ndarray:
    """A 64-bit hash of every string."""
    return pd.util.hash_array(np.array(strings, dtype=object), categorize=False) if strings else np.zeros(0, np.uint64)
