"""Arrow helpers shared by the text operators: slices, words and tokenizer chunks of a batch.

Every function treats a null text as an empty one and returns whole texts' worth of pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: Texts of one slice together hold about this many bytes, which bounds a worker's scratch memory.
SLICE_BYTES = 4 << 20


def slices(texts: pa.Array) -> Iterator[pa.Array]:
    """The batch in runs of rows of about SLICE_BYTES (one row at least), nulls as empty texts."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + SLICE_BYTES, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def concat(parts: list[pa.Array], kind: pa.DataType) -> pa.Array:
    """One array of the given type from the slices' results."""
    return pa.concat_arrays([p.cast(kind) for p in parts]) if parts else pa.array([], kind)


class Words:
    """Lower-cased (A-Z) words of each text, split at ASCII white space.

    `distinct` holds each different word once, `codes` the words of all texts in order as indices
    into it, and `offsets` where each text begins and ends in `codes`.
    """

    def __init__(self, texts: pa.Array):
        split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        flat = split.flatten()
        bounds = split.offsets.to_numpy() - split.offsets[0].as_py()
        encoded = flat.dictionary_encode()
        if isinstance(encoded, pa.ChunkedArray):
            encoded = encoded.combine_chunks()
        codes = encoded.indices.to_numpy(zero_copy_only=False)
        self.distinct: list[str] = encoded.dictionary.to_pylist()
        if "" in self.distinct:  # leading or trailing white space leaves an empty piece
            full = codes != self.distinct.index("")
            bounds = np.concatenate([[0], np.cumsum(full)])[bounds]
            codes = codes[full]
        self.codes = codes
        self.offsets = bounds

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every distinct word."""
        if not self.distinct:
            return np.zeros(0, np.uint64)
        return pd.util.hash_array(np.array(self.distinct, dtype=object), categorize=False)

    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def text_of_word(self) -> np.ndarray:
        """For every word, the index of its text."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths())

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Per text, the sum of a value given for every word."""
        return sums_between(values, self.offsets)


def sums_between(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values)])
    return total[offsets[1:]] - total[offsets[:-1]]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of SplitMix64)."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def tokenizer_chunks(texts: pa.Array, whole: pa.Array | None = None) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Cut texts where a byte-level BPE split pattern always has a boundary.

    Such a pattern lets a single space lead the next word, so a space before a character that is
    not white space always begins a pre-token, and both sides split as they would alone. Returns
    the distinct chunks, the chunks of all texts in order as indices, and each text's bounds.
    Texts marked in `whole`, and texts with other spacing, stay one chunk.
    """
    split = pc.split_pattern(texts, " ")
    bounds = split.offsets.to_numpy() - split.offsets[0].as_py()
    encoded = split.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    pieces = encoded.dictionary.to_pylist()
    entries = [" " + p for p in pieces]
    first = bounds[:-1]
    odd = np.fromiter((not p or p[0].isspace() for p in pieces), bool, len(pieces))[codes]
    odd[first] = False
    entire = sums_between(odd, bounds) > 0
    if whole is not None:
        entire |= whole.to_numpy(zero_copy_only=False)
    entries.append("")
    nothing = len(entries) - 1
    heads = codes[first]
    codes[np.repeat(entire, np.diff(bounds))] = nothing
    for i in range(len(texts)):
        codes[first[i]] = len(entries)
        entries.append(texts[i].as_py() if entire[i] else pieces[heads[i]])
    return entries, codes, bounds
