"""Token counts of texts under a byte-level BPE vocabulary, without producing token ids.

A pre-token starts as one symbol a byte. The symbols form a linked list and a heap holds every
adjacent pair that the vocabulary can merge. Popping the lowest rank again and again merges pairs;
the count is the number of initial symbols minus the number of merges.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.llm.text_batches import concat, slices, sums_between, tokenizer_chunks

#: The split pattern of byte-level BPE vocabularies of this family.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Entries a worker remembers before it starts afresh; bounds its memory, not its results.
CACHE_ENTRIES = 800_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    out = [""] * 256
    for b in plain:
        out[b] = chr(b)
    for n, b in enumerate(b for b in range(256) if b not in set(plain)):
        out[b] = chr(256 + n)
    return out


class TokenCounter:
    """Counts tokens of a `tokenizers` file with a byte-level BPE model."""

    def __init__(self, definition: str):
        file = json.loads(definition)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in file["model"]["merges"]]
        ids = file["model"]["vocab"]
        #: Two symbols' ids as one number -> rank of their merge and id of the merged symbol.
        self.merges = {ids[a] << 32 | ids[b]: n << 32 | ids[a + b] for n, (a, b) in enumerate(pairs)}
        self.symbols = [ids[s] for s in byte_symbols()]
        self.special = sorted((t["content"] for t in file.get("added_tokens", [])), key=len, reverse=True)
        self.special_pattern = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        self.known: dict[str, int] = {}
        self.words: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        """Tokens of one pre-token: its bytes minus its merges."""
        symbols = [self.symbols[b] for b in word.encode()]
        end = len(symbols)
        find = self.merges.get
        heap = []
        for i in range(end - 1):
            if (m := find(symbols[i] << 32 | symbols[i + 1])) is not None:
                heap.append((m, i))
        if not heap:
            return end
        heapq.heapify(heap)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        merges = 0
        while heap:
            m, i = heapq.heappop(heap)
            j = after[i]
            if j >= end or symbols[i] < 0 or find(symbols[i] << 32 | symbols[j]) != m:
                continue  # one of the two symbols has been merged since
            symbols[i] = merged = m & 0xFFFFFFFF
            symbols[j] = -1
            merges += 1
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if (m := find(merged << 32 | symbols[k])) is not None:
                    heapq.heappush(heap, (m, i))
            if (h := before[i]) >= 0 and (m := find(symbols[h] << 32 | merged)) is not None:
                heapq.heappush(heap, (m, h))
        return end - merges

    def count(self, text: str) -> int:
        """Tokens of any text; a special token's string counts as that one token."""
        if self.special_pattern and self.special_pattern.search(text):
            return len(self.special_pattern.findall(text)) + sum(map(self.count, self.special_pattern.split(text)))
        total, words = 0, self.words
        for word in SPLIT.findall(text):
            n = words.get(word)
            if n is None:
                if len(words) >= CACHE_ENTRIES:
                    words.clear()
                n = self.count_word(word)
                if len(word) < 64:
                    words[word] = n
            total += n
        return total

    def count_all(self, texts: pa.Array) -> np.ndarray:
        """Tokens of every text of a slice; each distinct chunk is counted once."""
        marked = None
        for s in self.special:
            has = pc.match_substring(texts, s)
            marked = has if marked is None else pc.or_(marked, has)
        chunks, codes, bounds = tokenizer_chunks(texts, marked)
        known = self.known
        if len(known) >= CACHE_ENTRIES:
            known.clear()
        counts = np.zeros(len(chunks), np.int64)
        for i, chunk in enumerate(chunks):
            n = known.get(chunk)
            if n is None:
                n = self.count(chunk)
                if len(chunk) < 64:
                    known[chunk] = n
            counts[i] = n
        return sums_between(counts[codes], bounds)


@lru_cache(maxsize=1)
def _counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def read_definition(path: str | None = None) -> str:
    """Text of a `tokenizers` file; the default is byte_bpe_50k.json in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def token_count(spark: SparkSession, text: Column | str, path: str | None = None) -> Column:
    """A column with the token count of each text (0 for null or empty).

    The vocabulary file is read once by the caller and broadcast; its size does not depend on the
    data. Only the text column goes to Python, so other columns of any name pass untouched.
    """
    definition = spark.sparkContext.broadcast(read_definition(path))

    @F.arrow_udf("long")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(definition.value)
        for batch in batches:
            yield concat([pa.array(counter.count_all(s)) for s in slices(batch)], pa.int64())

    return counted(text)


def document_token_counts(docs: DataFrame, limit: int = 512, path: str | None = None) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (n_tokens > limit) for every row of `docs`.

    Reads doc_id and text only. Null texts count as empty; repeated rows and null ids keep their
    rows; an empty table gives an empty result.
    """
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(docs.sparkSession, "text", path).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
