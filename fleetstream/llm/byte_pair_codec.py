"""Byte-level BPE encoding of texts to token ids, and decoding of ids to bytes.

Encoding looks a pre-token up in two tiers. A minimal perfect hash of the vocabulary resolves
pre-tokens that are tokens themselves. The others start as linked bytes, and a heap merges the
adjacent pair of lowest rank until none is left.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.llm.text_batches import slices, tokenizer_chunks
from fleetstream.llm.token_counts import SPLIT

#: Memory that a worker's encoded strings may take, and what each takes beside its characters and ids.
CACHE_BYTES, ENTRY_BYTES = 160 << 20, 190
#: Arrays of ids that are decoded at a time.
DECODED_ROWS = 1000


class PerfectHash:
    """A minimal perfect hash: n keys to the slots 0..n-1 without a collision (hash and displace).

    Keys fall into buckets. Beginning with the largest bucket, each gets the first displacement
    that sends all its keys to free slots; buckets of one key name their slot directly. A lookup
    reads one displacement and compares one key, so other strings are never taken for a key.
    """

    def __init__(self, keys: list[bytes]):
        self.size = len(keys)
        buckets: list[list[tuple[int, int]]] = [[] for _ in range(max(1, self.size // 3))]
        for n, key in enumerate(keys):
            h = self.digest(key)
            buckets[h % len(buckets)].append((h, n))
        self.moves = [0] * len(buckets)
        self.slots = [-1] * self.size
        order = sorted(range(len(buckets)), key=lambda b: -len(buckets[b]))
        free = iter(range(self.size))
        for b in order:
            members = buckets[b]
            if len(members) > 1:
                move = 1
                while True:
                    at = {self.slot(h, move) for h, _ in members}
                    if len(at) == len(members) and all(self.slots[s] < 0 for s in at):
                        break
                    move += 1
                for h, n in members:
                    self.slots[self.slot(h, move)] = n
                self.moves[b] = move
            elif members:
                s = next(s for s in free if self.slots[s] < 0)
                self.slots[s] = members[0][1]
                self.moves[b] = -s - 1
        self.keys = keys

    @staticmethod
    def digest(key: bytes) -> int:
        return int.from_bytes(blake2b(key, digest_size=8).digest(), "little")

    def slot(self, h: int, move: int) -> int:
        return ((h >> 20) * (2 * move + 1) + (h & 0xFFFFF) * move >> 7) % self.size

    def find(self, key: bytes) -> int | None:
        """Index of the key, or None if it isn't one."""
        h = self.digest(key)
        move = self.moves[h % len(self.moves)]
        n = self.slots[-move - 1 if move < 0 else self.slot(h, move)]
        return n if n >= 0 and self.keys[n] == key else None


class Recent:
    """Encoded strings of late, within CACHE_BYTES: the older half is forgotten when the newer is full."""

    def __init__(self):
        self.new: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}
        self.size = 0

    def get(self, key: str) -> bytes | None:
        if (value := self.new.get(key)) is None and (value := self.old.get(key)) is not None:
            self.put(key, value)
        return value

    def put(self, key: str, value: bytes) -> None:
        self.size += ENTRY_BYTES + len(key) + len(value)
        if self.size > CACHE_BYTES // 2:
            self.new, self.old, self.size = {}, self.new, 0
        self.new[key] = value


def read_tokens(ranks: bytes) -> tuple[list[bytes], list[int]]:
    """The tokens of a rank file and their ids."""
    pairs = [line.split() for line in ranks.splitlines() if line]
    return [base64.b64decode(t) for t, _ in pairs], [int(n) for _, n in pairs]


class Decoder:
    """Gives the bytes of token ids."""

    def __init__(self, ranks: bytes):
        tokens, ids = read_tokens(ranks)
        table = [b""] * (max(ids) + 1)
        for t, n in zip(tokens, ids, strict=True):
            table[n] = t
        self.table = pa.array(table, pa.binary())

    def decode_all(self, ids: pa.Array) -> pa.Array:
        """The bytes of every list of token ids; null for a null list."""
        tokens = self.table.take(ids.flatten())
        bounds = ids.offsets.to_numpy() - ids.offsets[0].as_py()
        lists = pa.LargeListArray.from_arrays(pa.array(bounds, pa.int64()), tokens.cast(pa.large_binary()))
        joined = pc.binary_join(lists, pa.scalar(b"", pa.large_binary()))
        return pc.if_else(ids.is_valid(), joined, None) if ids.null_count else joined


class Encoder:
    """Encodes with the tokens of a rank file, whose ids are their ranks."""

    def __init__(self, ranks: bytes):
        tokens, self.ids = read_tokens(ranks)
        self.whole = PerfectHash(tokens)
        known = dict(zip(tokens, self.ids, strict=True))
        self.single = [known[bytes([b])] for b in range(256)]
        #: Two adjacent tokens' ids as one number -> id, and so rank, of the token they form.
        self.merges = {
            a << 32 | b: n
            for t, n in known.items()
            for i in range(1, len(t))
            if (a := known.get(t[:i])) is not None and (b := known.get(t[i:])) is not None
        }
        self.known = Recent()

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one pre-token."""
        data = word.encode()
        if (n := self.whole.find(data)) is not None:
            return [self.ids[n]]
        tokens = [self.single[b] for b in data]
        end, find = len(tokens), self.merges.get
        heap = [(m, i) for i in range(end - 1) if (m := find(tokens[i] << 32 | tokens[i + 1])) is not None]
        heapq.heapify(heap)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        while heap:
            m, i = heapq.heappop(heap)
            j = after[i]
            if j >= end or tokens[i] < 0 or find(tokens[i] << 32 | tokens[j]) != m:
                continue  # one of the two has been merged since
            tokens[i], tokens[j] = m, -1
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if (r := find(m << 32 | tokens[k])) is not None:
                    heapq.heappush(heap, (r, i))
            if (h := before[i]) >= 0 and (r := find(tokens[h] << 32 | m)) is not None:
                heapq.heappush(heap, (r, h))
        return [t for t in tokens if t >= 0]

    def encode(self, text: str) -> bytes:
        """Token ids of a text, as 32-bit numbers."""
        if (ids := self.known.get(text)) is not None:
            return ids
        words, out = SPLIT.findall(text), []
        for word in words:
            ids = self.known.get(word)
            if ids is None:
                ids = np.array(self.encode_word(word), np.int32).tobytes()
                if len(word) < 64:
                    self.known.put(word, ids)
            out.append(ids)
        ids = b"".join(out)
        if 1 < len(words) < 4 and len(text) < 64:
            self.known.put(text, ids)
        return ids

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """Token ids of every text of a slice; each distinct chunk is encoded once."""
        chunks, codes, bounds = tokenizer_chunks(texts)
        encoded = [self.encode(chunk) for chunk in chunks]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        flat = pa.array(np.frombuffer(b"".join(encoded), np.int32))
        lists = pa.LargeListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)])), flat).take(pa.array(codes))
        ends = lists.offsets.to_numpy()[bounds]
        return pa.LargeListArray.from_arrays(pa.array(ends - ends[0]), lists.flatten())


@lru_cache(maxsize=1)
def _encoder(ranks: bytes) -> Encoder:
    return Encoder(ranks)


@lru_cache(maxsize=1)
def _decoder(ranks: bytes) -> Decoder:
    return Decoder(ranks)


def read_ranks(path: str | None = None) -> bytes:
    """A rank file; the default is byte_bpe_multi_50k.tiktoken in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        return f.read()


def encode_text(spark: SparkSession, text: Column | str, path: str | None = None) -> Column:
    """Token ids (array of int) of each text; an empty array for a null or empty one.

    The rank file is read once by the caller and broadcast; its size does not depend on the data.
    """
    ranks = spark.sparkContext.broadcast(read_ranks(path))

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(ranks.value)
        for batch in batches:
            for part in slices(batch):
                yield encoder.encode_all(part).cast(pa.list_(pa.int32()))

    return encoded(text)


def decode_ids(spark: SparkSession, ids: Column | str, path: str | None = None) -> Column:
    """The bytes that each array of token ids stands for; null for a null array."""
    ranks = spark.sparkContext.broadcast(read_ranks(path))

    @F.arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _decoder(ranks.value)
        for batch in batches:
            for start in range(0, len(batch), DECODED_ROWS):
                yield decoder.decode_all(batch.slice(start, DECODED_ROWS)).cast(pa.binary())

    return decoded(ids)


def _round_trip(spark: SparkSession, text: Column | str, path: str | None) -> Column:
    """(token_ids, decoded) of each text in one pass: its ids, and the bytes that these give again."""
    ranks = spark.sparkContext.broadcast(read_ranks(path))

    @F.arrow_udf("struct<token_ids: array<int>, decoded: binary>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, decoder = _encoder(ranks.value), _decoder(ranks.value)
        for batch in batches:
            for part in slices(batch):
                ids = encoder.encode_all(part)
                yield pa.StructArray.from_arrays([ids.cast(pa.list_(pa.int32())), decoder.decode_all(ids).cast(pa.binary())], ["token_ids", "decoded"])

    return both(text)


def encoded_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """doc_id, token_ids and decoded (bytes) for every row of `docs`.

    Reads doc_id and text only. Null texts count as empty; repeated rows and null ids keep their
    rows; an empty table gives an empty result.
    """
    return docs.select("doc_id", _round_trip(docs.sparkSession, "text", path).alias("both")).select("doc_id", "both.*")


def document_token_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Digests of the encoded and decoded documents, to compare encodings without storing them.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas) and decoded_sha256
    (of the decoded bytes), in lower-case hexadecimal.
    """
    return encoded_documents(docs, path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
