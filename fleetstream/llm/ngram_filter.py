"""Language-model scores from a log-frequency Bloom filter of n-gram counts.

A count is stored as its level, one more than its binary logarithm rounded down: the filter holds
the n-gram together with every level up to its own. Probing the levels in turn until one is absent
gives the count back to within a factor of two. Words and word pairs are looked up this way, and
the pair's share of its first word is mixed with the word's own frequency.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetstream.llm.tables import LatestCopy, written
from fleetstream.llm.text_batches import Words, mix, slices

#: The filter is built in segments, each from the n-grams that hash to it; a segment gets about the
#: n-grams of this many tokens, however large the corpus.
SEGMENT_TOKENS = 1 << 20
#: Probes an entry, and bits an entry: about one in 40 absent entries is taken for present.
PROBES, ENTRY_BITS = 3, 8
#: Segments are searched in groups of about this many bytes. A filter that has more takes several
#: passes over the texts, one group a pass.
GROUP_BYTES = 128 << 20
#: A group is broadcast in parts of about this many bytes, so that the driver holds one part at a time.
PART_BYTES = 16 << 20
#: Weight of the word pair in the mixture, where the first word is known.
PAIR_WEIGHT = 0.2
#: About how many words are broadcast with their exact counts; all others are joined.
COMMON_WORDS = 100_000
END = "\n"
END_HASH = np.uint64(0xD1B54A32D192ED03)
#: n-grams that a task gathers before it passes their counts on.
RUN = 8_000_000


def held_out(doc_id: Column | str) -> Column:
    """Whether a document is kept from learning: a fifth of all, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 1, F.lit(False))


def pair_hashes(hashes: np.ndarray) -> np.ndarray:
    """A hash of every word with the one after it."""
    with np.errstate(over="ignore"):
        return mix(hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:])


def word_hashes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with one end after each text, and the bounds of the texts among them."""
    bounds = words.offsets + np.arange(len(words.offsets))
    out = np.full(bounds[-1], END_HASH, np.uint64)
    out[np.arange(len(words.codes)) + words.text_of_word()] = words.hashes()[words.codes]
    return out, bounds


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column(0)):
            words = Words(part)
            counts = np.bincount(words.codes, minlength=len(words.distinct))
            yield pa.RecordBatch.from_arrays(
                [pa.array([*words.distinct, END], pa.string()), pa.array(np.append(counts, len(part)), pa.int64())], ["word", "n"]
            )


def _gram_counts(segment_bits: int):
    """A function that gives, for every segment, the n-grams of a task that hash to it.

    The first bits of a hash name its segment, and its last six bytes tell n-grams apart there.
    Counts are rounded to a 16th of a binary logarithm, far finer than the filter's levels.
    """

    def runs(held: list[np.ndarray]) -> pa.RecordBatch:
        grams, counts = np.unique(np.concatenate(held), return_counts=True)
        firsts = np.arange(1 << segment_bits, dtype=np.uint64) << np.uint64(64 - segment_bits)
        cuts = np.append(np.searchsorted(grams, firsts), len(grams))
        low = np.ascontiguousarray(grams.view(np.uint8).reshape(-1, 8)[:, :6])
        sizes = np.minimum(np.rint(16 * np.log2(counts)), 255).astype(np.uint8)
        used = np.flatnonzero(np.diff(cuts))
        return pa.RecordBatch.from_arrays(
            [
                pa.array(used, pa.int64()),
                pa.array([low[cuts[s] : cuts[s + 1]].tobytes() for s in used], pa.binary()),
                pa.array([sizes[cuts[s] : cuts[s + 1]].tobytes() for s in used], pa.binary()),
            ],
            ["segment", "grams", "sizes"],
        )

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for part in slices(batch.column(0)):
                hashes, bounds = word_hashes(Words(part))
                inner = np.ones(max(0, len(hashes) - 1), bool)
                inner[bounds[1:-1] - 1] = False
                held += [hashes, pair_hashes(hashes)[inner]]
                if sum(map(len, held)) > RUN:
                    yield runs(held)
                    held.clear()
        if held:
            yield runs(held)

    return counted


def _places(low: np.ndarray, level: int, probe: int) -> np.ndarray:
    """Where an n-gram's entry for a level lies, before it is reduced to the segment's length."""
    with np.errstate(over="ignore"):
        return mix(low + np.uint64(level * PROBES + probe + 1) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(8)


def _segment(group: pa.Table) -> pa.Table:
    """The bits of one segment, as many as its n-grams and their levels need."""
    packed = np.frombuffer(b"".join(group["grams"].to_pylist()), np.uint8).reshape(-1, 6)
    low = np.zeros((len(packed), 8), np.uint8)
    low[:, :6] = packed
    grams, at = np.unique(low.view(np.uint64).ravel(), return_inverse=True)
    sizes = np.frombuffer(b"".join(group["sizes"].to_pylist()), np.uint8)
    levels = 1 + np.log2(np.bincount(at, 2.0 ** (sizes / 16)) + 0.01).astype(np.int64)
    bits = np.zeros(max(64, int(ENTRY_BITS * levels.sum() + 7) // 8 * 8), bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        for probe in range(PROBES):
            bits[_places(grams[levels >= level], level, probe) % np.uint64(len(bits))] = True
    return pa.table({"segment": group["segment"][:1], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})


def _counts(levels: np.ndarray) -> np.ndarray:
    """Estimated counts of n-grams whose highest level in the filter is given; 0 for level 0."""
    return np.where(levels > 1, 2.0 ** (levels.astype(np.float64) - 1) / np.log(2), levels)


class Segments:
    """Neighbouring segments of the filter, their bits one after another."""

    def __init__(self, segment_bits: int, first: int, parts: list[bytes]):
        self.shift, self.first = np.uint64(64 - segment_bits), first
        self.sizes = np.array([8 * len(p) for p in parts], np.uint64)
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)[:-1]]).astype(np.uint64)
        self.bytes = np.frombuffer(b"".join(parts), np.uint8)

    def levels(self, hashes: np.ndarray) -> np.ndarray:
        """Levels of n-grams: each is probed until one is absent; 0 if the first is, or if the
        n-gram belongs to other segments."""
        out = np.zeros(len(hashes), np.uint8)
        segment = (hashes >> self.shift).astype(np.int64) - self.first
        own = np.flatnonzero((segment >= 0) & (segment < len(self.sizes)))
        low, start, size = hashes[own] & np.uint64(0xFFFFFFFFFFFF), self.starts[segment[own]], self.sizes[segment[own]]
        left = np.arange(len(own))
        level = 1
        while len(left):
            for probe in range(PROBES):
                at = start[left] + _places(low[left], level, probe) % size[left]
                left = left[(self.bytes[(at >> np.uint64(3)).astype(np.int64)] >> (7 - (at & np.uint64(7))).astype(np.uint8)) & 1 == 1]
            out[own[left]] = level
            level += 1
        return out


def _firsts(sizes: list[int], most: int) -> list[int]:
    """Where runs of neighbouring segments begin that have about `most` bytes each."""
    firsts, held = [0], 0
    for segment, size in enumerate(sizes):
        if held and held + size > most:
            firsts.append(segment)
            held = 0
        held += size
    return firsts


class CountFilter:
    """The whole filter: a written table of segments, loaded a part at a time."""

    def __init__(self, segment_bits: int, segments: DataFrame):
        self.segment_bits, self.segments = segment_bits, segments
        sizes = {r["segment"]: r["size"] for r in segments.select("segment", F.length("bits").alias("size")).collect()}
        self.sizes = [sizes.get(segment, 8) for segment in range(1 << segment_bits)]
        self.firsts = _firsts(self.sizes, GROUP_BYTES)

    def parts(self, n: int) -> Iterator[Segments]:
        """The nth group, part by part."""
        first, stop = [*self.firsts, len(self.sizes)][n : n + 2]
        cuts = [*(first + at for at in _firsts(self.sizes[first:stop], PART_BYTES)), stop]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            table = self.segments.where(F.col("segment").between(start, end - 1)).toArrow()
            bits = dict(zip(table["segment"].to_pylist(), table["bits"].to_pylist(), strict=True))
            yield Segments(self.segment_bits, start, [bits.get(segment, bytes(8)) for segment in range(start, end)])

    def shared(self, n: int) -> list[Broadcast]:
        """The nth group, broadcast."""
        return [self.segments.sparkSession.sparkContext.broadcast(part) for part in self.parts(n)]

    def counts(self, hashes: np.ndarray) -> np.ndarray:
        """Estimated counts of a few n-grams, looked up by the caller."""
        return _counts(sum(part.levels(hashes) for n in range(len(self.firsts)) for part in self.parts(n)))


def build_filter(texts: DataFrame, tokens: int) -> CountFilter:
    """The filter of all words and word pairs of `texts`, whose number of tokens is given."""
    segment_bits = max(6, int(np.ceil(np.log2(max(1, tokens) / SEGMENT_TOKENS))))
    runs = texts.mapInArrow(_gram_counts(segment_bits), "segment long, grams binary, sizes binary")
    built = runs.groupBy("segment").applyInArrow(_segment, "segment long, bits binary")
    return CountFilter(segment_bits, written(built, "filter-segments"))


def _token_levels(words: Words, group: list[Broadcast], before: pa.Array) -> np.ndarray:
    """Levels of every token, and of its pair with the next one, in this group and those `before`.

    `before` has each text's levels from earlier passes as bytes, or nulls in the first pass. The
    pair that follows a text's end has no meaning.
    """
    found = lambda grams: sum(part.value.levels(grams) for part in group)
    hashes, _ = word_hashes(words)
    single = found(np.append(words.hashes(), END_HASH))
    codes = np.full(len(hashes), len(single) - 1)
    codes[np.arange(len(words.codes)) + words.text_of_word()] = words.codes
    levels = np.zeros((len(hashes), 2), np.uint8)
    levels[:, 0] = single[codes]
    levels[:-1, 1] = found(pair_hashes(hashes))
    if before.null_count == 0:
        levels += np.frombuffer(b"".join(before.to_pylist()), np.uint8).reshape(-1, 2)
    return levels


def _found_levels(group: list[Broadcast]) -> Callable[..., Column]:
    """A function of texts and their levels so far that adds those in the broadcast group."""

    @F.arrow_udf("binary")
    def found(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, before in batches:
            out, at = [], 0
            for part in slices(texts):
                words = Words(part)
                levels = _token_levels(words, group, before.slice(at, len(part)))
                bounds = words.offsets + np.arange(len(words.offsets))
                out += [levels[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                at += len(part)
            yield pa.array(out, pa.binary())

    return found


def _common_words(words: DataFrame) -> dict[str, int]:
    """The most frequent words of a table of counts, about COMMON_WORDS of them.

    Words are told apart by classes of frequency, a few hundred at most, so that only the chosen ones
    reach the driver. Of the last class that is needed, a share chosen by hash is taken.
    """
    size = F.floor(16 * F.log2("n"))
    short = words.where((F.length("word") <= 64) & (F.col("word") != END))
    left, last, share = COMMON_WORDS, -1, 0
    for r in sorted(short.groupBy(size.alias("size")).agg(F.count("*").alias("words")).collect(), reverse=True):
        if r["words"] > left:
            last, share = r["size"], (left << 20) // r["words"]
            break
        left -= r["words"]
    chosen = short.where((size > last) | ((size == last) & (F.pmod(F.xxhash64("word"), F.lit(1 << 20)) < share))).toArrow()
    return dict(zip(chosen["word"].to_pylist(), chosen["n"].to_pylist(), strict=True))


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Score every row of `docs` with a model of the rows for which `training` holds.

    Columns: doc_id; n_tokens, the words and one end; n_known, tokens that occur in training;
    train_tokens; base_score, the log10 probability by exact smoothed word frequencies; and score,
    the log10 probability by the filter's word and word-pair counts.

    Exact counts of the most common words are broadcast. The other words of each text are joined
    with the table of all counts, so none is left out. A filter of several groups is searched in as
    many passes, which carry each token's levels along with its text. Reads doc_id and text only. Null texts count
    as empty and have one token, the end; repeated rows and null ids keep their rows.
    """
    spark = docs.sparkSession
    texts = docs.where(training).select("text")
    words = written(texts.mapInArrow(_word_counts, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where("n > 0"), "word-counts")
    tokens, distinct = (x or 0 for x in words.agg(F.sum("n"), F.count("*")).first())
    ends = words.where(F.col("word") == END).agg(F.sum("n")).first()[0] or 0
    whole = tokens + 0.5 * (distinct + 1)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", training.alias("training"), "text", F.lit(None).cast("binary").alias("levels"))
    model = build_filter(texts, tokens)
    copy = LatestCopy("text-levels")
    for n in range(len(model.firsts) - 1):
        group = model.shared(n)
        rows = copy.replaced(rows.withColumn("levels", _found_levels(group)("text", "levels")))
        for part in group:
            part.destroy()
    group = model.shared(len(model.firsts) - 1)
    common = spark.sparkContext.broadcast(_common_words(words))

    @F.arrow_udf("struct<n_tokens: bigint, known: bigint, base: double, score: double, rare: array<string>>")
    def scored(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, before in batches:
            parts, at = [], 0
            for part in slices(texts):
                parts.append(_scored_slice(part, before.slice(at, len(part)), group, common.value, ends, whole))
                at += len(part)
            if parts:
                yield pa.concat_arrays(parts)
            else:
                yield pa.array([], _scored_slice(pa.array([""], pa.large_string()), pa.nulls(1, pa.binary()), group, common.value, ends, whole).type)

    rows = written(rows.select("row", "doc_id", "training", scored("text", "levels").alias("s")).select("row", "doc_id", "training", "s.*"), "scored-texts")
    chance = F.log10((F.coalesce("n", F.lit(0)) + 0.5) / F.lit(whole))
    rest = (
        rows.select("row", F.explode("rare").alias("word"))
        .join(words, "word", "left")
        .groupBy("row")
        .agg(F.sum(chance).alias("rare_base"), F.count("n").alias("rare_known"))
    )
    return rows.join(rest, "row", "left").select(
        "doc_id",
        (~F.col("training")).alias("held_out"),
        "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0))).alias("base_score"),
        "score",
    )


def _scored_slice(part: pa.Array, before: pa.Array, group: list[Broadcast], exact: dict[str, int], ends: int, whole: float) -> pa.Array:
    words = Words(part)
    n = np.fromiter((exact.get(w, -1) for w in words.distinct), np.int64, len(words.distinct))
    of_word = n[words.codes]
    found = of_word >= 0
    base = words.sums(np.where(found, np.log10((np.maximum(of_word, 0) + 0.5) / whole), 0.0)) + np.log10((ends + 0.5) / whole)
    rare = pa.array(words.distinct, pa.string()).take(pa.array(words.codes[~found]))
    rare_bounds = np.concatenate([[0], np.cumsum(~found)])[words.offsets]

    levels = _token_levels(words, group, before)
    bounds = words.offsets + np.arange(len(words.offsets))
    count = _counts(levels[:, 0])
    chance = np.minimum((count + 0.5) / whole, 1.0)
    first = count[:-1]
    mixed = (1 - PAIR_WEIGHT) * chance[1:] + PAIR_WEIGHT * np.minimum(_counts(levels[:-1, 1]) / np.maximum(first, 1), 1.0)
    paired = first > 0
    paired[bounds[1:-1] - 1] = False  # the first word of a text follows nothing
    chance[1:] = np.where(paired, mixed, chance[1:])
    total = np.add.reduceat(np.log10(chance), bounds[:-1]) if len(part) else np.zeros(0)
    return pa.StructArray.from_arrays(
        [
            pa.array(np.diff(bounds), pa.int64()),
            pa.array(words.sums(found) + (ends > 0), pa.int64()),
            pa.array(base, pa.float64()),
            pa.array(total, pa.float64()),
            pa.ListArray.from_arrays(pa.array(rare_bounds, pa.int32()), rare),
        ],
        ["n_tokens", "known", "base", "score", "rare"],
    )
