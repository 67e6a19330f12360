"""Frequent phrases whose words belong together, counted over tiles of word pairs.

Words are ranked by frequency. A pair of ranked words is one cell of a square matrix, which is cut
into tiles: tiles with many occurrences are counted densely by `bincount`, the others as sorted
coordinates. The frequent pairs are then ranked in their turn, and two of them that overlap make a
phrase of three words, counted in the same way; so longer phrases follow by recursion.

Only a bounded part of the ranking is sent to the workers. Pairs with rarer members are counted by
their hashes, so nothing is left out. What is rarer than the threshold is recognized by a bit table
of fixed size: a wrongly set bit costs a row, never a count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetstream.llm.byte_words import ByteWords, byte_kinds, hash_strings
from fleetstream.llm.tables import written
from fleetstream.llm.text_batches import mix, slices

KINDS = byte_kinds(b" \t", b".,;:!?\n\x0b\x0c\r")
#: Longest phrases, least number of occurrences, and phrases listed for each language.
LONGEST, LEAST, LISTED = 3, 10, 2000
#: A phrase is left out if a longer one around it has this share of its occurrences, in percent.
COVERED = 50
#: Units (words or phrases) that are ranked; a tile is a square of so many ranks.
RANKED, TILE = 1 << 17, 1 << 10
#: A tile is counted densely if its occurrences number this share of its cells.
DENSE = 1 / 8
#: Bits of the table of frequent units, as a power of two: 16 MB.
FILTER_BITS = 27
#: Pairs that a worker collects before it counts them.
BUFFERED = 1 << 21
UNKNOWN_LANGUAGE = "und"


def joined_ids(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Id of the unit that two neighbouring units form."""
    with np.errstate(over="ignore"):
        return mix(first * np.uint64(0x9E3779B97F4A7C15) + second)


@F.arrow_udf(T.LongType())
def joined_id(first: pa.Array, second: pa.Array) -> pa.Array:
    """As `joined_ids`, for columns."""
    a, b = (x.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) for x in (first, second))
    return pa.array(joined_ids(a, b).view(np.int64))


class TileCounter:
    """Counts pairs of units, given as ids; `ranked` lists the most frequent units' ids in order."""

    def __init__(self, ranked: np.ndarray):
        self.ids = ranked
        self.rank = np.argsort(ranked, kind="stable")
        self.sorted = ranked[self.rank]
        self.tiles = RANKED // TILE

    def ranks(self, ids: np.ndarray) -> np.ndarray:
        """Rank of every id; -1 for a unit without one."""
        if not len(self.sorted):
            return np.full(len(ids), -1)
        at = np.minimum(np.searchsorted(self.sorted, ids), len(self.sorted) - 1)
        return np.where(self.sorted[at] == ids, self.rank[at], -1)

    def count(self, first: np.ndarray, second: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Different pairs, as two arrays of ids, with the number of times that each occurs."""
        a, b = self.ranks(first), self.ranks(second)
        both = (a >= 0) & (b >= 0)
        rare = ~both
        if rare.any():
            x, y = first[rare], second[rare]
            _, at, n = np.unique(joined_ids(x, y), return_index=True, return_counts=True)
            yield x[at], y[at], n
        a, b = a[both], b[both]
        tile = a // TILE * self.tiles + b // TILE
        sizes = np.bincount(tile, minlength=self.tiles**2)
        dense = sizes >= TILE * TILE * DENSE
        sparse = ~dense[tile]
        cells, n = np.unique(a[sparse] * RANKED + b[sparse], return_counts=True)
        yield self.ids[cells // RANKED], self.ids[cells % RANKED], n
        a, b, tile = a[~sparse], b[~sparse], tile[~sparse]
        for t in np.flatnonzero(dense):
            here = tile == t
            counts = np.bincount(a[here] % TILE * TILE + b[here] % TILE, minlength=TILE * TILE)
            cells = np.flatnonzero(counts)
            row, column = t // self.tiles * TILE, t % self.tiles * TILE
            yield self.ids[row + cells // TILE], self.ids[column + cells % TILE], counts[cells]


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[ByteWords, list[str], np.ndarray, np.ndarray]]:
    """For slices of (lang, text): words, languages, and for every word its language's index and its id."""
    for batch in batches:
        start = 0
        for part in slices(batch.column("text")):
            words = ByteWords(part, KINDS)
            langs = batch.column("lang").slice(start, len(part)).dictionary_encode()
            start += len(part)
            names = langs.dictionary.to_pylist()
            lang = langs.indices.to_numpy(zero_copy_only=False)[words.text_of_word()]
            yield words, names, lang, joined_ids(hash_strings(names)[lang], words.hashes()[words.codes])


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words, names, lang, ids in _words(batches):
        if len(ids):
            found, at, n = np.unique(ids, return_index=True, return_counts=True)
            distinct = pa.array(words.distinct, pa.string())
            columns = [found.view(np.int64), pa.array(names, pa.string()).take(pa.array(lang[at])), distinct.take(pa.array(words.codes[at])), n]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "lang", "phrase", "a"])


@dataclass
class Level:
    """What workers need to know about units of one length: the ranked ones, and which are frequent."""

    ranked: np.ndarray
    frequent: np.ndarray

    def holds(self, ids: np.ndarray) -> np.ndarray:
        bit = ids >> np.uint64(64 - FILTER_BITS)
        return (self.frequent[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def frequent_units(units: DataFrame) -> Level:
    """The ranking and the bit table of a table of frequent units (id, a); both of bounded size."""
    top = units.orderBy(F.desc("a"), "id").limit(RANKED).select("id").toArrow()["id"].to_numpy().astype(np.int64)
    bit = F.shiftrightunsigned("id", 64 - FILTER_BITS)
    blocks = units.groupBy(F.shiftright(bit, 15).alias("block")).agg(F.bitmap_construct_agg(bit.bitwiseAND(F.lit(0x7FFF))).alias("bits"))
    table = np.zeros((1 << FILTER_BITS - 15, 4096), np.uint8)
    for row in blocks.collect():
        table[row["block"]] = np.frombuffer(row["bits"], np.uint8)
    return Level(top.view(np.uint64), table.ravel())


def _pair_counts(shared):
    """Counts of neighbouring frequent units of the last level known, in slices of (lang, text)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = shared.value
        counter = TileCounter(levels[-1].ranked)
        waiting: list[tuple[np.ndarray, np.ndarray]] = []

        def counts() -> Iterator[pa.RecordBatch]:
            if waiting:
                for first, second, n in counter.count(*map(np.concatenate, zip(*waiting, strict=True))):
                    yield pa.RecordBatch.from_arrays([pa.array(first.view(np.int64)), pa.array(second.view(np.int64)), pa.array(n)], ["first", "second", "a"])
            waiting.clear()

        for words, _, _, ids in _words(batches):
            good, joined = levels[0].holds(ids), words.joined[:-1]
            for level in levels[1:]:
                together = good[:-1] & good[1:] & joined
                ids = joined_ids(ids[:-1], ids[1:])
                good, joined = together & level.holds(ids), True
            here = np.flatnonzero(good[:-1] & good[1:] & joined)
            waiting.append((ids[here], ids[here + 1]))
            if sum(len(first) for first, _ in waiting) >= BUFFERED:
                yield from counts()
        yield from counts()

    return counted


def _longer(units: DataFrame, pairs: DataFrame) -> DataFrame:
    """Units made of two overlapping or neighbouring `units`, from their counts in `pairs`.

    `firsts` and `lasts` hold the counts of a unit's first words and last words, shortest first.
    """
    side = lambda name: units.select(F.col("id").alias(name), F.struct("lang", "phrase", "last", "a", "firsts", "lasts").alias(f"{name}_unit"))
    both = pairs.join(side("first"), "first").join(side("second"), "second")
    x, y = F.col("first_unit"), F.col("second_unit")
    return both.select(
        joined_id("first", "second").alias("id"),
        x["lang"].alias("lang"),
        F.concat_ws(" ", x["phrase"], y["last"]).alias("phrase"),
        y["last"].alias("last"),
        "a",
        F.concat(x["firsts"], F.array(x["a"])).alias("firsts"),
        F.concat(y["lasts"], F.array(y["a"])).alias("lasts"),
        "first",
        "second",
    )


def _weakest_cut(words: int) -> Column:
    """(score, k, l, r) of the cut with the lowest score; the first of equal ones."""
    wide = lambda c: c.cast("decimal(38,0)")
    cuts = []
    for k in range(1, words):
        l, r = F.get("firsts", F.lit(k - 1)), F.get("lasts", F.lit(words - k - 1))
        top = (F.col("a").cast("decimal(19,0)") * F.col("a").cast("decimal(19,0)")).cast("decimal(32,0)") * F.lit(1000000).cast("decimal(7,0)")
        score = F.call_function("div", wide(top), wide(l.cast("decimal(19,0)") * r.cast("decimal(19,0)")))
        cuts.append(F.struct(score.cast("long").alias("score"), F.lit(k).alias("k"), l.alias("l"), r.alias("r")))
    return F.array_min(F.array(*cuts))


def phrase_collocations(docs: DataFrame) -> DataFrame:
    """The strongest phrases of two to three words in each language.

    Columns: lang, rank (from 1), phrase, a (its occurrences), l and r (those of the two parts it is
    weakest between), n (all words of the language) and score, floor(1000000 * a * a / (l * r)).
    Phrases lie between punctuation marks and line ends, and occur ten times at least. One that
    mostly occurs inside a longer one is left out. The LISTED highest scores of a language are
    returned; equal ones by more occurrences, then by phrase.

    Reads text and lang only. Null texts count as empty, a null lang as `und`. Repeated rows count
    each time; an empty table gives an empty result. Words and phrases are told apart by hashes of
    64 bits.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    words = written(
        texts.mapInArrow(_word_counts, "id long, lang string, phrase string, a long").groupBy("id", "lang", "phrase").agg(F.sum("a").alias("a")), "words"
    )
    none = F.expr("cast(array() as array<bigint>)")
    units = words.where(F.col("a") >= LEAST).select("id", "lang", "phrase", F.col("phrase").alias("last"), "a", none.alias("firsts"), none.alias("lasts"))
    levels, found = [], []
    for length in range(2, LONGEST + 1):
        levels.append(frequent_units(units))
        shared = spark.sparkContext.broadcast(levels)
        counts = texts.mapInArrow(_pair_counts(shared), "first long, second long, a long").groupBy("first", "second").agg(F.sum("a").alias("a"))
        units = written(_longer(units, written(counts.where(F.col("a") >= LEAST), "pair-counts")), "phrases")
        found.append(units)

    kept = []
    for n, phrases in enumerate(found):
        scored = phrases.select("id", "lang", "phrase", "a", _weakest_cut(n + 2).alias("cut"))
        if n + 1 < len(found):
            around = found[n + 1].select(F.explode(F.array("first", "second")).alias("id"), F.col("a").alias("around"))
            most = around.groupBy("id").agg(F.max("around").alias("around"))
            scored = scored.join(most, "id", "left").where(F.col("around").isNull() | (100 * F.col("around") < COVERED * F.col("a"))).drop("around")
        kept.append(scored)
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    listed = reduce(DataFrame.unionByName, kept).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= LISTED)
    totals = words.groupBy("lang").agg(F.sum("a").alias("n"))
    return listed.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
