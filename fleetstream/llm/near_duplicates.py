"""Near-duplicate documents by HyperMinHash sketches, confirmed on their full shingle sets.

A document's set holds its distinct five-word shingles. The sketch deals the shingle hashes into
buckets and stores the smallest of each as a floating-point number of 16 bits: its count of leading
zeros and ten mantissa bits. Bands of registers, whose gaps are filled, give the candidate pairs. The share of equal
registers, corrected for chance collisions, drops hopeless pairs; the rest are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetstream.llm.components import connected_components
from fleetstream.llm.tables import WorkTables, written
from fleetstream.llm.text_batches import Words, mix, slices

SHINGLE_WORDS = 5
#: Documents are linked if 100 * intersection >= 75 * union.
PERCENT = 75
#: 56 bands of 6 registers miss a pair of similarity 0.75 with a probability of 2 in 100,000, and
#: seldom bring pairs together that only share a passage.
BANDS, BAND_REGISTERS = 56, 6
REGISTERS = BANDS * BAND_REGISTERS
MANTISSA_BITS = 10
EMPTY = 0xFFFF
#: Chance that two unrelated registers are equal: 0.17 * 2^(1 - mantissa bits).
COLLISION = 0.16992 * 2.0 ** (1 - MANTISSA_BITS)
#: An estimate this far under the threshold is over five standard errors away.
SLACK = 0.16

#: Sets in a block when regions of band values are compared.
BLOCK = 256

SKETCH = "struct<n_shingles: bigint, set_id: bigint, registers: binary>"


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of all texts in order of text, then hash; and each text's bounds.

    A text of one to four words has its whole sequence as its one shingle.
    """
    words = Words(texts)
    hashes = words.hashes()[words.codes]
    lengths = words.lengths()
    factor = np.uint64(0x9E3779B97F4A7C15)
    owner = words.text_of_word()
    with np.errstate(over="ignore"):
        n = max(0, len(hashes) - SHINGLE_WORDS + 1)
        shingles = hashes[:n].copy()
        for k in range(1, SHINGLE_WORDS):
            shingles = mix(shingles * factor + hashes[k : k + n])
        inside = owner[:n] == owner[SHINGLE_WORDS - 1 :]
        shingles, owner = shingles[inside], owner[:n][inside]
        short = np.flatnonzero((lengths > 0) & (lengths < SHINGLE_WORDS))
        if len(short):
            extra = np.full(len(short), 1, np.uint64)
            for k in range(SHINGLE_WORDS - 1):
                has = lengths[short] > k
                extra[has] = mix(extra[has] * factor + hashes[words.offsets[short[has]] + k])
            shingles, owner = np.concatenate([shingles, extra]), np.concatenate([owner, short])
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    if len(shingles):
        new = np.concatenate([[True], (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])])
        shingles, owner = shingles[new], owner[new]
    return shingles, np.searchsorted(owner, np.arange(len(texts) + 1))


def registers(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of HyperMinHash registers for each text."""
    texts = len(bounds) - 1
    owner = np.repeat(np.arange(texts), np.diff(bounds))
    bucket = (shingles >> np.uint64(40)) % np.uint64(REGISTERS)
    lowest = np.full(texts * REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(lowest, owner * REGISTERS + bucket.astype(np.int64), mix(shingles))
    fraction, exponent = np.frexp(lowest.astype(np.float64))
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int64)
    packed = (np.clip(64 - exponent, 0, 62) << MANTISSA_BITS | mantissa).astype(np.uint16)
    packed[lowest == np.iinfo(np.uint64).max] = EMPTY
    return packed.reshape(texts, REGISTERS)


def sketch(text: Column | str) -> Column:
    """n_shingles, set_id (a 64-bit hash of the whole set, null for an empty one) and registers."""

    @F.arrow_udf(SKETCH)
    def sketched(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes, ids, packed = [], [], []
            for part in slices(batch):
                shingles, bounds = shingle_sets(part)
                totals = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles ^ np.uint64(0x5BD1E995)))])
                sizes.append(np.diff(bounds))
                ids.append(mix(totals[bounds[1:]] - totals[bounds[:-1]]).view(np.int64))
                packed += [r.tobytes() for r in registers(shingles, bounds)]
            n = np.concatenate(sizes) if sizes else np.zeros(0, np.int64)
            set_ids = pa.array(np.concatenate(ids) if ids else np.zeros(0, np.int64), mask=n == 0)
            yield pa.StructArray.from_arrays(
                [pa.array(n, pa.int64()), set_ids, pa.array(packed, pa.binary())],
                ["n_shingles", "set_id", "registers"],
            )

    return sketched(text)


#: For every register, the others in a random order of its own.
SOURCES = np.random.default_rng(11).permuted(np.tile(np.arange(REGISTERS), (REGISTERS, 1)), axis=1)


def without_gaps(marks: np.ndarray) -> np.ndarray:
    """Rows of registers as 64-bit values, where an empty register borrows from a filled one.

    Each tries the registers in its own order, and mixes the number of the try into what it finds.
    So a short text's bands hold as many different values as a long one's: two texts that share one
    shingle only don't meet in a band that holds nothing else.
    """
    out = marks.astype(np.uint64)
    row, register = np.nonzero((marks == EMPTY) & (marks != EMPTY).any(axis=1)[:, None])
    for n in range(REGISTERS):
        if not len(row):
            break
        found = marks[row, SOURCES[register, n]]
        filled = found != EMPTY
        out[row[filled], register[filled]] = found[filled].astype(np.uint64) + np.uint64((n + 1) << 16)
        row, register = row[~filled], register[~filled]
    return out


@F.arrow_udf(T.ArrayType(T.LongType()))
def band_values(packed: pa.Array) -> pa.Array:
    """One hash for each band of a text's registers; none for an empty set."""
    marks = np.frombuffer(b"".join(packed.to_pylist()), np.uint16).reshape(-1, REGISTERS)
    values = without_gaps(marks).reshape(-1, BANDS, BAND_REGISTERS)
    hashes = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(marks), 1))
    with np.errstate(over="ignore"):
        for k in range(BAND_REGISTERS):
            hashes = mix(hashes * np.uint64(0x9E3779B97F4A7C15) + values[:, :, k])
    return pa.ListArray.from_arrays(pa.array(np.arange(len(marks) + 1) * BANDS, pa.int32()), pa.array(hashes.ravel().view(np.int64)))


@F.arrow_udf(T.DoubleType())
def estimated_similarity(a: pa.Array, b: pa.Array) -> pa.Array:
    """Jaccard similarity from two texts' registers, less the matches that chance would give."""
    if not len(a):
        return pa.array([], pa.float64())
    x, y = (np.frombuffer(b"".join(s.to_pylist()), np.uint16).reshape(-1, REGISTERS) for s in (a, b))
    used = ((x != EMPTY) | (y != EMPTY)).sum(axis=1)
    shared = ((x != EMPTY) & (y != EMPTY)).sum(axis=1)
    equal = ((x == y) & (x != EMPTY)).sum(axis=1)
    return pa.array((equal - COLLISION * shared) / np.maximum(used, 1))


@F.arrow_udf(T.BooleanType())
def similar(a: pa.Array, b: pa.Array) -> pa.Array:
    """Whether two texts' full shingle sets reach the threshold."""
    out = []
    for x, y in zip(_pieces(a), _pieces(b), strict=True):
        sets = [shingle_sets(t) for t in (x, y)]
        for i in range(len(x)):
            p, q = (s[k[i] : k[i + 1]] for s, k in sets)
            both = len(np.intersect1d(p, q, assume_unique=True))
            out.append(both > 0 and 100 * both >= PERCENT * (len(p) + len(q) - both))
    return pa.array(out, pa.bool_())


def _pieces(texts: pa.Array, rows: int = 500) -> Iterator[pa.Array]:
    texts = texts.cast(pa.large_string()).fill_null("")
    return (texts.slice(i, rows) for i in range(0, len(texts), rows))


def _texts_of(work: WorkTables, set_ids: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """set_id and text of one document of each listed set."""
    chosen = sets.join(set_ids.distinct(), "set_id").select("set_id", "first_id", "text_hash")
    same = F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.xxhash64("text") == F.col("text_hash"))
    return work.written(docs.join(chosen, same).select("set_id", "text").dropDuplicates(["set_id"]), "near-texts")


def _star_links(work: WorkTables, members: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (a, b) between each band value's smallest set and its others."""
    marks = sets.select("set_id", "registers")
    pairs = members.where("set_id <> low").select(F.col("low").alias("a"), F.col("set_id").alias("b")).distinct()
    near = work.written(
        pairs.join(marks.toDF("a", "registers_a"), "a")
        .join(marks.toDF("b", "registers_b"), "b")
        .where(estimated_similarity("registers_a", "registers_b") >= PERCENT / 100 - SLACK)
        .select("a", "b"),
        "near-pairs",
    )
    texts = _texts_of(work, near.select(F.col("a").alias("set_id")).union(near.select("b")), sets, docs)
    both = near.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return work.written(both.where(similar("text_a", "text_b")).select("a", "b"), "star-links")


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each cell together, from batches sorted by cell."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        cells = batch.column("cell").to_numpy()
        cuts = np.flatnonzero(cells[1:] != cells[:-1]) + 1
        if rest and len(cells) and rest[-1].column("cell")[-1].as_py() != cells[0]:
            yield pa.Table.from_batches(rest)
            rest = []
        start = 0
        for cut in cuts:
            yield pa.Table.from_batches([*rest, batch.slice(start, cut - start)])
            rest, start = [], cut
        if len(cells):
            rest.append(batch.slice(start))
    if rest:
        yield pa.Table.from_batches(rest)


def _hopeful(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each cell, the sets whose registers resemble those of a set of another component."""
    for cell in _cells(batches):
        marks = np.frombuffer(b"".join(cell["registers"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
        component = cell["component"].to_numpy()
        full = (marks != EMPTY).astype(np.float32)
        shared = full @ full.T
        least = (PERCENT / 100 - SLACK) * (full.sum(axis=1)[:, None] + full.sum(axis=1) - shared) + COLLISION * shared
        # Empty registers get unused values that differ by row, so that they never count as equal.
        marks = np.where(marks == EMPTY, np.arange(len(marks), dtype=np.uint16)[:, None] % 512 + 0xFC00, marks)
        keep = np.zeros(len(marks), bool)
        for i in range(len(marks)):
            equal = np.count_nonzero(marks == marks[i], axis=1)
            keep[i] = ((equal >= least[i]) & (component != component[i])).any()
        if keep.any():
            yield from cell.select(["cell", "set_id", "component"]).filter(pa.array(keep)).combine_chunks().to_batches()


def _overlaps(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Common shingles of every two texts of a cell, as products of 0/1 matrices of bounded width."""
    n = len(bounds) - 1
    owner = np.repeat(np.arange(n), np.diff(bounds))
    _, at, times = np.unique(shingles, return_inverse=True, return_counts=True)
    column = np.where(times > 1, np.cumsum(times > 1) - 1, -1)[at]
    out = np.zeros((n, n), np.float32)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        i, j = np.searchsorted(column, (low, low + 4096))
        has = np.zeros((n, 4096), np.float32)
        has[owner[i:j], column[i:j] - low] = 1
        out += has @ has.T
    return out


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each cell, the pairs (a, b) of components that a confirmed link joins."""
    for cell in _cells(batches):
        component = cell["component"].to_numpy()
        shingles, bounds = shingle_sets(cell["text"].combine_chunks().cast(pa.large_string()))
        size = np.diff(bounds)
        both = _overlaps(shingles, bounds)
        linked = (100 * both >= PERCENT * (size[:, None] + size - both)) & (component[:, None] < component)
        x, y = np.nonzero(linked)
        if len(x):
            found = np.unique(np.stack([component[x], component[y]]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], ["a", "b"])


def _cross_links(work: WorkTables, members: DataFrame, groups: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (a, b) between components that share a band value, from comparing all their sets there.

    The sets that meet a band value's largest component form a region with it. A region's outsiders
    are compared with everything in it, in cells of two blocks of sets, so that no task holds a
    whole region and no pair becomes a row.
    """
    placed = members.join(groups, F.col("set_id") == F.col("node"), "left").select(
        "bucket", "set_id", F.coalesce("component", "set_id").alias("component")
    )
    sizes = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    mixed = sizes.groupBy("bucket").agg(F.count("*").alias("parts"), F.max(F.struct("n", "component")).alias("most")).where("parts > 1")
    regions = work.written(
        placed.join(mixed, "bucket").select(F.col("most.component").alias("region"), "set_id", "component").distinct(), "regions"
    )
    outside = F.col("component") != F.col("region")
    blocks = lambda who: F.ceil(F.count(F.when(who, 1)) / BLOCK)
    counts = regions.groupBy("region").agg(blocks(outside).alias("outer"), blocks(~outside).alias("inner"))
    own = F.when(outside, F.expr("pmod(xxhash64(set_id), outer)")).otherwise(F.expr("outer + pmod(xxhash64(set_id), inner)"))
    others = F.when(outside, F.expr("sequence(0L, outer + inner - 1)")).otherwise(F.expr("sequence(0L, outer - 1)"))
    cells = (
        regions.join(counts, "region")
        .select("region", "set_id", "component", own.alias("own"), F.explode(others).alias("other"))
        .where("own <> other")
        .select(F.xxhash64("region", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "set_id", "component")
    )
    marked = cells.join(sets.select("set_id", "registers"), "set_id").select("cell", "set_id", "component", "registers")
    hopeful = work.written(
        marked.repartition("cell").sortWithinPartitions("cell").mapInArrow(_hopeful, "cell long, set_id long, component long"), "hopeful"
    )
    texts = _texts_of(work, hopeful.select("set_id"), sets, docs)
    ready = hopeful.join(texts, "set_id").select("cell", "component", "text")
    return ready.repartition("cell").sortWithinPartitions("cell").mapInArrow(_joined, "a long, b long")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of `docs`.

    Links join documents whose shingle sets have a Jaccard similarity of at least 0.75;
    component_id is the smallest doc_id reachable over links, and kept marks that document.

    Equal sets are one node from the start, so exact copies never meet in pairs. Each band value is
    first compared with its smallest member only. What that joins needs no more comparison; then
    every pair of one band value that is still in different components is compared as well, so no
    link between components is lost.

    Reads doc_id and text only. Texts that are null, empty or without words are linked with nothing.
    Rows with a null doc_id belong to their group (component_id is null if it has no other id) and
    aren't kept unless they stand alone. Repeated rows each get a result.
    """
    docs = docs.select("doc_id", "text")
    sketches = written(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), sketch("text").alias("s")).select("doc_id", "text_hash", "s.*"),
        "sketches",
    )
    sets = written(
        sketches.where("set_id is not null")
        .groupBy("set_id")
        .agg(F.min(F.struct("doc_id", "text_hash")).alias("first"), F.min("doc_id").alias("low_id"), F.max("registers").alias("registers"))
        .select("set_id", F.col("first.doc_id").alias("first_id"), F.col("first.text_hash").alias("text_hash"), "low_id", "registers"),
        "shingle-sets",
    )
    banded = sets.select("set_id", F.explode(band_values("registers")).alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.min("set_id").alias("low"), F.count("*").alias("n")).where("n > 1")
    with WorkTables(docs.sparkSession) as work:
        members = work.written(banded.join(shared, "bucket").select("bucket", "set_id", "low"), "band-members")
        links = _star_links(work, members, sets, docs)
        across = _cross_links(work, members, connected_components(links), sets, docs)
        groups = written(connected_components(links.unionByName(across)), "components")

    classes = sets.join(groups, F.col("set_id") == F.col("node"), "left").select(
        "set_id", "low_id", F.coalesce("component", "set_id").alias("component")
    )
    lowest = classes.groupBy("component").agg(F.min("low_id").alias("component_id"))
    named = classes.join(lowest, "component").select("set_id", "component_id")
    alone = F.col("set_id").isNull()
    return (
        sketches.select("doc_id", "n_shingles", "set_id")
        .join(named, "set_id", "left")
        .withColumn("component_id", F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")))
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), alone).alias("kept"))
    )
