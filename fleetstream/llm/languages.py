"""Language of texts and web pages, by Bayesian fusion of several kinds of evidence.

A text's trigrams give a likelihood for every language and for a catch-all of no language. It is
combined with the language that the markup or record declares, and with a prior for the text's
host. Priors are grouped counts: a host's own are smoothed by those of its address suffix, and
these by those of everything.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.llm.tables import written
from fleetstream.llm.text_batches import slices

#: Labelled documents of each language to learn trigrams from (expected number; all, if there are
#: fewer), and characters taken of each.
TRAINING_DOCUMENTS, TRAINING_CHARACTERS = 500, 4000
#: Languages that are learned; there are fewer two-letter codes. Each takes 256 KB in every worker.
LANGUAGES = 200
BUCKETS = 1 << 16
#: Neighbouring trigrams depend on each other, so their evidence counts for less.
TEMPER = 0.2
#: Chance that a declared language is the true one.
DECLARED = 0.9
#: Texts that the parent's shares weigh as much as, in a smoothed prior.
SMOOTHING = 20.0
#: Prior of the catch-all, and the posterior that a language needs to be accepted.
NO_LANGUAGE, ACCEPTED = 0.01, 0.5


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams of bytes of all lower-cased texts, and each text's bounds among them."""
    lower = pc.utf8_lower(texts)
    sizes = pc.binary_length(lower).to_numpy(zero_copy_only=False)
    data = np.frombuffer("".join(lower.to_pylist()).encode(), np.uint8).astype(np.uint32)
    hashed = (data[:-2] * 40503 + data[1:-1] * 2654435 + data[2:] * 97) * np.uint32(2654435761) >> np.uint32(16)
    ends = np.cumsum(sizes)
    bounds = np.concatenate([[0], np.minimum(ends, len(hashed))])
    return hashed, bounds


def _weights(group: pa.Table) -> pa.Table:
    """One language's weights from its training texts: log-probabilities less an even distribution's."""
    hashed, _ = _trigrams(pa.array(sorted(group["text"].to_pylist()), pa.large_string()))
    counts = np.bincount(hashed, minlength=BUCKETS) + 0.05
    weights = np.log(counts / counts.sum() * BUCKETS).astype(np.float32)
    return pa.table({"lang": [group["lang"][0].as_py()], "weights": [weights.tobytes()]})


def learn_trigrams(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages, and for each one (a row) the weight of every trigram.

    Learns the LANGUAGES that most documents with text declare. Their documents are chosen by a
    hash, up to a place that about TRAINING_DOCUMENTS of them reach and the first one always.
    """
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(10**9))
    usable = docs.where("length(text) > 0 and length(lang) > 0").select("lang", F.substring("text", 1, TRAINING_CHARACTERS).alias("text"), place.alias("place"))
    last = F.greatest(F.min("place"), (F.lit(TRAINING_DOCUMENTS * 1e9) / F.count("*")).cast("long"))
    limits = usable.groupBy("lang").agg(F.count("*").alias("n"), last.alias("last")).orderBy(F.desc("n"), "lang").limit(LANGUAGES)
    chosen = usable.join(F.broadcast(limits), "lang").where("place <= last").select("lang", "text").distinct()
    rows = sorted(chosen.groupBy("lang").applyInArrow(_weights, "lang string, weights binary").collect())
    table = np.array([np.frombuffer(r["weights"], np.float32) for r in rows]).reshape(len(rows), BUCKETS)
    return [r["lang"] for r in rows], table


def evidence_of(texts: pa.Array, table: np.ndarray) -> np.ndarray:
    """Log-likelihood of every language (a column) for each text of a slice, relative to the catch-all.

    Languages are summed up one after another, so their number costs no memory.
    """
    hashed, bounds = _trigrams(texts)
    out = np.zeros((len(texts), len(table)))
    filled = np.flatnonzero(bounds[1:] > bounds[:-1])
    if len(filled):
        for n, weights in enumerate(table):
            out[filled, n] = TEMPER * np.add.reduceat(weights[hashed], bounds[filled], dtype=np.float64)
    return out


def text_evidence(spark: SparkSession, text: Column | str, table: np.ndarray) -> Column:
    """`evidence_of` for a column of texts, as an array."""
    shared = spark.sparkContext.broadcast(table)

    @F.arrow_udf("array<double>")
    def weighed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        for batch in batches:
            flat = np.concatenate([np.zeros((0, len(known))), *(evidence_of(part, known) for part in slices(batch))])
            yield pa.ListArray.from_arrays(pa.array(np.arange(len(flat) + 1) * flat.shape[1], pa.int32()), pa.array(flat.ravel()))

    return weighed(text)


def _posterior(evidence: Column, declared: Column, prior: Column, names: list[str]) -> Column:
    """(language, probability) of the likeliest language; the catch-all takes the rest."""
    known = F.coalesce(F.array_position(F.lit(names), declared), F.lit(0))
    agrees, differs = float(np.log(DECLARED * len(names))), float(np.log((1 - DECLARED) * len(names) / max(1, len(names) - 1)))
    fused = F.transform(
        F.zip_with(evidence, prior, lambda e, p: e + F.log(p)),
        lambda s, i: s + F.when(known == 0, 0.0).when(known == i + 1, agrees).otherwise(differs),
    )

    def judged(scores: Column) -> Column:
        best, none = F.array_max(scores), F.lit(float(np.log(NO_LANGUAGE)))
        top = F.greatest(best, none)
        total = F.aggregate(scores, F.exp(none - top), lambda s, x: s + F.exp(x - top))
        name = F.get(F.lit(names), (F.array_position(scores, best) - 1).cast("int"))
        return F.struct(name.alias("language"), (F.exp(best - top) / total).alias("probability"))

    return F.get(F.transform(F.array(fused), judged), F.lit(0))


def host_priors(judged: DataFrame, names: list[str]) -> DataFrame:
    """host and prior (a probability for each language), from texts with host, suffix and guess.

    Counts are grouped by host and guess before anything is joined, so a host with many texts is no
    burden. A text without a host uses the row for the empty one.
    """
    counts = judged.groupBy("host", "suffix").agg(F.array(*(F.count(F.when(F.col("guess") == n, 1)) for n in names)).alias("n"))
    whole = lambda column: [F.sum(F.get(column, F.lit(i))) for i in range(len(names))]
    everything = counts.agg(F.array(*whole("n")).alias("all"))
    by_suffix = counts.groupBy("suffix").agg(F.array(*whole("n")).alias("of_suffix"))
    sum_of = lambda a: F.aggregate(a, F.lit(0.0), lambda s, x: s + x)
    smooth = lambda a, parent: F.zip_with(a, parent, lambda x, p: (x + SMOOTHING * p) / (sum_of(a) + SMOOTHING))
    even = F.array_repeat(F.lit(1.0 / len(names)), len(names))
    overall = [float(x) for x in (everything.select(smooth(F.col("all"), even)).first()[0] or [1 / len(names)] * len(names))]
    suffixes = by_suffix.select("suffix", smooth(F.col("of_suffix"), F.array(*map(F.lit, overall))).alias("parent"))
    return written(counts.join(suffixes, "suffix").select("host", smooth(F.col("n"), F.col("parent")).alias("prior")), "host-priors")


def with_language(rows: DataFrame, text: Column, declared: Column, host: Column, model: tuple[list[str], np.ndarray], name: str) -> DataFrame:
    """`rows` with a further column: (language, probability, accepted).

    A declared language that wasn't learned is believed where the text is like no known one. If no
    language could be learned at all, every row keeps its declared one and is accepted.

    The priors are read back from a written table, so Spark knows their size and broadcasts them
    only where they are small.
    """
    names, table = model
    place = F.lower(F.coalesce(host, F.lit("")))
    spoken = F.nullif(declared, F.lit(""))
    believed = F.struct(spoken.alias("language"), F.lit(DECLARED).alias("probability"), F.lit(True).alias("accepted"))
    own = [F.col(f"`{c}`") for c in rows.columns]
    if not names:
        return rows.select(*own, believed.alias(name))
    even = F.array_repeat(F.lit((1 - NO_LANGUAGE) / len(names)), len(names))
    evidence = text_evidence(rows.sparkSession, text, table)
    judged = rows.select(place.alias("host"), F.regexp_extract(place, r"([^.]*)$", 1).alias("suffix"), F.lower(declared).alias("declared"), evidence.alias("evidence"))
    guess = judged.select("host", "suffix", _posterior(F.col("evidence"), F.col("declared"), even, names)["language"].alias("guess"))
    priors = host_priors(guess, names).select(F.col("host").alias("_host"), "prior")
    marked = rows.select(F.struct(*own).alias("_row"), believed.alias("believed"), place.alias("place"), F.lower(declared).alias("declared"), evidence.alias("evidence"))
    joined = marked.join(priors, F.col("place") == F.col("_host"), "left")
    found = joined.select("_row", "believed", "declared", _posterior(F.col("evidence"), F.col("declared"), F.coalesce("prior", even), names).alias("found"))
    accepted = F.col("found.probability") >= ACCEPTED
    unlearned = ~accepted & ~F.col("declared").isin(names) & F.col("believed.language").isNotNull()
    result = F.when(unlearned, F.col("believed")).otherwise(F.struct("found.language", "found.probability", accepted.alias("accepted")))
    return found.select(*(F.col("_row").getField(c).alias(c) for c in rows.columns), result.alias(name))


def document_languages(docs: DataFrame, name: str = "found_language") -> DataFrame:
    """`docs` with a further column (language, probability, accepted) of the given name.

    Evidence is the text, the declared `lang` and the `source` as host. Texts that are null, empty
    or like no known language are not accepted, unless their record speaks for one clearly.
    """
    return with_language(docs, F.coalesce("text", F.lit("")), F.col("lang"), F.col("source"), learn_trigrams(docs), name)


def page_languages(pages: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """`pages` (url, html) with found_language, from visible text, the markup's lang and the address."""
    html = F.coalesce("html", F.lit(""))
    visible = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1>|<[^>]*>|&[#\w]+;", " ")
    declared = F.nullif(F.regexp_extract(html, r"""(?i)<html[^>]*\blang=["']?([a-z]+)""", 1), F.lit(""))
    return with_language(pages, visible, declared, F.regexp_extract("url", r"^\w+://([^/:?#]+)", 1), model, "found_language")


def corpus_languages(docs: DataFrame, pages: DataFrame) -> DataFrame:
    """Language of every document and every page.

    Columns: doc_id (null for a page), page_id (null for a document), language, probability and
    accepted. Repeated rows and null ids keep their rows; empty tables give none.
    """
    model = learn_trigrams(docs)
    text = F.coalesce("text", F.lit(""))
    a = with_language(docs.select("doc_id", "text", "lang", "source"), text, F.col("lang"), F.col("source"), model, "found_language")
    b = page_languages(pages.select("page_id", "url", "html"), model)
    none = F.lit(None).cast("long")
    return a.select("doc_id", none.alias("page_id"), "found_language.*").unionByName(b.select(none.alias("doc_id"), "page_id", "found_language.*"))
