"""Secrets in texts: credential patterns, and random strings told from identifiers by Markov models.

Two first-order character models give the probability of each character after the one before: one
of random strings, one of ordinary identifiers. A long token whose mean log-likelihood ratio is
above a threshold is reported as random. Everything here is DataFrame expressions.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kinds in their order of listing: pattern, the group that is measured, and its least length.
#: Runs of one class of characters state that length in the pattern, which keeps matches few.
KINDS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    "access": ("AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": ("[0-9a-f]{16,}", 0, 16),
    "random": ("[A-Za-z0-9+/_-]{16,}", 0, 16),
}
BASE = ("assign", "access", "hex")
#: Tokens with these inside are found by their pattern already.
PLAIN = "[0-9a-f]{16}|AKIA[A-Z0-9]{14}"
#: Mean log-likelihood ratio per character (natural logarithm) from which a token counts as random.
THRESHOLD = 1.0
#: Expected number of documents that give samples of identifiers, and of random strings made.
SAMPLE_DOCUMENTS, SAMPLE_STRINGS = 2000, 4000
#: Characters of the models: ASCII.
ALPHABET = 128
#: Weight of a character's general frequency, in observations.
SMOOTHING = 4.0
#: Ends of matches are summed up in blocks of this length, so long lists cost linear time.
BLOCK = 256


#: Words common in names that programs and web addresses use.
NAME_WORDS = (
    "account action active address admin alert amount api app archive array article async auth avatar backup balance base batch body "
    "bool buffer build button cache call cancel card cart category center channel char check city class clean client close code column "
    "com comment commit common company compile complete config connect console contact content context control convert cookie copy count "
    "country create current custom data database date debug default delete deploy description detail device dialog display document "
    "domain download draft email enable encode end engine entity entry error event example execute export factory feature fetch field "
    "file filter find first flag folder font form format function gateway general get global graph grid group handle hash header health "
    "height hidden history home host html http icon id image import index info init input insert install int internal invoice is item job "
    "json key label language last layout length level library license limit line link list load local location lock log login main manager "
    "map max media member menu message meta method metric min mode model module month name native network new next node notification null "
    "number object offset open option order org output override owner page panel parent parse path payment period phone photo picture port "
    "post price print priority private process product profile project property provider public query queue quick random range rate read "
    "record region register release remote remove render reply report request reset resource response result retry return role rollout root "
    "route row rule run save schedule schema score screen script search section select send server service session set setting shared show "
    "size sort source src stage start state static status step store string style submit summary support sync system table tag target task "
    "team template test text theme thread time title token total trace track type unit update upload url user util validate value vendor "
    "version video view visible web week weight widget width window word work worker write www year zone"
).split()
#: Expected number of strings made of those words.
SAMPLE_NAMES = 20_000


def _names(words: Column, number: Column) -> Column:
    """An ordinary string made of a few words, in one of several styles chosen by a number."""
    lower = F.transform(words, F.lower)
    capital = F.array_join(F.transform(lower, F.initcap), "")
    date = F.date_format(F.date_add(F.lit("1990-01-01").cast("date"), F.pmod(number, F.lit(18000)).cast("int")), "yyyy/MM/dd")
    digits = F.pmod(F.shiftrightunsigned(number, 20), F.lit(3000)).cast("string")
    styles = [
        F.array_join(lower, "_"),
        F.concat(F.array_join(lower, "_"), F.lit("_"), digits),
        F.upper(F.array_join(lower, "_")),
        F.array_join(lower, "-"),
        F.array_join(lower, "/"),
        F.concat_ws("/", F.get(lower, F.lit(0)), date, F.array_join(F.slice(lower, 2, 9), "-")),
        F.concat(F.get(lower, F.lit(0)), F.array_join(F.transform(F.slice(lower, 2, 9), F.initcap), "")),
        F.concat(capital, digits),
        F.concat_ws("-", F.translate(date, "/", "-"), F.array_join(lower, "-"), F.concat(F.lit("v"), F.substring(digits, 1, 1))),
        F.repeat(F.element_at(F.array(*map(F.lit, "-_/+")), (F.pmod(number, F.lit(4)) + 1).cast("int")), 24),
    ]
    return F.get(F.array(*styles), F.pmod(F.shiftrightunsigned(number, 40), F.lit(len(styles))).cast("int"))


def labelled_samples(docs: DataFrame) -> DataFrame:
    """Training strings (sample, random): ordinary names, paths and dates, and digests as random strings.

    The ordinary ones are made of words of some documents and of NAME_WORDS. The documents are
    chosen by a hash of their id; SAMPLE_DOCUMENTS bounds their expected number at any size of the
    corpus.
    """
    share = int(min(1.0, SAMPLE_DOCUMENTS / max(1, docs.count())) * 1e9)
    chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(10**9)) <= share)
    words = chosen.select(F.regexp_extract_all("text", F.lit("[A-Za-z]{2,14}"), F.lit(0)).alias("words")).where(F.size("words") > 3)
    groups = F.transform(F.sequence(F.lit(0), F.floor(F.size("words") / 4).cast("int") - 1), lambda i: F.slice("words", i * 4 + 1, F.lit(4)))
    written = words.select(F.explode(groups).alias("words")).select("words", F.xxhash64("words").alias("number"))
    spark, known = docs.sparkSession, F.lit(NAME_WORDS)
    pick = lambda i: F.get(known, F.pmod(F.xxhash64("id", i), F.lit(len(NAME_WORDS))).cast("int"))
    common = spark.range(SAMPLE_NAMES).select(F.transform(F.sequence(F.lit(1), F.lit(4)), pick).alias("words"), F.xxhash64("id").alias("number"))
    ordinary = written.unionByName(common).select(_names(F.col("words"), F.col("number")).alias("sample"))
    digest = F.sha2(F.col("id").cast("string"), 256)
    made = spark.range(SAMPLE_STRINGS).select(
        F.when(F.col("id") % 4 == 0, digest).otherwise(F.regexp_replace(F.base64(F.unhex(digest)), "=", "")).alias("sample")
    )
    return ordinary.withColumn("random", F.lit(False)).unionByName(made.withColumn("random", F.lit(True)))


def _probabilities(pairs: dict[int, int]) -> list[float]:
    """Probability of every character after every other, smoothed by how common it is anywhere."""
    first, second = [0] * ALPHABET, [0] * ALPHABET
    for i, n in pairs.items():
        first[i // ALPHABET] += n
        second[i % ALPHABET] += n
    common = [(n + 0.5) / (sum(second) + 0.5 * ALPHABET) for n in second]
    return [
        (pairs.get(a * ALPHABET + b, 0) + SMOOTHING * common[b]) / (first[a] + SMOOTHING)
        for a in range(ALPHABET)
        for b in range(ALPHABET)
    ]


def character_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio (random to ordinary) of every character after every other.

    Counts of character pairs are grouped by label, so at most 2 * 128 * 128 rows reach the caller.
    The value for b after a is at a * 128 + b.
    """
    pairs = samples.where("length(sample) > 1").select(
        "random",
        F.explode(F.transform(F.sequence(F.lit(1), F.length("sample") - 1), lambda i: F.substring(F.col("sample"), i, F.lit(2)))).alias("pair"),
    )
    counts: dict[bool, dict[int, int]] = {False: {}, True: {}}
    for r in pairs.groupBy("random", "pair").count().where("random is not null").collect():
        if all(ord(c) < ALPHABET for c in r["pair"]):
            counts[r["random"]][ord(r["pair"][0]) * ALPHABET + ord(r["pair"][1])] = r["count"]
    model = {label: _probabilities(c) for label, c in counts.items()}
    out = [math.log(p / q) for p, q in zip(model[True], model[False], strict=True)]
    return out


def _ends(steps: Column) -> Column:
    """Running sums of an array of lengths."""
    blocks = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(steps) - 1) / BLOCK).cast("int")),
        lambda b: F.slice(steps, b * BLOCK + 1, F.lit(BLOCK)),
    )

    def running(lengths: Column, base: Column) -> Column:
        first = F.struct(base.alias("at"), F.expr("cast(array() as array<int>)").alias("ends"))
        step = lambda s, n: F.struct((s["at"] + n).alias("at"), F.concat(s["ends"], F.array(s["at"] + n)).alias("ends"))
        return F.aggregate(lengths, first, step, lambda s: s["ends"])

    total = lambda block: F.aggregate(block, F.lit(0), lambda s, n: s + n)
    bases = F.concat(F.array(F.lit(0)), running(F.transform(blocks, total), F.lit(0)))
    return F.flatten(F.zip_with(blocks, F.slice(bases, F.lit(1), F.size(blocks)), running))


def _spans(text: Column, hits: Column, kind: str) -> Column:
    """Spans (start, order, end) in code points of one kind's matches that are long enough.

    A text is its matches and the pieces between them in turn, so their lengths add up to positions.
    """
    pattern, group, least = KINDS[kind]
    steps = F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(hits)), hits, lambda gap, hit: F.length(gap) + F.length(hit))
    measured = lambda hit: F.regexp_extract(hit, pattern, group) if group else hit
    spans = F.zip_with(
        hits,
        _ends(steps),
        lambda hit, end: F.struct(
            (end - F.length(hit)).alias("start"),
            F.lit(list(KINDS).index(kind)).alias("order"),
            end.alias("end"),
            (F.length(measured(hit)) >= least).alias("long"),
            (hit if kind == "random" else F.lit("")).alias("hit"),
        ),
    )
    return F.filter(spans, lambda s: s["long"])


def _is_random(hit: Column, ratios: Column) -> Column:
    """Whether the character models find a token random rather than an identifier."""
    code = lambda i: F.ascii(F.substring(hit, i, F.lit(1)))
    total = F.aggregate(
        F.sequence(F.lit(1), F.length(hit) - 1), F.lit(0.0), lambda s, i: s + F.get(ratios, code(i) * ALPHABET + code(i + 1))
    )
    return total >= THRESHOLD * (F.length(hit) - 1)


def find_secrets(docs: DataFrame, ratios: list[float] | None = None) -> DataFrame:
    """doc_id and spans, an array of (start, kind, end), for every row of `docs`.

    Positions count code points from 0; end is exclusive. Spans are sorted by start, then by kind
    in the order of KINDS. `ratios` are the character models; by default they are trained on
    `labelled_samples(docs)`. Reads doc_id and text only. Null texts count as empty; repeated rows
    and null ids keep their rows; an empty table gives an empty result.
    """
    return _with_spans(docs.select("doc_id", "text"), ratios).select("doc_id", "spans")


def _with_spans(docs: DataFrame, ratios: list[float] | None) -> DataFrame:
    """doc_id, text and row (all of `docs`' columns) with the spans of each text's secrets."""
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    ratios = character_ratios(labelled_samples(rows)) if ratios is None else ratios
    model = F.from_json(F.lit(json.dumps(ratios)), "array<double>")
    found = rows.select("row", "text", *(F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(k) for k, (p, _, _) in KINDS.items()))
    judged = F.filter("random", lambda hit: ~hit.rlike(PLAIN) & _is_random(hit, model))
    none = F.expr("cast(array() as array<struct<start: int, order: int, end: int, long: boolean, hit: string>>)")
    spans = {k: F.when(F.size(k) > 0, _spans(F.col("text"), F.col(k), k)).otherwise(none) for k in BASE}
    spans["random"] = F.when(
        F.size(judged) > 0, F.filter(_spans(F.col("text"), F.col("random"), "random"), lambda s: ~s["hit"].rlike(PLAIN) & _is_random(s["hit"], model))
    ).otherwise(none)
    names = F.array(*map(F.lit, KINDS))
    return found.select("row", F.concat(*spans.values()).alias("spans")).select(
        "row.doc_id",
        "row.text",
        "row",
        F.transform(
            F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["order"].alias("order"), s["end"].alias("end")))),
            lambda s: F.struct(s["start"].alias("start"), F.get(names, s["order"]).alias("kind"), s["end"].alias("end")),
        ).alias("spans"),
    )


def without_secrets(docs: DataFrame, ratios: list[float] | None = None) -> DataFrame:
    """`docs` with every secret in `text` replaced by its kind in square brackets.

    Of overlapping spans, the first covers the others' shared part. All other columns and all rows
    stay as they are, and a null text stays null.
    """
    first = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<string>)").alias("parts"))

    def cut(s: Column, span: Column) -> Column:
        gap = F.substring(F.col("text"), s["at"] + 1, F.greatest(span["start"] - s["at"], F.lit(0)))
        more = F.when(span["end"] > s["at"], F.array(gap, F.concat(F.lit("["), span["kind"], F.lit("]")))).otherwise(F.expr("cast(array() as array<string>)"))
        return F.struct(F.greatest(s["at"], span["end"]).alias("at"), F.concat(s["parts"], more).alias("parts"))

    rest = lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(F.col("text"), s["at"] + 1, F.length("text")))
    masked = F.when(F.size("spans") > 0, F.aggregate("spans", first, cut, rest)).otherwise(F.col("text"))
    own = [masked.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns]
    return _with_spans(docs, ratios).select(*own)


def secret_summary(docs: DataFrame) -> DataFrame:
    """Secrets of every document as counts and as text.

    Columns: doc_id; n_assign, n_access and n_hex; base_sha256, a digest of the spans found by
    patterns; and spans, all spans as kind:start:end joined by commas.
    """
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return find_secrets(docs).select(
        "doc_id",
        *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in BASE),
        F.sha2(joined(of(*BASE)), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )
