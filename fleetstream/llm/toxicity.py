"""Toxicity of texts by a support vector machine over a subsequence string kernel.

The kernel of two words adds up their common subsequences of three characters, each weighted by
how far it is spread, so inserted and dropped characters only weaken a match. The kernel of two
sentences is the sum over their words. A Nyström map over landmark words turns it into a few
hundred features, and a linear machine learns on labelled sentences. Its weights fold back into
one weight a subsequence, so scoring a word is a table lookup.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.llm.text_batches import Words, slices

#: Subsequences span at most this many characters; each character of the span costs the factor DECAY.
SPAN, DECAY = 6, 0.7
GAPS = list(combinations(range(1, SPAN), 2))
#: Subsequences are hashed into this many table entries.
BUCKETS = 1 << 16
#: Labelled documents of each class to learn from at most, and the longest of them in characters.
TRAINING_DOCUMENTS, TRAINING_CHARACTERS = 800, 8_000
#: Landmark words of the Nyström map: those most typical of toxic documents, and common ones.
TYPICAL_WORDS, COMMON_WORDS = 160, 60
#: Sentences are judged in pieces of this many words. Single words serve best: what makes a sentence
#: toxic is mostly one word, and the others' sum would drown it.
SENTENCE_WORDS = 1
ROUNDS = 4


class Sentences:
    """The sentences of a slice of texts, in pieces, as runs of indices into its distinct words.

    A piece ends at . ! or ? or after SENTENCE_WORDS words.
    """

    def __init__(self, texts: pa.Array):
        words = Words(texts)
        self.distinct = [w.lower() for w in words.distinct]
        self.codes = self._spelled(words)
        owner = words.text_of_word()
        end = np.fromiter((w.endswith((".", "!", "?")) for w in self.distinct[: len(words.distinct)]), bool, len(words.distinct))[words.codes]
        new = np.ones(len(owner), bool)
        new[1:] = end[:-1] | (owner[1:] != owner[:-1])
        since = np.arange(len(owner)) - np.maximum.accumulate(np.where(new, np.arange(len(owner)), 0))
        new |= since % SENTENCE_WORDS == 0
        self.starts = np.flatnonzero(new)
        self.owner = owner[self.starts]
        self.texts = len(texts)

    def _spelled(self, words: Words) -> np.ndarray:
        """Word codes in which three or more single characters in a row (`l i k e`) are one word."""
        single = np.fromiter((len(w) == 1 for w in words.distinct), bool, len(words.distinct))[words.codes]
        edge = np.flatnonzero(np.diff(np.concatenate([[0], single.view(np.int8), [0]])))
        codes = words.codes.copy()
        for a, b in edge.reshape(-1, 2)[np.diff(edge.reshape(-1, 2)).ravel() >= 3]:
            joined = "".join(words.distinct[c].lower() for c in codes[a:b])
            codes[a:b] = len(self.distinct)
            codes[a] = len(self.distinct) + 1
            self.distinct += ["", joined]
        return codes

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Per sentence, the sum of its words' values."""
        return np.add.reduceat(values[self.codes], self.starts, axis=0) if len(self.starts) else values[:0]

    def sums_of(self, pieces: np.ndarray, values: np.ndarray) -> np.ndarray:
        """The same for some pieces only, with a row of values for each word."""
        ends = np.append(self.starts, len(self.codes))
        return np.stack([values[self.codes[ends[p] : ends[p + 1]]].sum(axis=0) for p in pieces])

    def best(self, scores: np.ndarray) -> np.ndarray:
        """Per text, its sentences' highest score; 0 for a text without words."""
        out = np.full(self.texts, -np.inf)
        np.maximum.at(out, self.owner, scores)
        return np.where(np.isinf(out), 0.0, out)


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word index, table entry and weight of every subsequence; a word's weights have length 1.

    Only letters and digits count, and a mark on either side stands for the word's ends.
    """
    codes = np.frombuffer("\n".join(words).encode("utf-32-le", "replace"), np.uint32)
    owner = np.concatenate([[0], np.cumsum(codes == 10)[:-1]]) if len(codes) else np.zeros(0, np.int64)
    symbol = (codes < 48) | ((codes > 57) & (codes < 65)) | ((codes > 90) & (codes < 97)) | ((codes > 122) & (codes < 128))
    codes, owner = codes[~symbol], owner[~symbol]
    if not len(codes):
        return owner[:0], owner[:0], np.zeros(0, np.float32)
    first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
    last = np.concatenate([first[1:], [len(codes)]])
    codes = np.insert(codes, np.concatenate([first, last]), 1).astype(np.uint64)
    owner = np.insert(owner, np.concatenate([first, last]), np.concatenate([owner[first], owner[last - 1]]))
    parts = []
    for a, b in GAPS:
        n = len(codes) - b
        if n <= 0:
            continue
        inside = np.flatnonzero(owner[:n] == owner[b:])
        mixed = (codes[inside] * np.uint64(2654435761) + codes[inside + a]) * np.uint64(40503) + codes[inside + b]
        mixed = (mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)
        parts.append((owner[inside], mixed.astype(np.int64), np.full(len(inside), DECAY ** (b + 1), np.float32)))
    who, entry, weight = (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else (owner[:0], owner[:0], np.zeros(0, np.float32))
    norm = np.sqrt(np.bincount(who, weight.astype(np.float64) ** 2, minlength=len(words)))
    return who, entry, (weight / norm[who]).astype(np.float32)


def word_scores(words: list[str], table: np.ndarray) -> np.ndarray:
    who, entry, weight = subsequences(words)
    return np.bincount(who, weight * table[entry], minlength=len(words))


def _features(words: list[str], landmarks: np.ndarray, whiten: np.ndarray) -> np.ndarray:
    """Nyström features of every word: its kernels with the landmarks, whose subsequences are the
    columns' entries, times the inverse root of the landmarks' own kernel matrix."""
    out = np.zeros((len(words), whiten.shape[1]), np.float32)
    for start in range(0, len(words), 1000):
        who, entry, weight = subsequences(words[start : start + 1000])
        order = np.argsort(who, kind="stable")
        who, entry, weight = who[order], entry[order], weight[order]
        if len(who):
            first = np.flatnonzero(np.concatenate([[True], who[1:] != who[:-1]]))
            out[start + who[first]] = np.add.reduceat(weight[:, None] * landmarks[entry], first, axis=0) @ whiten
    return out


def _separate(x: np.ndarray, y: np.ndarray, weight: np.ndarray, cost: float = 1.0) -> np.ndarray:
    """Linear machine with squared hinge loss, by Newton steps; the last coefficient is the offset."""
    x = np.column_stack([x, np.ones(len(x))]).astype(np.float64)
    w = np.zeros(x.shape[1])
    ridge = np.eye(len(w))
    ridge[-1, -1] = 1e-6
    for _ in range(30):
        off = 1 - y * (x @ w)
        on = off > 0
        step = np.linalg.solve(ridge + cost * (x[on].T * weight[on]) @ x[on], ridge @ w - cost * x[on].T @ (weight[on] * y[on] * off[on]))
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def train(texts: list[str], toxic: np.ndarray, share: float) -> dict:
    """The model: a weight for every table entry, the offset, and the scale of its probabilities.

    Labels belong to documents, while a toxic document holds harmless sentences too. So each round
    takes every toxic document's most suspicious sentence as its example, against the most
    suspicious ones of clean documents. `share` is the share of toxic documents to expect.
    """
    neutral = {"table": np.zeros(BUCKETS, np.float32), "offset": 0.0, "scale": 0.0, "shift": float(np.log((share + 1e-4) / (1 - share + 1e-4)))}
    if not toxic.any() or toxic.all():
        return neutral
    s = Sentences(pa.array(texts, pa.large_string()))
    text_of_word = np.repeat(s.owner, np.diff(np.concatenate([s.starts, [len(s.codes)]])))
    seen = np.unique(text_of_word * len(s.distinct) + s.codes)
    among = [np.bincount(seen[toxic[seen // len(s.distinct)] == t] % len(s.distinct), minlength=len(s.distinct)) for t in (False, True)]
    rate = [(n + 0.5) / ((toxic == t).sum() + 1) for t, n in enumerate(among)]
    gain = np.sqrt(among[1]) * np.log(rate[1] / rate[0])
    chosen = np.unique(np.concatenate([np.argsort(-gain, kind="stable")[:TYPICAL_WORDS], np.argsort(-among[0], kind="stable")[:COMMON_WORDS]]))
    marks = [s.distinct[i] for i in chosen]
    columns = np.zeros((BUCKETS, len(marks)), np.float32)
    who, entry, weight = subsequences(marks)
    np.add.at(columns, (entry, who), weight)
    values, vectors = np.linalg.eigh(columns.T.astype(np.float64) @ columns)
    keep = values > 1e-3 * values[-1]
    whiten = vectors[:, keep] / np.sqrt(values[keep])
    features = _features(s.distinct, columns, whiten.astype(np.float32))
    bad = toxic[s.owner]
    score = s.sums(gain)
    for _ in range(ROUNDS):
        order = np.lexsort((-score, s.owner))
        rank = np.arange(len(order)) - np.searchsorted(s.owner[order], s.owner[order])
        taken = order[(rank == 0) | (~bad[order] & (rank < 6))]
        y = np.where(bad[taken], 1.0, -1.0)
        w = _separate(s.sums_of(taken, features), y, np.where(y > 0, 1 / (y > 0).sum(), 1 / (y < 0).sum()) * len(y) / 2)
        score = s.sums(features @ w[:-1]) + w[-1]
    margin, y = s.best(score), toxic.astype(float)
    scale, shift = 1.0, 0.0
    for _ in range(50):  # logistic regression of the labels on the margin, slightly damped
        p = 1 / (1 + np.exp(-np.clip(scale * margin + shift, -30, 30)))
        gradient = np.array([((p - y) * margin).sum() + 0.1 * (scale - 1), (p - y).sum() + 0.1 * shift])
        v = p * (1 - p)
        scale, shift = np.array([scale, shift]) - np.linalg.solve([[(v * margin**2).sum() + 0.1, (v * margin).sum()], [(v * margin).sum(), v.sum() + 0.1]], gradient)
    balance = np.log((share + 1e-4) / (1 - share + 1e-4)) - np.log(toxic.mean() / (1 - toxic.mean()))
    return {"table": (columns @ (whiten @ w[:-1])).astype(np.float32), "offset": float(w[-1]), "scale": float(scale), "shift": float(shift + balance)}


def held_out(doc_id: Column | str) -> Column:
    """Whether a document is kept from learning: a fifth of all, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn(docs: DataFrame, labels: DataFrame) -> dict:
    """A model from labelled documents that aren't held out.

    At most TRAINING_DOCUMENTS of each class come to the caller, chosen by a hash of their id, and
    only texts of at most TRAINING_CHARACTERS characters.
    """
    usable = labels.select("doc_id", "toxic").where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1) & ~held_out("doc_id")).distinct()
    counts = {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    pick = lambda t: usable.where(F.col("toxic") == t).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    chosen = F.broadcast(pick(0).unionByName(pick(1)))
    short = docs.select("doc_id", "text").where(F.length("text").between(1, TRAINING_CHARACTERS))
    rows = short.join(chosen, "doc_id").dropDuplicates(["doc_id"]).orderBy("doc_id").select("text", "toxic").collect()
    total = sum(counts.values())
    return train([r["text"] for r in rows], np.array([r["toxic"] == 1 for r in rows], bool), counts.get(1, 0) / total if total else 0.0)


def toxicity(spark: SparkSession, text: Column | str, model: dict) -> Column:
    """Probability that a text is toxic, from its most suspicious sentence."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        m = shared.value
        for batch in batches:
            out = [np.zeros(0)]
            for part in slices(batch):
                s = Sentences(part)
                margin = s.best(s.sums(word_scores(s.distinct, m["table"])) + m["offset"])
                margin[np.bincount(s.owner, minlength=s.texts) == 0] = m["offset"]
                out.append(1 / (1 + np.exp(-np.clip(m["scale"] * margin + m["shift"], -30, 30))))
            yield pa.array(np.concatenate(out))

    return scored(text)


def toxic_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (0 or 1) for every row of `docs`.

    Learns from `labels` (doc_id, toxic). Only the text decides a score. Reads doc_id and text of
    `docs`. Null texts count as empty and get the offset's score; repeated rows and null ids keep
    their rows. Without labels of both classes every text gets the share of toxic labels.
    """
    model = learn(docs, labels)
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), toxicity(docs.sparkSession, "text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
