"""Benchmark items inside training texts, found by BM25 search with block-max WAND.

Test items are the indexed documents and every passage of every text is a query. A word's weight in
an item is its BM25 weight divided by the item's total, so a score is the share of the item that the
passage holds and one threshold fits items of any length. Blocks of items keep each word's highest
weight: a passage whose summed maxima stay under the threshold skips the block. What is retrieved
counts only if the passage holds word triples of both the item's question and its answer, or, where
these are short, their words in order.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.llm.tables import written
from fleetstream.llm.text_batches import Words, slices

K1, B = 1.2, 0.75
#: Share of an item's weight that a passage must hold to be retrieved.
THRESHOLD = 0.6
#: Share of word triples of question and answer that must occur in the passage.
OVERLAP = 0.6
#: With fewer words than this, one changed word can break too many triples, so single words count too.
SHORT_PART = 10
#: Items in a block, and the text of the items that is indexed and broadcast at a time.
BLOCK_ITEMS, INDEX_BYTES = 8, 8 << 20
MARKS = ".,;:!?\"'()[]"

MATCH = "array<struct<item_id: bigint, first_word: int, score: double, question: double, answer: double>>"


def _bare(word: str) -> str:
    return word.strip(MARKS) or word


def _triples(words: list) -> set:
    return set(zip(words, words[1:], words[2:])) if len(words) > 2 else {tuple(words)}


def _in_order(part: list[int], passage: list[int]) -> float:
    """Share of the part's words that lie in the passage as in the part, with one word more at most."""
    places = defaultdict(list)
    for at, word in enumerate(passage):
        places[word].append(at)
    found = defaultdict(set)  # by the shift between part and passage
    for n, word in enumerate(part):
        for at in places.get(word, ()):
            found[at - n].add(n)
            found[at - n - 1].add(n)
    return max(map(len, found.values()), default=0) / len(part)


class ItemIndex:
    """An inverted index of test items; each word lists (item, weight) in order of item."""

    def __init__(self, items: list[tuple[int, str]]):
        texts = [(i, Words(pa.array([t], pa.large_string()))) for i, t in items]
        texts = [(i, [w.distinct[c] for c in w.codes]) for i, w in texts if len(w.codes)]
        # Neighbours share their common words, so a block's maxima are low for other languages.
        spread = Counter(w for _, words in texts for w in set(words))
        texts.sort(key=lambda x: (max(set(x[1]), key=lambda w: (spread[w], w)), x[0]))
        self.ids = [i for i, _ in texts]
        bare = [[_bare(w) for w in words] for _, words in texts]
        found = Counter(w for words in bare for w in set(words))
        mean = sum(map(len, bare)) / max(1, len(bare))
        self.terms: dict[str, int] = {}
        self.lists: list[list[tuple[int, float]]] = []
        #: Triples of question and answer, and the words of those that are short.
        self.parts: list[list[tuple[set, list[int]]]] = []
        for n, words in enumerate(bare):
            weights = {
                w: math.log(1 + (len(bare) - found[w] + 0.5) / (found[w] + 0.5)) * tf * (K1 + 1) / (tf + K1 * (1 - B + B * len(words) / mean))
                for w, tf in Counter(words).items()
            }
            total = sum(weights.values())
            for w, x in weights.items():
                term = self.terms.setdefault(w, len(self.terms))
                if term == len(self.lists):
                    self.lists.append([])
                self.lists[term].append((n, x / total))
            cut = self._answer_start(texts[n][1])
            codes = [self.terms[w] for w in words]
            # One or two words say nothing once one is changed; the whole item stands in for them.
            self.parts.append([(_triples(x), (x if len(x) > 2 else codes) if len(x) < SHORT_PART else []) for x in (codes[:cut], codes[cut:] or codes)])
        #: Highest weight of every word that a block's items hold.
        self.highest: list[dict[int, float]] = [{} for _ in range(-(-len(bare) // BLOCK_ITEMS))]
        for term, found_in in enumerate(self.lists):
            for n, x in found_in:
                block = self.highest[n // BLOCK_ITEMS]
                block[term] = max(block.get(term, 0.0), x)
        #: Half a passage: every item lies whole in one passage.
        self.stride = max([8, *map(len, bare)])

    @staticmethod
    def _answer_start(words: list[str]) -> int:
        """The last sentence, with at least six words, is the answer; of a single one, its last quarter."""
        ends = [i + 1 for i, w in enumerate(words[:-6]) if w[-1] in ".?!"]
        return ends[-1] if ends else max(1, len(words) - max(6, len(words) // 4))

    def search(self, terms: set[int], blocks: list[int]) -> list[tuple[int, float]]:
        """All items of the blocks whose score for the passage's terms reaches the threshold."""
        out = []
        for block in blocks:
            start, stop = block * BLOCK_ITEMS, (block + 1) * BLOCK_ITEMS
            most = self.highest[block]
            cursors = [[bisect_left(self.lists[t], (start, -1.0)), most[t], self.lists[t]] for t in terms if t in most]
            while cursors:
                cursors.sort(key=lambda c: c[2][c[0]][0])
                bound, pivot = 0.0, None
                for c in cursors:  # items before the pivot can't reach the threshold
                    bound += c[1]
                    if bound >= THRESHOLD - 1e-6:
                        pivot = c[2][c[0]][0]
                        break
                if pivot is None:
                    break
                score = 0.0
                for c in cursors:
                    at, _, items = c
                    if items[at][0] < pivot:
                        at = bisect_left(items, (pivot, -1.0), at)
                    if at < len(items) and items[at][0] == pivot:
                        score += items[at][1]
                        at += 1
                    c[0] = at
                cursors = [c for c in cursors if c[0] < len(c[2]) and c[2][c[0]][0] < stop]
                if score >= THRESHOLD:
                    out.append((pivot, score))
        return out

    def matches(self, part: pa.Array) -> list[list[dict]]:
        """Verified items of every text of a slice, each with its best passage."""
        words = Words(part)
        other = len(self.terms)
        terms = np.fromiter((self.terms.get(_bare(w), other) for w in words.distinct), np.int64, len(words.distinct))[words.codes]
        out: list[list[dict]] = [[] for _ in range(len(part))]
        if not len(terms):
            return out
        # Passages of two strides begin at every stride of a text; the last may be shorter.
        lengths = words.lengths()
        count = np.where(lengths > 0, np.maximum(1, -(-lengths // self.stride) - 1), 0)
        owner = np.repeat(np.arange(len(part)), count)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        first = words.offsets[owner] + nth * self.stride
        last = np.minimum(first + 2 * self.stride, words.offsets[owner + 1])
        blocks: dict[int, list[int]] = defaultdict(list)  # those that a passage may find something in
        distinct: dict[int, np.ndarray] = {}
        weight = np.zeros(other + 1)
        for n, highest in enumerate(self.highest):
            held = np.fromiter(highest, np.int64, len(highest))
            weight[held] = np.fromiter(highest.values(), np.float64, len(highest))
            total = np.concatenate([[0], np.cumsum(weight[terms])])
            for p in np.flatnonzero(total[last] - total[first] >= THRESHOLD - 1e-6).tolist():
                if p not in distinct:
                    distinct[p] = np.unique(terms[first[p] : last[p]])
                if weight[distinct[p]].sum() >= THRESHOLD - 1e-6:
                    blocks[p].append(n)
            weight[held] = 0
        best: dict[tuple[int, int], dict] = {}
        for p in sorted(blocks):
            passage = terms[first[p] : last[p]].tolist()
            if not (found := self.search(set(distinct[p].tolist()) - {other}, blocks[p])):
                continue
            held = _triples(passage) | set(zip(passage, passage[1:])) | {(t,) for t in passage}  # for parts under three words
            for n, score in found:
                question, answer = (max(len(x & held) / len(x), _in_order(short, passage) if short else 0.0) for x, short in self.parts[n])
                key = (int(owner[p]), n)
                if min(question, answer) >= OVERLAP and score > best.get(key, {"score": 0.0})["score"]:
                    best[key] = {"item_id": self.ids[n], "first_word": int(nth[p] * self.stride), "score": score, "question": question, "answer": answer}
        for (text, _), match in sorted(best.items()):
            out[text].append(match)
        return out


def item_shards(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The test items in groups of at most about INDEX_BYTES of text (one group for most benchmarks)."""
    usable = items.select("item_id", "text").where("item_id is not null and length(text) > 0").distinct()
    size = usable.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = -(-size // INDEX_BYTES)
    for n in range(shards):
        yield [tuple(r) for r in usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(shards)) == n).orderBy("item_id", "text").collect()]


def _searcher(shared: Broadcast):
    """A function that finds the matches of each text among the broadcast items."""
    fields = [("item_id", pa.int64()), ("first_word", pa.int32()), ("score", pa.float64()), ("question", pa.float64()), ("answer", pa.float64())]

    @F.arrow_udf(MATCH)
    def searched(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = ItemIndex(shared.value)
        for batch in batches:
            yield pa.array([m for part in slices(batch) for m in index.matches(part)], pa.list_(pa.struct(fields)))

    return searched


def leak_searches(spark: SparkSession, items: DataFrame) -> Iterator[Callable[[Column | str], Column]]:
    """For each group of test items, a function from texts to an array of the items that they hold.

    An array's elements have an item's id, place, score and overlaps. Only one group is indexed by a
    worker at a time if the searches are used in separate steps.
    """
    for shard in item_shards(items):
        yield _searcher(spark.sparkContext.broadcast(shard))


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of `docs` whose text holds none of the test items.

    A benchmark larger than INDEX_BYTES is searched group by group, and what remains is written
    between them. Rows with a null or empty text stay, and repeated rows are treated alike.
    """
    for n, search in enumerate(leak_searches(docs.sparkSession, items)):
        docs = (written(docs, "without-leaks") if n else docs).where(F.size(search("text")) == 0)
    return docs


def contaminated_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """doc_id, item_id, first_word, score, question and answer for every test item in a document.

    `items` has item_id and text. One row for each document row and item, with the best passage's
    first word (from 0) and figures. Texts and items that are null or empty match nothing; repeated
    rows each give their matches; empty tables give an empty result.
    """
    found = [docs.select("doc_id", F.inline(search("text"))) for search in leak_searches(docs.sparkSession, items)]
    none = docs.select("doc_id", F.inline(F.lit(None).cast(MATCH))).where("false")
    return reduce(DataFrame.unionByName, found, none)
