"""Best documents for every search text, with the Best Position Algorithm.

Documents are searched in blocks. A block keeps, for each search term, an impact list: its documents
with the term, highest impact first. A search reads its terms' lists in parallel. Every document
that it meets is scored at once by direct accesses to the other lists, which also marks its places
there as seen. What no search has met lies behind each list's first unseen place, so the impacts
there bound its score; this bound falls faster than that of the places read last. The search ends
when the bound is strictly below the kth best score, so equal scores are never missed.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetstream.llm.byte_words import ByteWords, byte_kinds
from fleetstream.llm.text_batches import slices

KINDS = byte_kinds(bytes(b for b in range(128) if not chr(b).isalnum()))
RESULTS = 20
#: Text of the search items that is sent to the workers at a time.
ITEM_BYTES = 8 << 20
#: Term occurrences (documents times terms) of a block.
BLOCK_POSTINGS = 2_000_000
#: Numbers under which documents and their terms are counted, beside the terms'.
DOCUMENTS, WORDS = -1, -2


def term_counts(texts: list[str]) -> list[Counter]:
    """The terms of each text with their number of occurrences."""
    words = ByteWords(pa.array(texts, pa.large_string()), KINDS)
    return [Counter(words.distinct[c] for c in words.codes[i:j]) for i, j in zip(words.offsets, words.offsets[1:])]


class Postings:
    """Known terms in a slice of texts: parallel arrays of text, term and occurrences, by text."""

    def __init__(self, part: pa.Array, terms: dict[str, int]):
        words = ByteWords(part, KINDS)
        self.lengths = words.lengths()
        term = np.fromiter((terms.get(w, -1) for w in words.distinct), np.int64, len(words.distinct))[words.codes]
        known = term >= 0
        cells, self.times = np.unique(words.text_of_word()[known] * max(1, len(terms)) + term[known], return_counts=True)
        self.text, self.term = cells // max(1, len(terms)), cells % max(1, len(terms))


def _statistics(shared):
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared.value[0]
        found, documents, words = np.zeros(len(terms), np.int64), 0, 0
        for batch in batches:
            for part in slices(batch.column("text")):
                postings = Postings(part, terms)
                found += np.bincount(postings.term, minlength=len(terms))
                documents += int((postings.lengths > 0).sum())
                words += int(postings.lengths.sum())
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array([DOCUMENTS, WORDS, *used]), pa.array([documents, words, *found[used]])], ["term", "n"])

    return counted


class Block:
    """Impact lists of a block of documents, in both orders: by impact and by document."""

    def __init__(self, parts: list[tuple[Postings, pa.Array]], weights: np.ndarray, documents: int, words: int):
        self.ids = pa.chunked_array([ids for _, ids in parts])
        lengths = np.concatenate([p.lengths for p, _ in parts])
        before = np.cumsum([0, *(len(p.lengths) for p, _ in parts)])
        doc = np.concatenate([p.text + at for (p, _), at in zip(parts, before)])
        term, times = (np.concatenate([getattr(p, name) for p, _ in parts]) for name in ("term", "times"))
        level = 75 + 25 * lengths * documents // max(1, words)
        impact = weights[term] * (1_000_000_000 * times // (1000 * times + 12 * level[doc]))
        order = np.argsort(term, kind="stable")
        self.bounds = np.searchsorted(term[order], np.arange(len(weights) + 1))
        self.doc, self.impact = doc[order], impact[order]
        order = np.lexsort((-self.impact, term[order]))
        self.best_doc, self.best_impact = self.doc[order], self.impact[order]
        id_order = np.argsort(np.array([2**63 - 1 if i is None else i for i in self.ids.to_pylist()]), kind="stable")
        #: Place of every document in the order of ids, which decides between equal scores.
        self.place = np.empty(len(lengths), np.int64)
        self.place[id_order] = np.arange(len(lengths))

    def search(self, terms: dict[int, int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k best documents (indexes) with their scores, best first, for terms with multiplicity."""
        lists = [(self.bounds[t], self.bounds[t + 1], n) for t, n in terms.items() if self.bounds[t] < self.bounds[t + 1]]
        unseen = [i for i, _, _ in lists]  # each list's first place not seen yet
        seen = np.zeros(len(self.place), bool)
        found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        depth, step = 0, k
        while True:
            read = [self.best_doc[i + depth : min(i + depth + step, j)] for i, j, _ in lists]
            new = np.unique(np.concatenate(read)) if read else found[:0]
            new = new[~seen[new]]
            seen[new] = True
            total = np.zeros(len(new), np.int64)
            for i, j, n in lists:
                at = np.minimum(np.searchsorted(self.doc[i:j], new) + i, j - 1)
                total += np.where(self.doc[at] == new, n * self.impact[at], 0)
            found, scores = np.concatenate([found, new[total > 0]]), np.concatenate([scores, total[total > 0]])
            best = np.lexsort((self.place[found], -scores))[:k]
            found, scores = found[best], scores[best]
            bound = 0
            for n, (_, j, times) in enumerate(lists):
                while unseen[n] < j:
                    ahead = seen[self.best_doc[unseen[n] : min(unseen[n] + 2 * step, j)]]
                    run = int(np.argmin(ahead))
                    if not ahead[run]:
                        unseen[n] += run
                        bound += times * int(self.best_impact[unseen[n]])
                        break
                    unseen[n] += len(ahead)
            if bound == 0 or (len(found) == k and bound < scores[-1]):
                return found, scores
            depth, step = depth + step, 2 * step


def _searcher(shared, weights: np.ndarray, documents: int, words: int, k: int):
    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, items = shared.value
        parts: list[tuple[Postings, pa.Array]] = []

        def results() -> Iterator[pa.RecordBatch]:
            if parts:
                block = Block(parts, weights, documents, words)
                for item, counts in items:
                    found, scores = block.search(counts, k)
                    ids = block.ids.take(pa.array(found)).combine_chunks()
                    yield pa.RecordBatch.from_arrays([pa.array([item] * len(found), pa.int64()), ids, pa.array(scores)], ["item_id", "doc_id", "score"])
            parts.clear()

        for batch in batches:
            start = 0
            for part in slices(batch.column("text")):
                parts.append((Postings(part, terms), batch.column("doc_id").slice(start, len(part))))
                start += len(part)
                if sum(len(p.term) for p, _ in parts) >= BLOCK_POSTINGS:
                    yield from results()
        yield from results()

    return searched


def item_groups(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The search items as (id, text), in groups of at most about ITEM_BYTES of text.

    Rows of one id make one item, equal rows only once.
    """
    usable = items.select("item_id", "text").where("item_id is not null and length(text) > 0")
    size = usable.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = -(-size // ITEM_BYTES)
    for n in range(groups):
        chosen = usable.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == n)
        merged = chosen.groupBy("item_id").agg(F.array_join(F.array_sort(F.collect_set("text")), "\n").alias("text"))
        yield [tuple(r) for r in merged.orderBy("item_id").collect()]


def best_documents(docs: DataFrame, items: DataFrame, k: int = RESULTS) -> DataFrame:
    """The k documents that fit every item best: item_id, rank (from 1), doc_id and score.

    `docs` has doc_id and text, `items` item_id and text. Scores are sums of integer impacts, which
    grow with a term's rarity and occurrences and fall with the document's length. Documents with a
    score of 0 are left out; equal scores go by doc_id.

    All documents are searched for all items: those of one group, which are of bounded size, are
    sent to every worker, and each block's best are merged. Null and empty texts count as
    documents without terms, and items without text or id find nothing. Repeated documents each
    take a rank, and one without an id comes last among equals. Empty tables give an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for group in item_groups(items):
        counts = term_counts([text for _, text in group])
        terms = {t: n for n, t in enumerate(sorted(set().union(*counts)))}
        shared = docs.sparkSession.sparkContext.broadcast((terms, [(i, {terms[t]: n for t, n in c.items()}) for (i, _), c in zip(group, counts)]))
        known = {r["term"]: r["n"] for r in texts.select("text").mapInArrow(_statistics(shared), "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
        documents = known.get(DOCUMENTS, 0)
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * known.get(t, 0) + 1))) for t in range(len(terms))], np.int64)
        search = _searcher(shared, weights, documents, known.get(WORDS, 0), k)
        found = found.unionByName(texts.mapInArrow(search, "item_id long, doc_id long, score long"))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
