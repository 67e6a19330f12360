import math
import random
import re

from fleetstream.llm import ranked_search
from fleetstream.llm.ranked_search import best_documents


def terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def plain_search(docs, items, k=20):
    """Scores every document for every item."""
    held = [(i, terms(t)) for i, t in docs]
    total, length = sum(bool(w) for _, w in held), sum(len(w) for _, w in held)
    out = []
    for item, text in items:
        wanted = terms(text)
        weight = {t: math.floor(1000 * math.log((2 * total + 2) / (2 * sum(t in w for _, w in held) + 1))) for t in set(wanted)}
        scored = []
        for i, words in held:
            m = 100 - 25 + (25 * len(words) * total) // max(1, length)
            tf = {t: words.count(t) for t in weight}
            score = sum(weight[t] * (1000000000 * tf[t] // (1000 * tf[t] + 12 * m)) for t in wanted)
            if score > 0:
                scored.append((-score, 2**63 if i is None else i, i))
        out += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=repr)


def sample(seed):
    rng = random.Random(seed)
    vocabulary = [f"Term{i}" for i in range(60)] + ["É", "ñandú", "a_b", "x"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    text = lambda n: rng.choice([" ", ", ", "\x7f"]).join(rng.choices(vocabulary, weights, k=n))
    docs = [(i, text(rng.randint(0, 40))) for i in range(500)]
    docs += [(1000 + i, docs[7][1]) for i in range(60)] + [(2000, None), (2001, ""), (2002, "..."), (None, docs[7][1]), (3, docs[3][1])]
    items = [(i, text(rng.randint(1, 15))) for i in range(12)] + [(50, docs[7][1]), (51, "unheard of"), (52, "x x x x")]
    return docs, items


def test_equals_scoring_everything(spark, monkeypatch):
    docs, items = sample(1)
    odd = [(None, "term1"), (60, None), (61, ""), items[0]]
    tables = spark.createDataFrame([(*d, 5) for d in docs], "doc_id long, text string, score long"), spark.createDataFrame(items + odd, "item_id long, text string")
    want = plain_search(docs, items)
    got = best_documents(*tables)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=repr) == want
    # The same with many groups of items.
    monkeypatch.setattr(ranked_search, "ITEM_BYTES", 400)
    assert sorted(map(tuple, best_documents(*tables).collect()), key=repr) == want


def test_stops_before_the_lists_end():
    """The bound at the first unseen places ends a search long before all documents are scored."""
    import numpy as np
    import pyarrow as pa

    texts = ["common " * (i % 7) + "rare " * (i < 30) * 3 + "word" for i in range(5000)]
    postings = ranked_search.Postings(pa.array(texts, pa.large_string()), {"common": 0, "rare": 1})
    block = ranked_search.Block([(postings, pa.array(range(5000)))], np.array([10, 5000]), 5000, 20000)
    read = []
    block.doc = type("Doc", (), {"__getitem__": lambda self, at, doc=block.doc: (read.append(np.size(at)) if isinstance(at, np.ndarray) else None, doc[at])[1]})()
    found, scores = block.search({0: 1, 1: 1}, 5)
    assert set(found.tolist()) <= set(range(30)) and len(found) == 5
    assert sum(read) < 1000


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert best_documents(none, items).collect() == []
    assert best_documents(none.withColumnRenamed("doc_id", "x").selectExpr("x as doc_id", "text"), items.limit(0)).collect() == []
