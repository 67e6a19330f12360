import random

import pyarrow as pa

from fleetstream.llm import decontamination
from fleetstream.llm.decontamination import ItemIndex, contaminated_documents


def texts(rng, n, low, high):
    return [" ".join(f"w{int(rng.paretovariate(0.6)) % 5000}" for _ in range(rng.randrange(low, high))) for _ in range(n)]


def test_planted_items_are_found_and_nothing_else(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "INDEX_BYTES", 4000)  # so that the items need several groups
    rng = random.Random(2)
    items = [(i, " ".join(f"w{rng.randrange(5000)}" for _ in range(rng.choice((3, 15, 59))))) for i in range(90)] + [(200, None), (201, ""), (5, None)]
    docs = list(enumerate(texts(rng, 300, 1, 400)))
    planted = set()
    for i in range(0, 300, 7):
        n = rng.randrange(90)
        words = docs[i][1].split()
        at = rng.randrange(len(words))
        docs[i] = (i, " ".join(words[:at] + [items[n][1].upper()] + words[at:]))
        planted.add((i, n))
    docs += [(900, None), (901, ""), (None, items[3][1])]
    got = contaminated_documents(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int"), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    assert {(r.doc_id, r.item_id) for r in got} == planted | {(None, 3)}


def test_search_equals_full_scoring():
    rng = random.Random(4)
    index = ItemIndex(list(enumerate(texts(rng, 150, 5, 30))))
    blocks = list(range(len(index.highest)))
    hits = 0
    for _ in range(300):
        terms = set(rng.choices(range(len(index.terms)), k=rng.randrange(1, 200))) | set(range(rng.randrange(40)))
        scores = {}
        for t in terms:
            for n, x in index.lists[t]:
                scores[n] = scores.get(n, 0) + x
        wanted = {n for n, s in scores.items() if s >= decontamination.THRESHOLD}
        assert {n for n, _ in index.search(terms, blocks)} == wanted
        hits += len(wanted)
    assert hits


def test_one_changed_word_hides_no_item():
    rng = random.Random(6)
    words = [f"v{i}" for i in range(2000)]
    items = [" ".join(rng.sample(words, q)) + ". " + " ".join(rng.sample(words, a)) for q, a in ((12, 6), (20, 7), (4, 9), (2, 8), (1, 12), (9, 9))]
    index = ItemIndex(list(enumerate(items)))
    for n, item in enumerate(items):
        own = item.split()
        copies = [[*own[:i], *put, *own[i + 1 :]] for i in range(len(own)) for put in (["other"], [], [own[i], "other"])]
        found = index.matches(pa.array([" ".join(["before", *c, "after"]) for c in copies], pa.large_string()))
        assert all([m["item_id"] for m in f] == [n] for f in found)
        # The question alone, with another answer, is no copy.
        cut = next(i for i, w in enumerate(own) if w[-1] == ".") + 1
        assert index.matches(pa.array([" ".join([*own[:cut], *rng.sample(words, len(own) - cut)])], pa.large_string())) == [[]]


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b c")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert contaminated_documents(docs, items).collect() == []
    assert contaminated_documents(docs.limit(0), docs.toDF("item_id", "text")).collect() == []
