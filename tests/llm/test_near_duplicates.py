import random
import re

from fleetstream.llm.near_duplicates import near_duplicate_groups


def shingles(text):
    words = [w for w in re.split("[ \t-\r]+", (text or "").translate({c: c + 32 for c in range(65, 91)})) if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    """component_id and set size of every row, from comparing all pairs."""
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a & b and 100 * len(a & b) >= 75 * len(a | b):
                group[top(i)] = top(j)
    lowest = {}
    for i, (doc, _) in enumerate(rows):
        if doc is not None:
            lowest[top(i)] = min(doc, lowest.get(top(i), doc))
    return [(doc, len(sets[i]), lowest.get(top(i))) for i, (doc, _) in enumerate(rows)]


def edited(words, n, rng):
    out = list(words)
    for _ in range(n):
        out[rng.randrange(len(out))] = f"new{rng.randrange(10**6)}"
    return " ".join(out)


def check(spark, rows):
    docs = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], "doc_id long, text string, set_id string, component long")
    found = [(r.doc_id, r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()]
    order = lambda rows: sorted(rows, key=str)
    assert order(found) == order(brute_force(rows))


def test_groups_equal_all_pairs(spark):
    rng = random.Random(5)
    rows = []
    for source in range(12):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.choice((7, 20, 60, 200)))]
        rows += [(len(rows) + k, edited(words, rng.randrange(0, 1 + len(words) // 25), rng)) for k in range(14)]
    rows += [(1000 + i, None) for i in range(2)] + [(1010, ""), (1011, " \n "), (1012, "One two"), (1013, "one\ttwo "), (1014, "one")]
    rows += [(None, rows[0][1]), (3, rows[3][1]), (3, "another text under a repeated id, with a few words more"), (None, None)]
    check(spark, rows)


def test_chain_of_edits_and_large_group(spark):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(40):  # each is near the one before, while the ends share nothing
        words[3 * i : 3 * i + 3] = [f"c{i}a", f"c{i}b", f"c{i}c"]
        rows.append((100 - i, " ".join(words)))
    base = [f"b{i}" for i in range(150)]
    rows += [(200 + i, edited(base, rng.randrange(3, 7), rng)) for i in range(420)]
    check(spark, rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(docs).collect() == []
