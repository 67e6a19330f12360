import random
import re
from collections import Counter, defaultdict

import pyarrow as pa

from fleetstream.llm import collocations
from fleetstream.llm.byte_words import ByteWords
from fleetstream.llm.collocations import KINDS, TileCounter, phrase_collocations

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def pieces(text):
    return [re.findall(r"[^\x20\x09]+", p) for p in re.split(r"[.,;:!?\x0A-\x0D]", lower(text))]


def plain_collocations(rows, longest=3, least=10, listed=2000):
    """The same result, counted with dictionaries."""
    f = defaultdict(Counter)
    for text, lang in rows:
        for words in pieces(text):
            for size in range(1, longest + 1):
                f["und" if lang is None else lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, counts in f.items():
        n = sum(c for p, c in counts.items() if len(p) == 1)
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in candidates.items():
            inside = lambda q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(len(q) > len(p) and 100 * b >= 50 * a and inside(q) for q, b in candidates.items()):
                continue
            score, k = min((10**6 * a * a // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:listed], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(out)


def sample_rows():
    rng = random.Random(5)
    vocabulary = ["the", "of", "New", "york", "city", "é", "ΑΒ", "a b", "x-y", "'t"] + [f"w{i}" for i in range(40)]
    texts = []
    for _ in range(400):
        words = rng.choices(vocabulary, weights=[1 / (i + 1) for i in range(len(vocabulary))], k=rng.randint(0, 30))
        texts.append("".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "! "]) for w in words))
    texts += ["so far so good"] * 40 + ["b b b b b b"] * 5 + [None, "", "  ", ".,;", "\r\n"] + ["one very long text of a few words " * 3000]
    return [(t, rng.choice(["en", "de", None, ""])) for t in texts]


def test_equals_plain_counts(spark):
    rows = sample_rows()
    docs = spark.createDataFrame([(t, lang, 1, "x") for t, lang in rows], "text string, lang string, a long, phrase string")
    got = phrase_collocations(docs)
    assert got.columns == COLUMNS
    assert sorted(map(tuple, got.collect())) == plain_collocations(rows)


def test_small_ranking_gives_the_same(spark, monkeypatch):
    """Units outside the ranking are counted by their hashes; tiles may be dense or not."""
    monkeypatch.setattr(collocations, "LISTED", 5)
    rows = sample_rows()
    docs = spark.createDataFrame(rows, "text string, lang string")
    assert sorted(map(tuple, phrase_collocations(docs).collect())) == plain_collocations(rows, listed=5)
    import numpy as np

    ids = np.arange(1, 3000, dtype=np.uint64) * np.uint64(7919)
    rng = np.random.default_rng(1)
    first, second = (ids[np.minimum(rng.geometric(0.002, 400_000), 2998)] for _ in range(2))
    want = Counter(zip(first.tolist(), second.tolist()))
    for ranked in (ids, ids[:100], ids[:0]):
        got = Counter()
        for a, b, n in TileCounter(ranked).count(first, second):
            assert len(a) == len(set(zip(a.tolist(), b.tolist())))
            got.update(dict(zip(zip(a.tolist(), b.tolist()), n.tolist())))
        assert got == want


def test_words_and_breaks():
    texts = ["Ab  cd,ef", "", " gh", "ij", "É É.", "k"]
    words = ByteWords(pa.array(texts, pa.large_string()).slice(0), KINDS)
    assert [words.distinct[c] for c in words.codes] == ["ab", "cd", "ef", "gh", "ij", "É", "É", "k"]
    assert words.lengths().tolist() == [3, 0, 1, 1, 2, 1]
    assert words.joined.tolist() == [True, False, False, False, False, True, False, False]


def test_empty_table(spark):
    assert phrase_collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
