import math
import pickle
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetstream.llm import ngram_filter
from fleetstream.llm.ngram_filter import held_out, score_texts


def test_exact_scores_and_estimates(spark, monkeypatch):
    monkeypatch.setattr(ngram_filter, "COMMON_WORDS", 20)
    rng = random.Random(1)
    words = [f"W{i}" for i in range(300)]
    texts = {i: " ".join(rng.choice(words[: rng.choice((5, 40, 300))]) for _ in range(rng.randrange(1, 90))) for i in range(200)}
    texts |= {500: None, 501: "", 502: "\t new\x0bwords é here ", 503: "w1 w2 " * 3000}
    rows = [(i, t, 1) for i, t in texts.items()] + [(None, "w1 w2", 2), (3, texts[3], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int")
    got = score_texts(docs, ~held_out("doc_id")).collect()
    assert len(got) == len(rows)

    tokens = lambda t: [w for w in re.split("[ \t-\r]+", (t or "").lower()) if w] + ["\n"]
    outside = lambda i: i is not None and zlib.crc32(str(i).encode()) % 5 == 1
    counts = Counter(w for i, t, _ in rows if not outside(i) for w in tokens(t))
    n, v = sum(counts.values()), len(counts)
    for r in got:
        own = tokens("w1 w2" if r.doc_id is None else texts[r.doc_id])
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (outside(r.doc_id), len(own), sum(w in counts for w in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in own))
        if r.doc_id is not None and r.doc_id < 200:
            assert r.score == pytest.approx(r.base_score, rel=0.35, abs=1)
    repeated = next(r for r in got if r.doc_id == 503)
    assert repeated.score > repeated.base_score  # its word pairs are better guesses than its words


def test_filter_gives_counts_back(spark):
    docs = spark.createDataFrame([("a b " * 100,), ("c",)], "text string")
    found = ngram_filter.build_filter(docs, 203)
    hashes, _ = ngram_filter.word_hashes(ngram_filter.Words(ngram_filter.pa.array(["a c nowhere"], "large_string")))
    assert np.allclose(found.counts(hashes[:3]), [64 / math.log(2), 1, 0])


def test_every_count_is_kept_in_groups(spark, monkeypatch):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(20_000)]
    docs = spark.createDataFrame([(i, " ".join(rng.choices(words, k=300))) for i in range(200)] + [(200, None), (201, "")], "doc_id long, text string").repartition(3).checkpoint()
    scores = lambda: {r.doc_id: r for r in score_texts(docs, F.lit(True)).collect()}
    whole = scores()
    monkeypatch.setattr(ngram_filter, "GROUP_BYTES", 50_000)
    found = ngram_filter.build_filter(docs.select("text"), 60_202)
    hashes, _ = ngram_filter.word_hashes(ngram_filter.Words(docs.select("text").where("doc_id < 50").toArrow()["text"].combine_chunks().cast("large_string")))
    assert found.counts(hashes).min() >= 1
    assert len(found.firsts) > 2
    assert scores() == whole


def test_driver_holds_small_parts(spark, monkeypatch):
    """Nothing that passes through the driver grows with the filter, and the parts give the scores of the whole."""
    rng = random.Random(7)
    words = [f"w{i}" for i in range(20_000)]
    docs = spark.createDataFrame([(i, " ".join(rng.choices(words, k=300))) for i in range(200)], "doc_id long, text string").repartition(3).checkpoint()
    scores = lambda: {r.doc_id: (r.n_known, r.score, round(r.base_score, 6)) for r in score_texts(docs, F.lit(True)).collect()}
    whole, sent = scores(), []
    broadcast = type(spark.sparkContext).broadcast
    monkeypatch.setattr(type(spark.sparkContext), "broadcast", lambda self, value: sent.append(len(pickle.dumps(value))) or broadcast(self, value))
    monkeypatch.setattr(ngram_filter, "PART_BYTES", 20_000, raising=False)
    monkeypatch.setattr(ngram_filter, "COMMON_WORDS", 1_000)
    assert scores() == whole
    assert len(sent) > 4 and max(sent) < 25_000


def test_common_words_are_the_most_frequent(spark, monkeypatch):
    monkeypatch.setattr(ngram_filter, "COMMON_WORDS", 600)
    counts = spark.createDataFrame([(f"w{i}", 1000 if i < 100 else 7) for i in range(10_000)] + [("\n", 9000), ("x" * 65, 9000)], "word string, n long")
    common = ngram_filter._common_words(counts)
    assert all(common[f"w{i}"] == 1000 for i in range(100)) and set(common.values()) == {1000, 7}
    assert 500 < len(common) < 700


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert score_texts(docs, ~held_out("doc_id")).collect() == []
