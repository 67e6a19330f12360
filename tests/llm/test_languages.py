import random

from fleetstream.llm import languages
from fleetstream.llm.languages import corpus_languages, document_languages

# Two invented languages.
WORDS = {"aa": ["tar", "mor", "stel", "grun", "hort", "bram"], "bb": ["olia", "eumi", "aneo", "isua", "uvie", "ovai"]}


def test_languages_of_documents_and_pages(spark):
    rng = random.Random(8)
    text = lambda lang: " ".join(rng.choice(WORDS[lang]) for _ in range(60))
    docs = [(i, text(lang), lang, f"s{i % 3}", 1) for i, lang in enumerate(["aa", "bb"] * 40)]
    docs += [(100, text("bb"), "aa", None, 1), (101, text("aa"), None, "s1", 1), (102, None, None, None, 1), (None, text("aa"), "aa", "s1", 1)]
    pages = [(1, "http://x.example.aa/p", f'<html lang="aa"><p>{text("aa")}</p></html>'), (2, None, f"<p>{text('bb')}</p>"), (3, "http://x", None)]
    d = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, host int")
    p = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = corpus_languages(d, p).collect()
    assert len(got) == len(docs) + len(pages)
    by = {r.doc_id: r for r in got if r.page_id is None}
    assert all(by[i].language == lang and by[i].accepted for i, _, lang, _, _ in docs[:80])
    assert (by[100].language, by[101].language) == ("bb", "aa")
    assert {r.page_id: r.language for r in got if r.page_id in (1, 2)} == {1: "aa", 2: "bb"}
    assert corpus_languages(d.limit(0), p.limit(0)).collect() == []


def test_rare_languages_are_learned(spark, monkeypatch):
    monkeypatch.setattr(languages, "TRAINING_DOCUMENTS", 20)
    rng = random.Random(9)
    text = lambda lang: " ".join(rng.choice(WORDS[lang]) for _ in range(60))
    rows = [(i, text("aa"), "aa" if i % 2 else None, "s") for i in range(3000)] + [(3000, text("bb"), "bb", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert languages.learn_trigrams(docs)[0] == ["aa", "bb"]
    found = document_languages(docs).where("lang = 'bb'").first().found_language
    assert (found.language, found.accepted) == ("bb", True)


def test_many_languages_take_little_memory():
    """Evidence of 60 languages for a slice of 4 MB: under 200 MB, as for one language."""
    import tracemalloc

    import numpy as np
    import pyarrow as pa

    texts = pa.array(["some words of a text " * 2000] * 100, pa.large_string())
    peaks = []
    for count in (1, 60):
        table = np.random.default_rng(1).normal(size=(count, languages.BUCKETS)).astype(np.float32)
        tracemalloc.start()
        evidence = languages.evidence_of(texts, table)
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        assert evidence.shape == (100, count)
    assert max(peaks) < 200 << 20 and peaks[1] < 1.1 * peaks[0]


def test_nothing_declared(spark):
    docs = spark.createDataFrame([(1, "some text", None, "s"), (2, None, "", None)], "doc_id long, text string, lang string, source string")
    assert [tuple(r.found_language) for r in document_languages(docs).collect()] == [(None, 0.9, True)] * 2
