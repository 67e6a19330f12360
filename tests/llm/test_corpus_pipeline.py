import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, token_ids string, found_language string"
WORDS = {"aa": ["tar", "mor", "stel", "grun", "hort", "bram", "sket", "dolm"], "bb": ["olia", "eumi", "aneo", "isua", "uvie", "ovai", "aelu", "iona"]}
# A made-up credential.
KEY = "Zk3vQx9TbW7pLm2RfY8sJd4H"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A folder with documents and a benchmark; the documents have columns that stages might use themselves."""
    rng = random.Random(1)
    text = lambda lang, n=60: " ".join(rng.choice(WORDS[lang]) for _ in range(n))
    item = text("aa", 30) + "? " + text("aa", 12)
    texts = [(text(lang), lang) for lang in ["aa", "bb"] * 30]
    texts += [(texts[0][0], "aa"), (texts[0][0] + " bram", "aa"), (f"{text('aa', 40)} {item} {text('aa', 40)}", "aa")]
    texts += [(f"{text('bb')} see https://example.com/articles/2024/03/how-to-ride-a-bike key {KEY}", "bb"), (None, "aa"), ("", "aa"), ("12345 " * 50, None)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, t, lang, "s", 1, "x", "y") for i, (t, lang) in enumerate(texts)], SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_take_effect_and_keep_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    count = docs.count()
    ids = lambda df: {r.doc_id for r in df.select("doc_id").collect()}
    stages = dict(corpus_pipeline.STAGES)
    known = stages["language"](spark, docs, folder)
    assert known.columns == docs.columns and ids(known) >= set(range(count - 3))
    unique = stages["near duplicates"](spark, docs, folder)
    assert unique.columns == docs.columns
    assert len(ids(unique) & {0, 60, 61}) == 1 and ids(unique) >= set(range(1, 60)) | {62, 63, 64, 65, 66}
    clean = stages["benchmark leaks"](spark, docs, folder)
    assert clean.columns == docs.columns and ids(clean) == set(range(count)) - {62}
    masked = {r.doc_id: r.text for r in stages["secrets"](spark, docs, folder).collect()}
    before = {r.doc_id: r.text for r in docs.collect()}
    assert {i for i in before if masked[i] != before[i]} == {63}
    assert masked[63] == before[63].replace(KEY, "[random]")
    encoded = stages["encoding"](spark, docs, folder)
    assert [c for c in encoded.columns if c == "token_ids"] == ["token_ids"] and encoded.count() == count
    assert {r.doc_id: len(r.token_ids) for r in encoded.where("doc_id in (64, 65)").collect()} == {64: 0, 65: 0}


def test_whole_run(spark, folder, tmp_path):
    out = corpus_pipeline.run(spark, folder)
    assert 55 <= out.count() <= 64
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
