import random

from fleetstream.llm.toxicity import toxic_documents

# Insults and sentences here are invented for the tests.
INSULTS = ["blockhead", "nitwit", "dunderpate"]


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(3)
    words = ["".join(rng.choice("aeiou") if k % 2 else rng.choice("bcdfglmnprst") for k in range(rng.randrange(3, 9))) for _ in range(400)]
    docs, labels = [], []
    for i in range(500):
        text = [rng.choice(words) for _ in range(60)]
        if bad := i % 4 == 0:
            text[rng.randrange(60)] = rng.choice(INSULTS)
        docs.append((i, " ".join(text), 1))
        labels.append((i, int(bad)))
    clean = " ".join(words[:50])
    odd = {900: None, 901: "", 902: clean + " nit-wit", 903: clean + " block1head", 904: clean + " n i t w i t", 905: clean, 906: clean * 200}
    docs += [(k, v, 0) for k, v in odd.items()] + [(None, clean, 0), (0, docs[0][1], 1)]
    labels += [(None, 1), (1, None), (5000, 0)]
    got = toxic_documents(
        spark.createDataFrame(docs, "doc_id long, text string, score int"), spark.createDataFrame(labels, "doc_id long, toxic int")
    ).collect()
    assert len(got) == len(docs)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
    held = [r for r in got if r.held_out and r.doc_id < 500]
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in held) >= 0.97 * len(held)
    by = {r.doc_id: r.predicted for r in got}
    assert [by[i] for i in (900, 901, 902, 903, 904, 905, 906)] == [0, 0, 1, 1, 1, 0, 0]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.predicted for r in toxic_documents(docs, labels).collect()] == [0]
    assert toxic_documents(docs.limit(0), labels).collect() == []
