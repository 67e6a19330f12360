import random

from fleetstream.llm.nearest import nearest_vectors


def test_recall_order_and_odd_vectors(spark):
    rng = random.Random(6)
    rows = [(i, [rng.gauss(0, 1) for _ in range(16)]) for i in range(600)]
    rows += [(700 + i, rows[0][1]) for i in range(30)]  # ties with each other
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0]), (None, rows[1][1])]
    got = nearest_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), "vec_id % 20 = 0").collect()
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    vectors, hits = dict(rows), 0
    assert set(found) == {i for i in vectors if i % 20 == 0}
    for q, near in found.items():
        product = lambda i: sum(a * b for a, b in zip(vectors[q], vectors[i], strict=True))
        assert len(near) == 20 and near == sorted(near, key=lambda x: (-x[1], x[0]))
        assert all(abs(s - product(i)) < 1e-9 for i, s in near)
        best = sorted((i for i in vectors if i != q), key=lambda i: (-product(i), i))[:20]
        hits += len({i for i, _ in near} & set(best))
    assert hits >= 0.9 * 20 * len(found)


def test_empty_table(spark):
    assert nearest_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>"), "vec_id % 20 = 0").collect() == []


def test_varied_lengths_and_any_order_of_queries():
    """Recall is kept where vectors differ in length or lie in clusters, and queries don't affect each other."""
    import numpy as np
    import pyarrow as pa

    from fleetstream.llm.nearest import _search

    rng = np.random.default_rng(4)
    even = rng.normal(size=(3000, 24))
    centres = rng.normal(size=(12, 24))
    for vectors in (even, even * rng.lognormal(0, 1, size=(3000, 1)), centres[rng.integers(0, 12, 3000)] + 0.2 * even):
        asked = np.arange(0, 3000, 30)
        table = lambda ids, query: pa.table({"vec_id": ids, "embedding": list(vectors[ids]), "query": [query] * len(ids)})
        results = [_search(20)(pa.concat_tables([table(np.arange(3000), False), table(order, True)])) for order in (asked, asked[::-1])]
        found = [set(zip(r["query_id"].to_pylist(), r["vec_id"].to_pylist(), strict=True)) for r in results]
        assert found[0] == found[1]
        products = vectors[asked] @ vectors.T
        products[np.arange(len(asked)), asked] = -np.inf
        best = {(q, v) for q, near in zip(asked, np.argsort(-products, axis=1)[:, :20], strict=True) for v in near}
        assert len(found[0] & best) >= 0.9 * len(best)
