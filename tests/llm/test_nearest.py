"""Collision-counting search against all products."""

from __future__ import annotations

import numpy as np

from pixelstats.llm.nearest import in_enough, nearest_vectors


def test_recall_and_order(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((40, 24))
    own = centres[rng.integers(0, 40, 3000)] + 0.4 * rng.standard_normal((3000, 24))
    own *= rng.uniform(0.5, 2, (3000, 1))
    own[500:900] = own[500]
    rows = [(i, v.tolist(), 1, 2.0) for i, v in enumerate(own)]
    odd = [None, [0.0] * 24, [None] * 24, [float("nan")] * 24, [float("inf")] * 24]
    rows += [(5000 + 20 * i, v, 1, 2.0) for i, v in enumerate(odd)] + [rows[0]]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int, score double")
    out = nearest_vectors(df, df.where("vec_id % 20 = 0"), k=10).toPandas()
    assert len(out) == 150 * 10 and set(out["query_id"]) == set(range(0, 3000, 20))
    hits = 0
    for query, found in out.groupby("query_id"):
        found = found.sort_values("rank")
        products = own @ own[query]
        assert np.allclose(found["score"], products[found["vec_id"]], rtol=1e-12)
        assert list(zip(-found["score"], found["vec_id"])) == sorted(
            zip(-found["score"], found["vec_id"]))
        others = np.delete(np.arange(3000), query)
        best = others[np.lexsort((others, -products[others]))[:10]]
        hits += len(set(best) & set(found["vec_id"]))
    assert hits >= 0.9 * 1500


def test_few_vectors(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [1.0, -1.0])],
                               "vec_id long, embedding array<float>")
    out = nearest_vectors(df, df.where("vec_id = 0")).collect()
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in sorted(
        out, key=lambda r: r["rank"])] == [(0, 1, 1, 1.0), (0, 2, 2, 1.0)]
    assert nearest_vectors(df.limit(0), df.limit(0)).collect() == []


def test_members_of_enough_sets():
    rng = np.random.default_rng(0)
    for n in (1, 2, 3, 5, 96, 255):
        bits = rng.random((n, 2, 128)) < 0.7
        packed = np.packbits(bits, axis=2, bitorder="little").view(np.uint64)
        for least in {1, max(1, n // 2), n}:
            found = np.unpackbits(in_enough(packed, least).view(np.uint8), axis=1,
                                  bitorder="little")
            assert (found == (bits.sum(axis=0) >= least)).all()
