"""Nearest neighbours against brute force."""

import numpy as np
import pytest

from stormtally.llm.nearest import nearest, search


def test_recall_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(600, 32)) * rng.uniform(0.5, 2, (600, 1))
    vectors[100:200] = vectors[100]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1020, [0.0] * 32), (1040, [float("nan")] * 32), (1060, [None] * 32), (1080, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    found = nearest(table, table.where("vec_id % 20 = 0"), k=10).collect()
    assert {r.query_id for r in found} == set(range(0, 600, 20))
    hits = 0
    for query in range(0, 600, 20):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(600), -np.round(scores, 9)))[:10]
        own = sorted((r.rank, r.vec_id) for r in found if r.query_id == query)
        assert [rank for rank, _ in own] == list(range(1, 11))
        hits += len({v for _, v in own} & set(best.tolist()))
    assert hits >= 0.9 * 300
    assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == 120 and r.vec_id < 200][:2] == [100, 101]
    assert nearest(table.limit(0), table.limit(0)).count() == 0


@pytest.mark.parametrize("count", [20, 3000])
def test_no_neighbour_is_lost_when_lengths_differ(count):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(count, 64)) * rng.lognormal(0, 0.5, (count, 1))
    vectors[7] *= 10
    ids = np.arange(count)
    query_id, vec_id, _ = search(vectors[:15], ids[:15], vectors, ids, 20)
    for query in range(15):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        assert vec_id[query_id == query].tolist() == np.argsort(-scores)[:min(20, count - 1)].tolist()
