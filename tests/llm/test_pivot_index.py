"""Permutation index: footrule distances, recall against brute force and odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rasterlake.llm import pivot_index

SCHEMA = "vec_id bigint, embedding array<double>, score string, block int"


def _exact(ids, vectors, asks, k):
    found = {}
    for i in np.flatnonzero(asks):
        scores = vectors @ vectors[i]
        order = [j for j in np.lexsort((ids, -scores)) if ids[j] != ids[i]][:k]
        found[int(ids[i])] = [int(ids[j]) for j in order]
    return found


def test_footrule_equals_its_definition():
    rng = np.random.default_rng(3)
    n, pivots = 5, 12
    lists = np.stack([rng.permutation(pivots)[:n] for _ in range(40)])
    files = np.zeros((pivots, 40), np.uint8)
    for vector, listed in enumerate(lists):
        files[listed, vector] = np.arange(n, 0, -1)
    place = np.where(files > 0, n - files.astype(int), n)  # a missing pivot stands behind the last
    expected = np.abs(place - place[:, :1]).sum(axis=0)
    assert (pivot_index.footrule(files[:, 0], files) == expected).all()


@pytest.mark.parametrize("longest", [1, 40])
def test_recall_over_several_blocks(spark, longest):
    rng = np.random.default_rng(longest)
    vectors = rng.normal(size=(3000, 24)) * np.exp(rng.uniform(0, np.log(longest), (3000, 1)))
    vectors[500:1200] = vectors[0]  # a crowd of equal vectors
    ids = rng.permutation(3000)
    frame = spark.createDataFrame([(int(i), v.tolist(), "clash", 0) for i, v in zip(ids, vectors)], SCHEMA)
    found = pivot_index.search(frame, F.col("vec_id") % 50 == 0, k=10, block_rows=1000, reranked=200).toPandas()
    exact = _exact(ids, vectors, ids % 50 == 0, 10)
    got = found.sort_values("rank").groupby("query_id").vec_id.apply(list).to_dict()
    assert got.keys() == exact.keys() and {len(g) for g in got.values()} == {10}
    assert np.mean([len(set(got[i]) & set(e)) / 10 for i, e in exact.items()]) >= 0.9
    place = {int(i): v for i, v in zip(ids, vectors)}
    for row in found.head(100).itertuples():
        assert row.score == pytest.approx(place[row.query_id] @ place[row.vec_id], rel=1e-12)


def test_small_tables_are_exact_and_odd_rows_stay_out(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [2.0, 1.0]), (2, [2.0, 1.0]), (2, [2.0, 1.0]), (3, [-1.0, 5.0]), (4, [1e200, 0.0])]
    rows += [(5, [0.0, 0.0]), (6, [nan, 1.0]), (7, [inf, 1.0]), (8, [None, 1.0]), (9, None), (None, [1.0, 1.0])]
    rows += [(10, [1.0]), (11, []), (12, [1e-200, 0.0])]
    frame = spark.createDataFrame([(i, v, "clash", 0) for i, v in rows], SCHEMA)
    found = pivot_index.search(frame, F.col("vec_id") % 10 == 0, k=4).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 4, 1e200), (0, 2, 1, 2.0), (0, 3, 2, 2.0), (0, 4, 12, 1e-200)]
    assert pivot_index.search(frame.limit(0), F.col("vec_id") == 0).count() == 0
