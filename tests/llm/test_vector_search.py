"""Vector search against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rasterlake.llm import vector_search

SCHEMA = "vec_id bigint, vector array<bigint>, score string, block int"


def _brute(rows, k):
    rows = list({(i, tuple(v)) for i, v in rows if i is not None and v is not None and None not in v})
    out = set()
    for i, q in rows:
        if i % 3 == 0:
            scores = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, v in rows if j != i and len(v) == len(q))
            out |= {(i, r + 1, j, -s) for r, (s, j) in enumerate(scores[:k])}
    return out


@pytest.mark.parametrize("scale", [3, 200, 2**28])
def test_equals_brute_force(spark, scale):
    rng = np.random.default_rng(scale)
    rows = [(int(i), [int(x) for x in rng.integers(-scale, scale + 1, 12)]) for i in rng.permutation(150)]
    rows += rows[:5] + [(900, None), (903, [1, None]), (None, [1] * 12), (906, [1, 2]), (909, [3, 4]), (912, [7])]
    frame = spark.createDataFrame([(i, v, "clash", 0) for i, v in rows], SCHEMA)
    found = vector_search.search(frame, F.col("vec_id") % 3 == 0, block_rows=40)
    assert {tuple(r) for r in found.collect()} == _brute(rows, 5)


def test_few_rows(spark):
    frame = spark.createDataFrame([(0, [1, 2], "", 0), (1, [3, 4], "", 0)], SCHEMA)
    asks = F.col("vec_id") % 3 == 0
    assert [tuple(r) for r in vector_search.search(frame, asks).collect()] == [(0, 1, 1, 11)]
    assert vector_search.search(frame.limit(0), asks).count() == 0


def test_bounds_keep_the_best_of_clustered_vectors():
    rng = np.random.default_rng(1)
    v = np.repeat(rng.integers(-100, 100, (500, 4)), 16, axis=1) + rng.integers(-3, 4, (500, 64))
    ids = np.arange(500)
    rows, places, scores = vector_search.best_in_block(ids[:20], v[:20], ids, v, 3)
    exact = v[:20] @ v.T
    np.fill_diagonal(exact, -(2**62))
    assert (scores.reshape(20, 3) == -np.sort(-exact, axis=1)[:, :3]).all()
