"""Components that fit a task go through all levels at once; the result is that of one level after the other."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rasterlake import session
from rasterlake.operators import lifting, pyramid, whole

SIZES = [(1, 1, 3), (1, 9, 2), (7, 1, 4), (13, 10, 5), (16, 21, 2), (5, 6, 0)]  # height, width, levels


@pytest.fixture
def images(spark):
    """Every size with every kernel, values of both signs."""
    rows = [
        (image * 10 + code, 0, y, x, (y * 37 + x * 91 + y * x * 13) % 257 - 100, code, levels)
        for image, (height, width, levels) in enumerate(SIZES) for code in lifting.KERNEL_CODES.values()
        for y in range(height) for x in range(width)
    ]
    schema = "image_id bigint, c int, y int, x int, v bigint, kcode int, levels int"
    return spark.createDataFrame(rows, schema)


def _both(monkeypatch, result) -> tuple[list, list]:
    found = []
    for limit in (1 << 20, 20):
        monkeypatch.setattr(whole, "WHOLE", limit)
        found.append(sorted(map(tuple, result().collect())))
    return found[0], found[1]


def test_one_shuffle_for_all_levels(images):
    parts = whole.by_size(images.filter("levels > 0").withColumn("w", F.col("v").cast("double")).drop("v"))
    plan = whole.decompose(parts.small, parts.size)._jdf.queryExecution().executedPlan().toString()
    assert parts.large is None and plan.count("Exchange") == 1


def test_blocks_give_the_coefficients_of_whole_lines(images, monkeypatch):
    lines = images.filter("levels > 0").withColumn("w", F.col("v").cast("double")).drop("v")
    found = []
    for rows_per_task in (500_000, 500):  # all in one block, and blocks of 4 by 4
        monkeypatch.setattr(session, "ROWS_PER_TASK", rows_per_task)
        found.append(sorted(map(tuple, pyramid.forward_level(lines).collect())))
    assert found[0] == found[1] and len(found[0]) == lines.count()


def test_one_shuffle_for_both_directions(images):
    lines = images.withColumn("w", F.col("v").cast("double")).drop("v")
    plan = pyramid.forward_level(lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
