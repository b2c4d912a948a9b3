"""Region reads: windows equal the same part of a full read and need fewer coefficients."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from rasterlake.jobs import wavelets
from rasterlake.operators.pyramid import Span, footprint
from tests.test_wavelet_jobs import archive


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Archive with stored coefficients, of which some are missing and some came twice."""
    rng = np.random.default_rng(9)
    images = {i: (kernel, 2, 8, rng.integers(0, 256, (1, 45, 130)), None) for i, kernel in enumerate(("rev53", "irv97", "rev12"))}
    images[5] = ("rev13", 0, 8, rng.integers(0, 256, (1, 20, 9)), None)
    path = archive(spark, tmp_path_factory.mktemp("regions"), images)
    coeffs = wavelets.write_pyramid(spark, path).withColumn("q", F.round("q").cast("bigint"))
    coeffs = coeffs.filter(F.xxhash64("v_idx", "u_idx", "band") % 9 != 0)
    coeffs.unionByName(coeffs.filter("u_idx = 3")).write.parquet(f"{path}/coeffs.parquet")
    return path


def _rows(df):
    return sorted(map(tuple, df.select("image_id", "c", "y", "x", "v").collect()))


def test_a_window_is_a_part_of_the_full_read(spark, root):
    for level, windows in {0: [(16, 16, 32, 32), (3, 0, 1, 7)], 1: [(5, 9, 10, 2**40)]}.items():
        whole = _rows(wavelets.reconstruct_level(spark, root, level))
        for top, left, height, width in windows:
            inside = [r for r in whole if top <= r[2] < top + height and left <= r[3] < left + width]
            assert _rows(wavelets.read_region(spark, root, level, top, left, height, width)) == inside and inside


def test_odd_windows_are_rejected(spark, root):
    for level, *window in ((-1, 0, 0, 1, 1), (0, -1, 0, 1, 1), (0, 0, 0, 0, 1)):
        with pytest.raises(ValueError):
            wavelets.read_region(spark, root, level, *window)


def test_a_window_needs_few_coefficients_of_deep_levels():
    spans = footprint(Span.window(5000, 80, 64, 64), 0, 12)
    sizes = [s.bottom - s.top + 1 for s in spans.values()]
    assert sizes[0] == 64 and max(sizes[6:]) <= 10


@pytest.fixture
def small_files(spark):
    """Keeps partitions apart that are small enough to be joined."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
