"""Quantiser steps keep the error limit, and the next larger ones break it."""

from __future__ import annotations

import numpy as np
import pytest

from rasterlake.jobs import wavelets
from tests.test_wavelet_jobs import archive


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    rng = np.random.default_rng(12)
    smooth = np.add.outer(np.arange(20), np.arange(33)) * 4 % 200
    images = {
        1: ("irv97", 2, 8, np.stack([rng.integers(0, 256, (20, 33)), smooth]), None),
        2: ("irv97", 0, 8, np.zeros((1, 5, 6), int), None),
        3: ("rev53", 1, 8, rng.integers(0, 256, (1, 8, 8)), None),
    }
    return archive(spark, tmp_path_factory.mktemp("steps"), images)


def test_the_step_keeps_a_limit_that_the_next_one_breaks(spark, root):
    rows = {(r.image_id, r.c): r for r in wavelets.tune_quantiser_steps(spark, root, 1e-4).collect()}
    assert set(rows) == {(1, 0), (1, 1), (2, 0)}
    assert (rows[2, 0].step, rows[2, 0].mse, rows[2, 0].mse_above) == (1.0, 0.0, None)
    for c in (0, 1):
        assert rows[1, c].mse <= 1e-4 < rows[1, c].mse_above
    # The error over both components together is the mean of their own at a common step.
    steps = [rows[1, c].step * up for c in (0, 1) for up in (1, 2**0.25)]
    sweep = {round(r.step, 9): r.mse for r in wavelets.qstep_sweep(spark, root, tuple(steps)).collect() if r.image_id == 1}
    if rows[1, 0].step == rows[1, 1].step:
        assert sweep[round(steps[0], 9)] == pytest.approx((rows[1, 0].mse + rows[1, 1].mse) / 2)
    else:
        assert min(sweep.values()) <= 1e-4 < max(sweep.values())


def test_no_step_keeps_an_impossible_limit(spark, root):
    rows = {(r.image_id, r.c): r.step for r in wavelets.tune_quantiser_steps(spark, root, 1e-300).collect()}
    assert rows == {(1, 0): None, (1, 1): None, (2, 0): 1.0}
