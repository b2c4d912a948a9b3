"""1-D and 2-D lifting: agreement with a plain NumPy model, perfect reconstruction, subsample identity."""

from __future__ import annotations

import numpy as np
import pytest

from rasterlake.operators import lifting, pyramid
from rasterlake.operators.lifting import ALPHA, BETA, DELTA, GAMMA, K, KERNEL_CODES


def _ext(a, i):
    """Whole-sample symmetric extension of index i into a."""
    n = len(a)
    if i < 0:
        i = -i
    if i >= n:
        i = 2 * (n - 1) - i
    return a[i]


def model_forward(x, kernel):
    """Interleaved L/H of one line, written step by step from the lifting formulas."""
    a = [float(v) for v in x]
    n = len(a)
    if n == 1:
        return a
    if kernel == "irv97":
        for coef, parity in ((ALPHA, 1), (BETA, 0), (GAMMA, 1), (DELTA, 0)):
            b = list(a)
            for i in range(parity, n, 2):
                b[i] = a[i] + coef * (_ext(a, i - 1) + _ext(a, i + 1))
            a = b
        return [a[i] * K if i % 2 else a[i] / K for i in range(n)]
    b = list(a)
    for i in range(1, n, 2):
        if kernel == "rev12":
            b[i] = a[i] - a[i - 1]
        else:
            b[i] = a[i] - np.floor((_ext(a, i - 1) + _ext(a, i + 1)) / 2)
    if kernel == "rev53":
        c = list(b)
        for i in range(0, n, 2):
            c[i] = b[i] + np.floor((_ext(b, i - 1) + _ext(b, i + 1) + 2) / 4)
        b = c
    return b


def _lines(spark, lines, kernel):
    rows = [(k, p, float(v), KERNEL_CODES[kernel]) for k, line in enumerate(lines) for p, v in enumerate(line)]
    return spark.createDataFrame(rows, "line int, pos int, w double, kcode int")


@pytest.mark.parametrize("kernel", ["rev12", "rev13", "rev53", "irv97"])
def test_forward_matches_model_and_inverts(spark, kernel):
    rng = np.random.default_rng(7)
    lines = [rng.integers(-300, 300, size=n).tolist() for n in range(1, 24)]
    lines.append([5])  # a single sample passes unchanged
    lines.append([0, 0, 0, 0, 0])
    df = _lines(spark, lines, kernel)
    fwd = lifting.forward(df, ["line"], "pos", kernels=[kernel])
    got = {(r.line, r.pos): r.w for r in fwd.collect()}
    for k, line in enumerate(lines):
        want = model_forward(line, kernel)
        for p, w in enumerate(want):
            assert got[(k, p)] == pytest.approx(w, abs=1e-9), (kernel, k, p)
    back = lifting.inverse(fwd, ["line"], "pos", kernels=[kernel]).collect()
    for r in back:
        orig = lines[r.line][r.pos]
        if kernel == "irv97":
            assert r.w == pytest.approx(orig, abs=1e-6)
        else:
            assert r.w == orig


def test_mixed_kernels_in_one_plan(spark):
    rows = []
    rng = np.random.default_rng(3)
    data = {}
    for k, kernel in enumerate(["rev12", "rev13", "rev53", "rev53"]):
        line = rng.integers(0, 255, size=9 + k).tolist()
        data[k] = (kernel, line)
        rows += [(k, p, float(v), KERNEL_CODES[kernel]) for p, v in enumerate(line)]
    df = spark.createDataFrame(rows, "line int, pos int, w double, kcode int")
    got = lifting.forward(df, ["line"], "pos").collect()
    for r in got:
        kernel, line = data[r.line]
        assert r.w == model_forward(line, kernel)[r.pos]


def _image_rows(images):
    """images: {image_id: (kernel, levels, array[c, h, w])} -> raster rows with kernel code and levels."""
    rows = []
    for image_id, (kernel, levels, arr) in images.items():
        for (c, y, x), v in np.ndenumerate(arr):
            rows.append((image_id, c, y, x, int(v), KERNEL_CODES[kernel], levels))
    return rows


def _info_rows(images):
    return [
        (image_id, levels, KERNEL_CODES[kernel], arr.shape[1], arr.shape[2], arr.shape[0], [])
        for image_id, (kernel, levels, arr) in images.items()
    ]


INFO_SCHEMA = (
    "image_id bigint, levels int, kcode int, height int, width int, num_components int, "
    "downsampling array<struct<dx:int,dy:int>>"
)
RASTER_SCHEMA = "image_id bigint, c int, y int, x int, v bigint, kcode int, levels int"


def test_2d_roundtrip_and_predict_only_levels(spark):
    rng = np.random.default_rng(11)
    images = {
        1: ("rev53", 3, rng.integers(0, 256, size=(1, 13, 9))),
        2: ("rev13", 2, rng.integers(-128, 128, size=(3, 7, 11))),
        3: ("rev12", 3, rng.integers(0, 4096, size=(1, 16, 5))),
        4: ("rev53", 0, rng.integers(0, 10, size=(1, 3, 3))),
        5: ("rev12", 2, np.full((1, 1, 1), 7)),
    }
    raster = spark.createDataFrame(_image_rows(images), RASTER_SCHEMA)
    info = spark.createDataFrame(_info_rows(images), INFO_SCHEMA)
    coeffs = pyramid.decompose(raster, 3)
    rebuilt = pyramid.reconstruct(coeffs, info, level=0).collect()
    assert len(rebuilt) == sum(a.size for _, _, a in images.values())
    for r in rebuilt:
        assert r.w == images[r.image_id][2][r.c, r.y, r.x]
    # Predict-only kernels: the rebuilt reduced level is the exact subsample.
    for level in (1, 2):
        out = pyramid.reconstruct(coeffs, info.filter("kcode < 2"), level=level).collect()
        for image_id in (2, 3, 5):
            arr = images[image_id][2]
            sub = arr[:, :: 2**level, :: 2**level]
            got = {(r.c, r.y, r.x): r.w for r in out if r.image_id == image_id}
            assert len(got) == sub.size
            for (c, y, x), v in np.ndenumerate(sub):
                assert got[(c, y, x)] == v


def test_band_sizes_follow_ceil_floor_halving(spark):
    arr = np.arange(97 * 97).reshape(1, 97, 97)
    images = {9: ("rev53", 5, arr)}
    raster = spark.createDataFrame(_image_rows(images), RASTER_SCHEMA)
    coeffs = pyramid.decompose(raster, 5)
    sizes = {
        (r.detail_level, r.band): (r.h, r.w)
        for r in coeffs.groupBy("detail_level", "band")
        .agg({"v_idx": "max", "u_idx": "max"})
        .withColumnRenamed("max(v_idx)", "h").withColumnRenamed("max(u_idx)", "w")
        .collect()
    }
    # LL extents per level are 97, 49, 25, 13, 7, 4.
    assert sizes[(6, "LL")] == (3, 3)
    assert sizes[(1, "HH")] == (47, 47)
    assert sizes[(1, "HL")] == (48, 47)
    assert sizes[(1, "LH")] == (47, 48)
    assert sizes[(5, "HH")] == (2, 2)


def test_dense_rebuild_equals_zero_filling_rebuild(spark):
    rng = np.random.default_rng(21)
    images = {
        1: ("rev53", 3, rng.integers(0, 256, size=(2, 13, 9))),
        2: ("irv97", 2, rng.integers(-100, 100, size=(1, 7, 11))),
        3: ("rev12", 1, rng.integers(0, 9, size=(1, 1, 5))),
        4: ("rev13", 0, rng.integers(0, 9, size=(1, 2, 2))),
    }
    raster = spark.createDataFrame(_image_rows(images), RASTER_SCHEMA)
    info = spark.createDataFrame(_info_rows(images), INFO_SCHEMA)
    coeffs = pyramid.decompose(raster, 3)
    for level, zero_below in ((0, 0), (1, 1), (0, 2), (2, 2)):
        a = pyramid.reconstruct(coeffs, info, level, zero_below=zero_below, dense=True).collect()
        b = pyramid.reconstruct(coeffs.drop("kcode"), info, level, zero_below=zero_below).collect()
        def key(r):
            return (r.image_id, r.c, r.y, r.x)

        assert len(a) == len(b) > 0
        for ra, rb in zip(sorted(a, key=key), sorted(b, key=key)):
            assert key(ra) == key(rb)
            assert ra.w == pytest.approx(rb.w, abs=1e-9)


def test_dense_levels_equal_zero_filling_levels(spark):
    rng = np.random.default_rng(4)
    images = {
        1: ("rev12", 3, rng.integers(0, 256, size=(1, 9, 13))),
        2: ("rev13", 2, rng.integers(-50, 50, size=(2, 6, 5))),
        3: ("rev12", 0, rng.integers(0, 9, size=(1, 2, 3))),
    }
    raster = spark.createDataFrame(_image_rows(images), RASTER_SCHEMA)
    info = spark.createDataFrame(_info_rows(images), INFO_SCHEMA)
    coeffs = pyramid.decompose(raster, 3)
    a = sorted(tuple(r) for r in pyramid.reconstruct_levels(coeffs, info, dense=True).collect())
    b = sorted(tuple(r) for r in pyramid.reconstruct_levels(coeffs.drop("kcode"), info).collect())
    assert a == b and len(a) > 0
