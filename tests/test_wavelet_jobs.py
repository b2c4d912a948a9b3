"""Wavelet and decode jobs on small archives built in the test, against NumPy models and known counts."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rasterlake import schema, session
from rasterlake.jobs import reports, wavelets
from rasterlake.operators import pyramid
from rasterlake.operators.lifting import KERNEL_CODES
from tests.test_codestreams import cod, codestream, seg, siz
from tests.test_lifting import model_forward
from tests.test_signalled import REV53

STEPS = {
    "rev12": [("predict", -1.0)], "rev13": [("predict", -0.5), ("update", 0.0)],
    "rev53": [("predict", -0.5), ("update", 0.25)], "irv97": [("predict", -1.5), ("update", 0.1)],
}


def archive(spark, path, images, decoded=()):
    """Write samples, images and decoded tables.  ``images``: id -> (kernel, levels, depth, array CxHxW, qstep)."""
    samples, rows = [], []
    when = dt.datetime(2026, 4, 1)
    for image_id, (kernel, levels, depth, values, qstep) in images.items():
        samples += [(image_id, *map(int, at), int(v)) for at, v in np.ndenumerate(values)]
        c, h, w = values.shape
        cod = (levels, "RLCP", 1, False, kernel != "irv97", kernel, 64, 64, None, STEPS[kernel])
        rows.append((image_id, "a.j2c", 0, h, w, c, depth, False, None, (0, 0), (w, h), (0, 0), [], cod, qstep,
                     100, 1000, None, when))
    spark.createDataFrame(samples, schema.SAMPLES).write.parquet(f"{path}/samples.parquet")
    spark.createDataFrame(rows, schema.IMAGES).write.parquet(f"{path}/images.parquet")
    spark.createDataFrame([(*d, when) for d in decoded], schema.DECODED).write.parquet(f"{path}/decoded.parquet")
    return str(path)


def model_pyramid(values, kernel, levels):
    """(detail level, band, row, column) -> coefficient of one component."""
    out, low = {}, values.astype(float)
    for level in range(1, levels + 1):
        down = np.array([model_forward(col, kernel) for col in low.T]).T
        both = np.array([model_forward(row, kernel) for row in down])
        for band, part in (("HL", both[::2, 1::2]), ("LH", both[1::2, ::2]), ("HH", both[1::2, 1::2])):
            out |= {(level, band, *at): v for at, v in np.ndenumerate(part)}
        low = both[::2, ::2]
    return out | {(levels + 1, "LL", *at): v for at, v in np.ndenumerate(low)}


@pytest.mark.parametrize("kernel", list(KERNEL_CODES))
def test_coefficients_equal_a_model_over_three_levels(spark, kernel):
    values = np.random.default_rng(2).integers(0, 255, (11, 18))
    rows = [(1, 0, y, x, int(v), KERNEL_CODES[kernel], 3) for (y, x), v in np.ndenumerate(values)]
    raster = spark.createDataFrame(rows, "image_id bigint, c int, y int, x int, v bigint, kcode int, levels int")
    found = {(r.detail_level, r.band, r.v_idx, r.u_idx): r.q for r in pyramid.decompose(raster, 3, [kernel]).collect()}
    assert found == pytest.approx(model_pyramid(values, kernel, 3), abs=1e-9)


def test_reports_of_irreversible_images_keep_large_ids(spark, tmp_path):
    rng = np.random.default_rng(5)
    ids = [2**53 + 1, 2**62]
    root = archive(spark, tmp_path, {i: ("irv97", 2, 8, rng.integers(0, 256, (2, 9, 12)), 0.01) for i in ids})
    sweep = wavelets.qstep_sweep(spark, root, (0.001, 0.05)).collect()
    assert sorted((r.image_id, r.step) for r in sweep) == [(i, s) for i in ids for s in (0.001, 0.05)]
    assert all(r.mse < r.step**2 for r in sweep)
    assert {r.rises for r in sweep if r.step == 0.05} == {True}
    lossy = wavelets.write_lossy_pyramid(spark, root).collect()
    assert [r.image_id for r in sorted(lossy)] == ids
    for r in lossy:
        assert r.n_coeffs == 216 and 0 < r.nonzero <= 216 and 0 < r.max_abs_error < 8 and r.mse < 4


def test_decode_errors_beyond_32_bits_are_reported(spark, tmp_path):
    images = {3: ("rev53", 1, 32, np.array([[[0, 5], [7, 2**32 - 1]]]), None)}
    decoded = [("full", 3, 0, 0, 0, 0, 2**32 - 1), ("full", 3, 0, 0, 0, 1, 5), ("full", 3, 0, 0, 4, 4, 1), ("low", 3, 1, 0, 0, 0, 0)]
    runs = {r.run_id: r for r in reports.verify_decodes(spark, archive(spark, tmp_path, images, decoded)).collect()}
    full, low = runs["full"], runs["low"]
    assert (full.n_decoded, full.n_expected, full.missing, full.extra, full.differing) == (3, 4, 2, 1, 1)
    assert full.max_abs_error == 2**32 - 1 and full.mse == pytest.approx((2**32 - 1) ** 2 / 2)
    assert low.lossless and (low.n_expected, low.mse) == (1, 0.0)


def test_mask_reports_have_known_counts(spark, tmp_path):
    mask = np.zeros((1, 8, 8), int)
    mask[0, 2:6, 4:6] = 9
    mask[0, 3, 1] = 4
    root = archive(spark, tmp_path, {1: ("rev12", 3, 8, mask, None), 2: ("rev53", 3, 8, mask, None)})
    labels = {(r.image_id, r.v): (r.n, r.last_level, r.n_last) for r in wavelets.label_visibility_by_level(spark, root).collect()}
    assert labels == {(1, 0): (55, 3, 1), (1, 4): (1, 0, 1), (1, 9): (8, 2, 1)}
    for r in wavelets.kernel_sparsity_comparison(spark, root).collect():
        for kernel, nonzero in (("rev12", r.nz_rev12), ("rev13", r.nz_rev13)):
            model = model_pyramid(mask[0], kernel, 3)
            assert nonzero == sum(v != 0 for k, v in model.items() if k[1] != "LL")
    energy = {(r.detail_level, r.band): (r.n, int(r.energy), r.nonzero)
              for r in wavelets.rev53_band_energy_by_level(spark, root).filter("image_id = 1").collect()}
    model = model_pyramid(mask[0], "rev53", 3)
    for level, band in {k[:2] for k in model}:
        values = [v for k, v in model.items() if k[:2] == (level, band)]
        assert energy.pop((level, band)) == (len(values), sum(v * v for v in values), sum(v != 0 for v in values))
    assert not energy


def test_lines_not_images_are_dealt_out_without_broadcasts(spark, small):
    """No window or aggregate over samples starts from rows that are partitioned by image alone."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        frame = wavelets.band_energy(spark, small)
        plan = frame._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    windows = [i for i, line in enumerate(plan) if "Window " in line and "lag(" in line]
    assert windows
    for i in windows:
        exchange = next(line for line in plan[i:] if "hashpartitioning" in line)
        assert exchange.split("hashpartitioning(")[1].count("#") >= 3


def test_write_requests_are_applied(spark, odd):
    found = wavelets.apply_write_requests(spark, odd)
    per_image = found.groupBy("image_id").agg(F.count_distinct("request_id").alias("n"), F.count("*").alias("rows"))
    assert per_image.count() > 0 and per_image.filter("n > 1").count() == 0
    keys = found.select(*pyramid.BAND_KEYS)
    assert keys.count() == keys.distinct().count()


def test_smallest_kernel_by_a_plain_estimate(spark, tmp_path):
    rng = np.random.default_rng(8)
    mask = np.zeros((1, 13, 16), int)
    mask[0, 2:7, 4:6] = 9
    images = {1: ("rev53", 2, 8, mask, None), 2: ("rev12", 1, 8, rng.integers(0, 99, (2, 9, 7)), None)}
    found = {}
    for r in wavelets.recommend_kernel(spark, archive(spark, tmp_path, images)).collect():
        found.setdefault(r.image_id, {})[r.kernel] = r.bits, r.best
    for image_id, (_, levels, _, values, _) in images.items():
        expected = {}
        for kernel in ("rev53", "rev13", "rev12"):
            seen = Counter()
            for c, component in enumerate(values):
                q = model_pyramid(component, kernel, levels)
                for (level, band, v, u), value in q.items():
                    near = sum(q.get((level, band, *at), 0) != 0 for at in ((v, u - 1), (v - 1, u)))
                    seen[(c, level, band, near), int(abs(value)).bit_length()] += 1
            alike = Counter()
            for (context, _), n in seen.items():
                alike[context] += n
            expected[kernel] = sum(n * (m - np.log2(n / alike[context])) for (context, m), n in seen.items())
        least = min(expected.values()) * (1 + 1e-6)
        assert {k: best for k, (_, best) in found[image_id].items()} == {k: b <= least for k, b in expected.items()}
        assert {k: bits for k, (bits, _) in found[image_id].items()} == pytest.approx(expected)


def test_tiles_put_together_give_every_level(spark, tmp_path):
    rng = np.random.default_rng(4)
    images = {1: ("rev53", 2, 8, rng.integers(0, 256, (2, 11, 18)), None), 2: ("irv97", 0, 8, rng.integers(0, 256, (1, 3, 5)), None)}
    levels = {}
    for t in wavelets.export_viewer_tiles(spark, archive(spark, tmp_path, images), 4).collect():
        part = np.array(t["values"]).reshape(t.height, t.width)
        assert max(part.shape) <= 4
        for (y, x), v in np.ndenumerate(part):
            assert levels.setdefault((t.image_id, t.level, t.c), {}).setdefault((4 * t.ty + y, 4 * t.tx + x), v) == v
    assert set(levels) == {(1, level, c) for level in range(3) for c in range(2)} | {(2, 0, 0)}
    for (image_id, level, c), found in levels.items():
        expected = images[image_id][3][c]
        if level:
            model = model_pyramid(expected, "rev53", level)
            assert found == {k[2:]: min(255, max(0, v)) for k, v in model.items() if k[1] == "LL"}
        else:
            assert found == dict(np.ndenumerate(expected))


def test_a_described_5_3_kernel_leaves_the_detail_of_the_built_in_one(spark, tmp_path):
    root = archive(spark, tmp_path, {1: ("rev53", 2, 8, np.random.default_rng(6).integers(0, 256, (1, 4, 9)), None)})
    rev53 = seg(0xFF79, REV53[:1] + b"\3" + REV53[2:])
    headers = [("a", codestream(siz(4, 4, [(8, False, 1, 1)]), cod(1, transform=3), rev53, tail=b"")),
               ("plain", codestream(siz(4, 4, [(8, False, 1, 1)]), cod(1), tail=b""))]
    spark.createDataFrame([(p, bytearray(h)) for p, h in headers], "path string, header binary").write.parquet(
        f"{root}/kernel_headers.parquet"
    )
    details = [r.value for r in wavelets.dwt1d_rev53(spark, root).filter("band = 'H'").collect()]
    found = [tuple(r) for r in wavelets.compare_file_kernels(spark, root).collect()]
    assert found == [("a", len(details), sum(v != 0 for v in details), sum(map(abs, details)))]


def test_viewer_tiles_are_put_together_in_parts(spark, odd, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10_000)
    tiles = wavelets.export_viewer_tiles(spark, odd, size=16)
    parts = tiles.groupBy(F.input_file_name()).agg(F.sum(F.size("values")).alias("samples"))
    assert parts.agg(F.max("samples")).first()[0] < 30_000
