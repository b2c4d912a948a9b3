"""Laws the jobs must keep on the dirty copy of the tables, and order/partitioning invariance."""

from __future__ import annotations

from pyspark.sql import functions as F

from rasterlake.jobs import common, reports, wavelets


def test_irv97_roundtrip_within_bound(spark, odd):
    out = wavelets.irv97_roundtrip_error(spark, odd)
    peak = common.image_raster(spark, odd).groupBy("image_id").agg(F.max(F.abs("v")).alias("m"))
    j = out.join(peak, "image_id", "left")
    assert out.count() > 0
    bad = j.filter("differing <> 0 OR max_abs_error > 1e-6 * greatest(1, coalesce(m, 1))")
    assert bad.count() == 0


def test_kernel_sparsity_ratio(spark, odd):
    rows = wavelets.kernel_sparsity_comparison(spark, odd).collect()
    assert rows
    for r in rows:
        if r.nz_rev13 == 0:
            assert r.ratio is None
        else:
            assert abs(r.ratio - r.nz_rev12 / r.nz_rev13) < 1e-12
        assert r.entropy_rev12 >= 0 and r.entropy_rev13 >= 0


def test_fingerprint_ignores_order_partitioning_and_repeats(spark, odd, scratch_dir):
    samples = common.table(spark, odd, "samples")
    # The same rows written again in another order, with other partitioning and every row twice.
    shuffled = samples.unionAll(samples).repartition(7, "v").sortWithinPartitions(F.rand(1))
    shuffled.write.parquet(f"{scratch_dir}/samples.parquet")
    a = {tuple(r) for r in reports.image_fingerprint(spark, odd).collect()}
    b = {tuple(r) for r in reports.image_fingerprint(spark, scratch_dir).collect()}
    assert a == b and len(a) > 0


def test_decompose_matches_pyramid_for_images_with_those_settings(spark, odd):
    cat = common.catalogue(spark, odd)
    same = cat.filter((F.col("cod.kernel") == "rev53") & (F.col("cod.levels") == 5)).select("image_id")
    a = wavelets.decompose(spark, odd, "rev53", 5).join(same, "image_id", "left_semi")
    b = wavelets.write_pyramid(spark, odd).join(same, "image_id", "left_semi")
    ra = sorted(tuple(r) for r in a.collect())
    rb = sorted(tuple(r) for r in b.collect())
    assert ra == rb and len(ra) > 0
