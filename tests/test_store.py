"""Pyramid store: round trip through the written store, pruning of detail levels, agreement of readers."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rasterlake.jobs import common, wavelets


def test_reconstruct_level_equals_read_pyramid(spark, odd):
    for level in (0, 1):
        a = sorted(tuple(r) for r in wavelets.reconstruct_level(spark, odd, level).collect())
        b = sorted(tuple(r) for r in wavelets.read_pyramid(spark, odd, level).collect())
        assert a == b and len(a) > 0


def test_skip_data_output_grid(spark, odd):
    rows = wavelets.reconstruct_skip_data(spark, odd, skip_data=2, skip_recon=1)
    cat = common.catalogue(spark, odd).filter(
        (F.col("cod.levels") >= 2) & (F.size("downsampling") == 0) | F.forall(
            "downsampling", lambda d: (F.coalesce(d["dx"], F.lit(1)) == 1) & (F.coalesce(d["dy"], F.lit(1)) == 1)
        ) & (F.col("cod.levels") >= 2)
    )
    sizes = {r.image_id: (r.n, r.h, r.w) for r in rows.groupBy("image_id").agg(
        F.count(F.lit(1)).alias("n"), (F.max("y") + 1).alias("h"), (F.max("x") + 1).alias("w")).collect()}
    for r in cat.select("image_id", "height", "width", "num_components").collect():
        if r.image_id in sizes:
            n, h, w = sizes[r.image_id]
            assert (h, w) == ((r.height + 1) // 2, (r.width + 1) // 2)
            assert n == h * w * r.num_components


def test_skip_data_at_its_own_level_equals_plain_rebuild(spark, odd):
    a = sorted(tuple(r) for r in wavelets.reconstruct_skip_data(spark, odd, skip_data=1, skip_recon=1).collect())
    b = sorted(tuple(r) for r in wavelets.reconstruct_level(spark, odd, 1).collect())
    assert a == b and len(a) > 0


def test_every_level_of_a_written_store_reads_back(spark, odd):
    rows = {r.level: r for r in wavelets.pyramid_store_roundtrip(spark, odd).collect()}
    top = max(rows)
    assert sorted(rows) == list(range(top + 1))
    for level, r in rows.items():
        assert r.differing == 0 and r.n_samples > 0
        assert r.partitions == [k for k in rows[0].partitions if k > level] and r.partitions[-1] == top + 1


def test_read_requests_get_what_a_rebuild_with_their_skips_gives(spark, odd):
    served = wavelets.serve_read_requests(spark, odd).cache()
    keys = ["request_id", "c", "y", "x"]
    assert served.count() == served.select(keys).distinct().count() > 0
    asked = common.table(spark, odd, "requests").dropDuplicates(["request_id"])
    level = F.coalesce("level", F.lit(0))
    pairs = served.select("request_id").distinct().join(asked, "request_id").select(
        "request_id", F.coalesce("skip_data", level).alias("s"), F.coalesce("skip_recon", level).alias("t")
    )
    seen = {(r.s, r.t) for r in pairs.select("s", "t").distinct().collect()}
    for s, t in sorted(seen)[:: max(1, len(seen) // 3)]:
        own = served.join(pairs.filter((F.col("s") == s) & (F.col("t") == t)), "request_id")
        wanted = wavelets.reconstruct_skip_data(spark, odd, s, t).join(own.select("image_id").distinct(), "image_id")
        a = {tuple(r) for r in own.select("image_id", "c", "y", "x", "v").distinct().collect()}
        assert a == {tuple(r) for r in wanted.select("image_id", "c", "y", "x", "v").collect()}
