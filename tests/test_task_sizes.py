"""Samples are dealt out by their number, since they compress too well to go by their size in bytes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rasterlake import session
from rasterlake.operators import compare, pyramid
from rasterlake.operators.raster import POSITION, raster
from rasterlake.sources import ingest

SIDE = 64
MANY = 3 * SIDE * SIDE // 8  # rows of a part, at three times its fair share


@pytest.fixture
def small_tasks(monkeypatch):
    for module in (session, pyramid):
        monkeypatch.setattr(module, "ROWS_PER_TASK", SIDE * SIDE // 8)


def _image(spark):
    """One image of a single value and its catalogue row."""
    samples = spark.createDataFrame(
        [(1, 0, y, x, 7) for y in range(SIDE) for x in range(SIDE)], "image_id bigint, c int, y int, x int, v bigint"
    )
    catalogue = spark.sql(
        f"SELECT 1L AS image_id, 1 AS num_components, {SIDE} AS height, {SIDE} AS width, 8 AS bit_depth, "
        "false AS is_signed, array(named_struct('dx', 1, 'dy', 1)) AS downsampling, 1 AS levels, 2 AS kcode"
    )
    return samples, spark.createDataFrame(catalogue.collect(), catalogue.schema)


def _largest_part(rows) -> int:
    parts = rows.select(F.spark_partition_id().alias("part")).rdd.countByValue()
    assert sum(parts.values()) == SIDE * SIDE
    return max(parts.values())


def test_validated_samples(spark, small_tasks):
    samples, catalogue = _image(spark)
    assert _largest_part(ingest.clean_samples(samples, catalogue)) < MANY
    assert _largest_part(ingest.classify_rows(samples, catalogue)) < MANY


def test_rasters_and_levels(spark, small_tasks):
    samples, catalogue = _image(spark)
    dense = raster(samples, catalogue, carry=("kcode", "levels"))
    assert _largest_part(dense) < MANY
    size = SIDE * SIDE
    bands = pyramid.forward_level(dense.withColumn("w", F.col("v").cast("double")).drop("v"), size=size)
    assert _largest_part(bands) < MANY
    rows = pyramid._band_rows(bands.withColumnRenamed("w", "q"))
    rebuilt = pyramid.inverse_level(rows, dense=True, size=size)
    assert _largest_part(rebuilt) < MANY
    assert rebuilt.filter("w != 7").isEmpty()


def test_values_out_of_range_make_others_conflict(spark):
    _, catalogue = _image(spark)
    samples = spark.createDataFrame(
        [(1, 0, 0, 0, 5), (1, 0, 0, 0, 300), (1, 0, 0, 1, 6), (1, 0, 0, 1, None), (1, 0, 0, 1, 6), (1, 0, 0, 2, 300),
         (1, 0, 0, SIDE, 5), (2, 0, 0, 0, 5)],
        "image_id bigint, c int, y int, x int, v bigint",
    )
    assert [tuple(r) for r in ingest.clean_samples(samples, catalogue).collect()] == [(1, 0, 0, 1, 6)]


def _plan(rows) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def test_missing_positions_are_made_after_the_shuffle(spark):
    samples, catalogue = _image(spark)
    few = samples.filter("(y + x) % 7 = 0")
    dense = raster(few.unionByName(samples.limit(1).withColumn("y", F.lit(SIDE))), catalogue)
    plan = _plan(dense)  # later steps stand above
    assert plan.index("explode(sequence(_first") < plan.index("Exchange hashpartitioning(image_id")
    assert dense.count() == SIDE * SIDE and dense.filter("v = if((y + x) % 7 = 0, 7, 0)").count() == SIDE * SIDE


def test_raster_in_blocks_is_lifted_where_it_lies(spark, small_tasks):
    samples, catalogue = _image(spark)
    few = session.store(samples.filter("(y + x) % 7 = 0"))
    found = []
    for reach in (None, 2):
        dense = raster(few, catalogue, carry=("kcode", "levels"), reach=reach)
        found.append(pyramid.forward_level(dense.withColumn("w", F.col("v").cast("double")).drop("v"), ["rev53"]))
    lines, blocks = (sorted(map(tuple, bands.collect())) for bands in found)
    assert lines == blocks and len(blocks) == SIDE * SIDE
    exchanges = [_plan(bands).count("Exchange hashpartitioning(image_id") for bands in found]
    assert exchanges[1] < exchanges[0]


def test_samples_are_not_broadcast(spark, small_tasks):
    samples, _ = _image(spark)
    samples = session.store(samples)
    both = session.join_samples(samples, samples.withColumnRenamed("v", "w"), SIDE * SIDE, POSITION)
    assert "Broadcast" not in _plan(both)
    assert _largest_part(both) < MANY


def test_settings_of_images_are_broadcast(spark):
    samples, catalogue = _image(spark)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "SortMergeJoin" not in _plan(ingest.clean_samples(samples, catalogue))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_decode_runs_meet_samples_in_parts(spark, small_tasks):
    samples, catalogue = _image(spark)
    decoded = samples.withColumns({"run_id": F.col("image_id").cast("string"), "level": F.lit(0)})
    matched = compare.match_runs(decoded, ingest.clean_samples(samples, catalogue))
    assert matched.filter("ev is null").isEmpty()
    assert _largest_part(compare.decoded_positions(decoded)) < MANY
    assert _largest_part(matched) < MANY


def test_many_parts_are_dealt_out_in_two_steps(spark, small_tasks, monkeypatch):
    monkeypatch.setattr(session, "SORTLESS_PARTS", 4)
    monkeypatch.setattr(session, "FULL_TASK", SIDE * SIDE // 16)
    samples, _ = _image(spark)
    counts = session.spread(samples, SIDE * SIDE, *POSITION).groupBy(*POSITION).count()
    assert _plan(counts).count("Exchange hashpartitioning") == 2
    assert _largest_part(counts) < MANY
