"""Catalogue and request jobs: current catalogue, summaries, kernel classes, read plans, validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rasterlake.functions.dtype import dtype_name
from rasterlake.jobs import common
from rasterlake.operators import order, packets
from rasterlake.operators.raster import level_shapes as _level_shapes
from rasterlake.plans import reads, requests as req
from rasterlake.session import fresh_path
from rasterlake.sources.catalog import (
    CURRENT_CATALOG_COLUMNS,
    predict_only,
    signalled_steps,
    upsert_current_catalog,
)


def current_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Merge all scans into a catalogue of one row per image, the latest scan, with the path it moved from."""
    out = fresh_path(spark, "catalog")
    return upsert_current_catalog(spark, common.table(spark, root, "images"), out).select(*CURRENT_CATALOG_COLUMNS)


def catalog_summary(spark: SparkSession, root: str) -> DataFrame:
    """Images, bytes and samples for every combination of dtype, kernel, progression and components."""
    cat = common.catalogue(spark, root)
    df = cat.select(
        dtype_name(F.col("bit_depth"), F.col("is_signed")).alias("dtype"),
        F.col("cod.kernel").alias("kernel"),
        F.col("cod.progression").alias("progression"),
        "num_components", "nbytes",
        (F.col("height").cast("bigint") * F.col("width") * F.col("num_components")).alias("samples"),
    )
    return df.cube("dtype", "kernel", "progression", "num_components").agg(
        F.grouping_id().cast("int").alias("grouping_mask"),
        F.count(F.lit(1)).alias("images"),
        F.sum("nbytes").alias("total_nbytes"),
        F.sum("samples").alias("total_samples"),
    )


def classify_kernels(spark: SparkSession, root: str) -> DataFrame:
    """Predict-only flag of every image, decided from its signalled lifting steps."""
    cat = common.catalogue(spark, root)
    return cat.select(
        "image_id", F.col("cod.kernel").alias("kernel"), F.size(signalled_steps()).alias("n_steps"),
        predict_only().alias("predict_only"),
    )


def catalog_index_audit(spark: SparkSession, root: str) -> DataFrame:
    """Which codestreams support partial reads from their tile-part index, and why others do not."""
    return reads.index_status(common.catalogue(spark, root))


def bytes_by_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Tile-part bytes per image and resolution with subtotals."""
    return reads.bytes_by_resolution(common.catalogue(spark, root))


def level_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Shape of every component at every level of every catalogued image."""
    return _level_shapes(common.catalogue(spark, root))


def plan_reads(spark: SparkSession, root: str) -> DataFrame:
    """Byte-range read plan of every read request."""
    plans = reads.plan_reads(common.table(spark, root, "requests"), common.catalogue(spark, root))
    return plans.select(*reads.PLAN_COLUMNS)


def daily_read_volume(spark: SparkSession, root: str) -> DataFrame:
    """Planned read bytes per day and image, with bytes saved by partial reads."""
    plans = reads.plan_reads(common.table(spark, root, "requests"), common.catalogue(spark, root))
    return reads.daily_volume(plans)


def read_output_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Output shape and size of every valid read request."""
    return reads.output_shapes(common.table(spark, root, "requests"), common.catalogue(spark, root))


def validate_read_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every rule each read request breaks."""
    return req.validate_reads(common.table(spark, root, "requests"), common.catalogue(spark, root))


def validate_write_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every rule each write request breaks."""
    return req.validate_writes(common.table(spark, root, "requests"), common.catalogue(spark, root))


def resolve_write_settings(spark: SparkSession, root: str) -> DataFrame:
    """Write settings of valid write requests with defaults filled in."""
    return req.resolve_settings(common.table(spark, root, "requests"), common.catalogue(spark, root))


def progression_rank(spark: SparkSession, root: str) -> DataFrame:
    """Delivery rank of every unit under its image's progression order."""
    ranked = order.progression_rank(common.table(spark, root, "units"), common.catalogue(spark, root))
    return ranked.drop("nbytes")


def packet_order(spark: SparkSession, root: str) -> DataFrame:
    """Packets of every catalogued codestream in delivery order, derived from its header."""
    return packets.packet_order(common.catalogue(spark, root))


def divide_parts(
    spark: SparkSession, root: str, at_resolutions: bool | None = None, at_components: bool = False
) -> DataFrame:
    """Tile-parts of each image in delivery order."""
    ranked = order.progression_rank(common.table(spark, root, "units"), common.catalogue(spark, root))
    return order.divide_parts(ranked, at_resolutions, at_components)


def container_page_listing(spark: SparkSession, root: str) -> DataFrame:
    """Pages of every container file with their compression and codestream flag."""
    return order.page_listing(common.table(spark, root, "container_pages"))


def entry_at(spark: SparkSession, root: str, i: int = 0) -> DataFrame:
    """The ``i``-th codestream page of every container file."""
    return order.entry_at(common.table(spark, root, "container_pages"), i)
