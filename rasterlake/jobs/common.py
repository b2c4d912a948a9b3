"""Inputs shared by the jobs: tables, the current catalogue, clean samples and rasters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rasterlake.operators import lifting
from rasterlake.operators.raster import raster
from rasterlake.session import per_image, store
from rasterlake.sources.catalog import current_images
from rasterlake.sources.ingest import clean_samples
from rasterlake.sources.tables import read_table


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Current catalogue: the latest scan of every image."""
    return current_images(table(spark, root, "images"))


def clean(spark: SparkSession, root: str, cat: DataFrame | None = None) -> DataFrame:
    """Clean samples (validated against the current catalogue)."""
    cat = catalogue(spark, root) if cat is None else cat
    return clean_samples(table(spark, root, "samples"), cat)


def image_info(cat: DataFrame) -> DataFrame:
    """Per image: levels, kernel (and its code) and the type and extent fields."""
    return cat.select(
        "image_id",
        F.col("cod.levels").alias("levels"),
        F.col("cod.kernel").alias("kernel"),
        lifting.kernel_code(F.col("cod.kernel")).alias("kcode"),
        "bit_depth", "is_signed", "height", "width", "num_components", "downsampling",
    )


def image_raster(
    spark: SparkSession,
    root: str,
    partition_by: tuple[str, ...] = ("image_id", "c", "y"),
    cat: DataFrame | None = None,
    reach: int | None = None,
) -> DataFrame:
    """Zero-filled raster of every current-catalogue image with at least one clean sample.

    With ``reach`` it comes in blocks that can be lifted where they lie.
    """
    cat = catalogue(spark, root) if cat is None else cat
    return raster(clean(spark, root, cat), cat, partition_by, reach=reach)


def stored_raster(
    spark: SparkSession, root: str, info: DataFrame, carry: tuple[str, ...] = ("kcode", "levels")
) -> DataFrame:
    """Zero-filled raster of the images in ``info`` with its columns ``carry``, written once.

    Decomposing reads it again, and so do the jobs that compare with it.  The clean samples
    are written before, since filling gaps reads them twice.  Rows lie in order, which makes
    them several times smaller wherever they are written or shuffled.
    """
    rows = clean(spark, root).join(per_image(info.select("image_id")), "image_id", "left_semi")
    dense = raster(store(rows, "clean"), info, carry=carry)
    return store(dense.sortWithinPartitions("image_id", "c", "y", "x"), "raster")


def max_levels(info: DataFrame) -> int:
    """Deepest level count among the images (a one-row driver-side result)."""
    row = info.agg(F.max("levels").alias("m")).first()
    return int(row["m"] or 0) if row is not None else 0
