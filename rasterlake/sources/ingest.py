"""Validating raw sample deliveries against the current catalogue.

Every distinct delivered row gets at most one rejection reason, in this order:
``no_catalogue`` (image unknown), ``null_value``, ``outside_extent`` (component,
row or column outside the component's extent), ``out_of_range`` (value outside
the image's data type), ``conflicting`` (its position was delivered with two or
more distinct values).  Identical rows count once.  The clean table holds one
row per position with a good value; missing positions stay missing.

Plan shape: the catalogue (one row per image) is joined first, then one shuffle by
position ``(image_id, c, y, x)`` serves the distinct-row aggregate and the
per-position value count.  A hot image spreads over its positions, so no task
holds a whole image.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rasterlake.functions.dtype import dtype_hi, dtype_lo
from rasterlake.functions.shapes import ceil_div
from rasterlake.session import per_image, spread, store
from rasterlake.sources import versioned

POSITION = ["image_id", "c", "y", "x"]
REASONS = ["no_catalogue", "null_value", "outside_extent", "out_of_range", "conflicting"]


def component_factor(downsampling: Column, c: Column, axis: str) -> Column:
    """Subsampling factor of component ``c`` along ``axis`` ('dx' or 'dy'); 1 when not given."""
    return F.coalesce(F.get(downsampling, c).getField(axis), F.lit(1))


def component_height(c: Column | None = None) -> Column:
    """``ceil(height / dy)`` of component ``c``."""
    c = F.col("c") if c is None else c
    dy = component_factor(F.col("downsampling"), c, "dy")
    return ceil_div(F.col("height").cast("bigint"), dy.cast("bigint")).cast("int")


def component_width(c: Column | None = None) -> Column:
    """``ceil(width / dx)`` of component ``c``."""
    c = F.col("c") if c is None else c
    dx = component_factor(F.col("downsampling"), c, "dx")
    return ceil_div(F.col("width").cast("bigint"), dx.cast("bigint")).cast("int")


def catalogue_limits(catalogue: DataFrame) -> DataFrame:
    """The catalogue columns validation needs, one row per image."""
    return catalogue.select(
        "image_id", "num_components", "height", "width", "downsampling", "bit_depth", "is_signed",
        F.lit(True).alias("_known"),
    )


def _outside() -> Column:
    """Whether a row lies outside its component's extent, or its component outside the image."""
    return (
        (F.col("c") < 0)
        | (F.col("c") >= F.col("num_components"))
        | (F.col("y") < 0)
        | (F.col("y") >= component_height())
        | (F.col("x") < 0)
        | (F.col("x") >= component_width())
    )


def _out_of_range() -> Column:
    return (F.col("v") < dtype_lo(F.col("bit_depth"), F.col("is_signed"))) | (
        F.col("v") > dtype_hi(F.col("bit_depth"), F.col("is_signed"))
    )


def classify_rows(samples: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Distinct delivered rows with ``copies`` and their rejection ``reason`` (null when good)."""
    # The catalogue meets the samples before these are dealt out by position, so
    # that whatever follows starts from positions and never from whole images.
    rows = samples.select(*POSITION, "v").join(per_image(catalogue_limits(catalogue)), "image_id", "left")
    own_reason = (
        F.when(F.col("_known").isNull(), F.lit("no_catalogue"))
        .when(F.col("v").isNull(), F.lit("null_value"))
        .when(_outside(), F.lit("outside_extent"))
        .when(_out_of_range(), F.lit("out_of_range"))
    )
    distinct = (
        spread(rows.select(*POSITION, "v", own_reason.alias("reason")), samples.count(), *POSITION)
        .groupBy(*POSITION, "v", "reason")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    n_values = F.count("v").over(Window.partitionBy(*POSITION))
    conflicting = F.when(n_values > 1, F.lit("conflicting"))
    return distinct.select(*POSITION, "v", "copies", F.coalesce("reason", conflicting).alias("reason"))


def clean_samples(samples: DataFrame, catalogue: DataFrame) -> DataFrame:
    """One row per position with a good value: ``image_id, c, y, x, v``.

    These are the rows of :func:`classify_rows` without a reason, found from the least and the
    greatest value of each position.  Values out of range are among them: they conflict too.
    """
    rows = samples.select(*POSITION, "v").join(per_image(catalogue_limits(catalogue)), "image_id")
    in_place = rows.filter(F.col("v").isNotNull() & ~F.coalesce(_outside(), F.lit(False))).select(
        *POSITION, "v", F.coalesce(_out_of_range(), F.lit(False)).alias("_bad")
    )
    positions = spread(in_place, samples.count(), *POSITION).groupBy(*POSITION).agg(
        F.min("v").alias("v"), F.max("v").alias("_most"), F.max("_bad").alias("_bad")
    )
    return positions.filter((F.col("v") == F.col("_most")) & ~F.col("_bad")).select(*POSITION, "v")


def quarantine(samples: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Rejected distinct rows with their reason and how often each was delivered."""
    return classify_rows(samples, catalogue).filter(F.col("reason").isNotNull())


def quality_report(samples: DataFrame, catalogue: DataFrame, extents: DataFrame) -> DataFrame:
    """Per delivered image: rows in, exact repeats, rejections per reason, kept and missing positions.

    ``extents`` holds ``image_id, positions`` (the extent size of every
    catalogued image) so that ``missing = positions - kept``.
    """
    rows = classify_rows(samples, catalogue)
    counts = [F.sum("copies").alias("delivered"), F.sum(F.col("copies") - 1).alias("exact_repeats")]
    counts += [F.count_if(F.col("reason") == r).alias(r) for r in REASONS]
    counts.append(F.count_if(F.col("reason").isNull()).alias("kept"))
    report = rows.groupBy("image_id").agg(*counts)
    report = report.join(extents, "image_id", "left")
    return report.select(
        "image_id", "delivered", "exact_repeats", *REASONS, "kept",
        (F.col("positions") - F.col("kept")).alias("missing"),
    )


def ingest(samples: DataFrame, catalogue: DataFrame, out_root: str) -> dict[str, int]:
    """Publish the tables ``samples`` (clean) and ``quarantine`` under ``out_root``; return row counts.

    A rerun publishes a new version that replaces the previous one for readers, so
    rerunning on the same input gives the same tables.  The classified rows are
    written once and both tables are taken from them.
    """
    rows = store(classify_rows(samples, catalogue), "classified")
    stats = rows.agg(
        F.sum("copies").alias("rows_in"),
        F.count_if(F.col("reason").isNull()).alias("rows_kept"),
        F.sum(F.when(F.col("reason").isNotNull(), F.col("copies")).otherwise(0)).alias("rows_quarantined"),
        F.sum(F.when(F.col("reason").isNull(), F.col("copies") - 1).otherwise(0)).alias("repeats_dropped"),
    ).first()
    facts = {k: int(v or 0) for k, v in stats.asDict().items()}
    good = rows.filter(F.col("reason").isNull()).select(*POSITION, "v")
    bad = rows.filter(F.col("reason").isNotNull())
    versioned.publish(samples.sparkSession, out_root, {"samples": good, "quarantine": bad}, **facts)
    return facts
