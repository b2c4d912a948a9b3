"""The current catalogue: one header row per image, the latest scan wins.

``images`` is a history of header scans (an image is scanned again when its
file moves or is rewritten).  Every job that needs an image's extent, type or
coding settings reads the current catalogue built here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pyspark.sql.utils import AnalysisException

from rasterlake.sources import versioned

IMAGE_COLUMNS = [
    "image_id", "path", "byte_offset", "height", "width", "num_components", "bit_depth",
    "is_signed", "channel_order", "image_offset", "tile_size", "tile_offset", "downsampling",
    "cod", "qstep", "header_size", "nbytes", "tile_parts", "scanned_at",
]


def signalled_steps() -> Column:
    """Lifting steps of a catalogue row; none if the header signals none."""
    return F.coalesce(F.col("cod.steps"), F.array().cast("array<struct<kind:string,coef:double>>"))


def predict_only() -> Column:
    """Whether every signalled update of a reversible kernel changes nothing, whatever the kernel's name."""
    idle = F.forall(signalled_steps(), lambda s: (s["kind"] != "update") | (s["coef"] == 0))
    return F.coalesce(F.col("cod.reversible"), F.lit(False)) & idle


def current_images(images: DataFrame) -> DataFrame:
    """Latest scan per image: all ``images`` columns, one row per ``image_id``.

    A ``row_number() = 1`` filter over scans by image, newest first: Catalyst
    prunes the columns a job does not use down to the Parquet scan, and the
    window group limit keeps only each partition's newest scan per image
    before the shuffle.  ``scanned_at`` never ties within an image.
    """
    cols = [c for c in IMAGE_COLUMNS if c in images.columns and c != "image_id"]
    newest_first = Window.partitionBy("image_id").orderBy(F.col("scanned_at").desc())
    ranked = images.withColumn("_rank", F.row_number().over(newest_first))
    return ranked.filter(F.col("_rank") == 1).select("image_id", *cols)


def with_previous_path(images: DataFrame) -> DataFrame:
    """Current catalogue plus ``levels``, ``kernel`` and ``previous_path``.

    ``previous_path`` is the path of the latest earlier scan whose path differs
    from the winning scan's path (null when the image never moved).
    """
    cols = [c for c in IMAGE_COLUMNS if c in images.columns and c != "image_id"]
    by_image = Window.partitionBy("image_id")
    ranked = images.withColumn(
        "_winner_path", F.max_by(F.col("path"), F.col("scanned_at")).over(by_image)
    )
    moved_at = F.when(F.col("path") != F.col("_winner_path"), F.col("scanned_at"))
    agg = ranked.groupBy("image_id").agg(
        F.max_by(F.struct(*cols), F.col("scanned_at")).alias("_latest"),
        F.max_by(F.col("path"), moved_at).alias("previous_path"),
    )
    return agg.select(
        "image_id",
        *[F.col(f"_latest.{c}").alias(c) for c in cols],
        F.col("_latest.cod.levels").alias("levels"),
        F.col("_latest.cod.kernel").alias("kernel"),
        "previous_path",
    )


CURRENT_CATALOG_COLUMNS = [
    "image_id", "path", "byte_offset", "height", "width", "num_components", "bit_depth",
    "is_signed", "channel_order", "levels", "kernel", "nbytes", "scanned_at", "previous_path",
]


def current_catalog_report(images: DataFrame) -> DataFrame:
    """The current catalogue in its reporting columns (see :data:`CURRENT_CATALOG_COLUMNS`)."""
    return with_previous_path(images).select(*CURRENT_CATALOG_COLUMNS)


def upsert_current_catalog(spark: SparkSession, scans: DataFrame, root: str) -> DataFrame:
    """Merge ``scans`` into the catalogue kept under ``root``.

    * ``<root>/history``: append-only scan history; a scan already present
      (same ``image_id`` and ``scanned_at``) is not appended again, so replaying
      the same scans changes nothing.
    * ``<root>/current``: a versioned folder rebuilt from the history, one row
      per image with the latest ``scanned_at`` (an older scan never replaces a
      newer one, whatever order the scans come in).

    Returns the new current catalogue.
    """
    history_root = f"{root.rstrip('/')}/history"
    current_root = f"{root.rstrip('/')}/current"
    scans = scans.select(*[c for c in IMAGE_COLUMNS if c in scans.columns]).dropDuplicates(
        ["image_id", "scanned_at"]
    )
    try:
        history = spark.read.schema(scans.schema).parquet(history_root)
        fresh = scans.join(history.select("image_id", "scanned_at"), ["image_id", "scanned_at"], "left_anti")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        fresh = scans  # no history yet
    fresh.write.mode("append").parquet(history_root)
    history = spark.read.schema(scans.schema).parquet(history_root)
    current = with_previous_path(history)
    version = versioned.new_version()
    versioned.write_version(current, current_root, version)
    versioned.commit(spark, current_root, version)
    return versioned.read_latest(spark, current_root)


def read_current_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The committed current catalogue kept under ``root`` by :func:`upsert_current_catalog`."""
    return versioned.read_latest(spark, f"{root.rstrip('/')}/current")
