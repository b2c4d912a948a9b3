"""Archive reports over clean samples, decode runs and stored coefficients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rasterlake.jobs import common
from rasterlake.operators import compare, numeric, stats
from rasterlake.operators.raster import assign_tiles as tile_stats, extent_sizes
from rasterlake.session import fresh_path
from rasterlake.sources import ingest, versioned


# --- samples ---------------------------------------------------------------

def ingest_samples(spark: SparkSession, root: str) -> DataFrame:
    """Publish the clean samples and the quarantine of bad rows, and read the clean ones."""
    out = fresh_path(spark, "ingest")
    ingest.ingest(common.table(spark, root, "samples"), common.catalogue(spark, root), out)
    return versioned.read_published(spark, out, "samples")


def ingest_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered image: rows in, exact repeats, rejections per reason, kept and missing positions."""
    cat = common.catalogue(spark, root)
    return ingest.quality_report(common.table(spark, root, "samples"), cat, extent_sizes(cat))


def image_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Value statistics per image and component over clean samples."""
    cat = common.catalogue(spark, root)
    return stats.image_statistics(common.clean(spark, root, cat), cat)


def image_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    """Order-free content fingerprint of every delivered image (its set of distinct sample rows)."""
    rows = common.table(spark, root, "samples").dropDuplicates()
    return rows.groupBy("image_id").agg(
        *compare.set_fingerprint([], F.col("c"), F.col("y"), F.col("x"), F.col("v"))
    )


def assign_tiles(spark: SparkSession, root: str) -> DataFrame:
    """Per-tile sample statistics on each image's tile grid."""
    cat = common.catalogue(spark, root)
    return tile_stats(common.clean(spark, root, cat), cat)


def _color_images(cat: DataFrame) -> DataFrame:
    no_subsampling = F.forall(
        F.coalesce(F.col("downsampling"), F.array().cast("array<struct<dx:int,dy:int>>")),
        lambda d: (F.coalesce(d["dx"], F.lit(1)) == 1) & (F.coalesce(d["dy"], F.lit(1)) == 1),
    )
    return cat.filter((F.col("num_components") >= 3) & no_subsampling)


def _color_raster(spark: SparkSession, root: str) -> DataFrame:
    cat = _color_images(common.catalogue(spark, root))
    return common.image_raster(spark, root, partition_by=("image_id", "y"), cat=cat)


def color_transform_forward(spark: SparkSession, root: str) -> DataFrame:
    """Reversible colour transform of components 0..2 of every image with three or more components."""
    return numeric.color_transform_forward(_color_raster(spark, root))


def color_transform_inverse(spark: SparkSession, root: str) -> DataFrame:
    """Inverse reversible colour transform of the forward transform; gives the raster back."""
    return numeric.color_transform_inverse(numeric.color_transform_forward(_color_raster(spark, root)))


def color_transform_irreversible(spark: SparkSession, root: str) -> DataFrame:
    """Irreversible colour transform of components 0..2 to Y, Cb, Cr."""
    return numeric.color_transform_irreversible(_color_raster(spark, root))


# --- decode runs -----------------------------------------------------------

def _decoded(spark: SparkSession, root: str) -> DataFrame:
    return common.table(spark, root, "decoded")


def verify_decodes(spark: SparkSession, root: str) -> DataFrame:
    """Every decode run against its source at the run's level."""
    return compare.verify(_decoded(spark, root), common.clean(spark, root))


def determinism_audit(spark: SparkSession, root: str) -> DataFrame:
    """Images whose repeated decode runs at one level produced different outputs."""
    return compare.determinism(_decoded(spark, root))


def unstable_images(spark: SparkSession, root: str) -> DataFrame:
    """Positions where repeated decode runs disagree."""
    return compare.unstable_positions(_decoded(spark, root))


def image_mse(spark: SparkSession, root: str) -> DataFrame:
    """MSE and PSNR per run and component against the source at the run's level."""
    cat = common.catalogue(spark, root)
    return compare.mse_by_component(_decoded(spark, root), common.clean(spark, root, cat), cat)


def error_stats(spark: SparkSession, root: str, bound: int = 0) -> DataFrame:
    """Max absolute error, value range and rows below ``bound`` per decode run."""
    return compare.error_stats(_decoded(spark, root), common.clean(spark, root), bound)


def new_values(spark: SparkSession, root: str) -> DataFrame:
    """Values a decode produced that never occur in the image's clean samples."""
    return compare.new_values(_decoded(spark, root), common.clean(spark, root))


def compare_images(spark: SparkSession, root: str) -> DataFrame:
    """Clean samples against the latest full-size decode of each position, per image."""
    return compare.compare_sets(common.clean(spark, root), compare.latest_decode_at_full_size(_decoded(spark, root)))


def _decoded_cols(df: DataFrame) -> DataFrame:
    return df.select("run_id", "image_id", "level", "c", "y", "x", "v")


def clip_to_dtype(spark: SparkSession, root: str) -> DataFrame:
    """Decoded values clipped into each image's type range."""
    return _decoded_cols(numeric.clip_to_dtype(_decoded_cols(_decoded(spark, root)), common.catalogue(spark, root)))


def wrap_to_dtype(spark: SparkSession, root: str) -> DataFrame:
    """Decoded values narrowed to each image's storage word by two's-complement wrap-around."""
    return _decoded_cols(numeric.wrap_to_dtype(_decoded_cols(_decoded(spark, root)), common.catalogue(spark, root)))


def range_audit(spark: SparkSession, root: str) -> DataFrame:
    """Decoded values outside the type range per image and level, before clipping."""
    return numeric.range_audit(_decoded(spark, root), common.catalogue(spark, root))


# --- stored coefficients ---------------------------------------------------

def band_stats(spark: SparkSession, root: str) -> DataFrame:
    """Sparsity, entropy and energy per kernel, detail level and band."""
    return stats.band_stats(common.table(spark, root, "coeffs"), common.catalogue(spark, root))


def block_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per code-block profile of stored coefficients."""
    cat = common.catalogue(spark, root)
    return stats.block_profile(common.table(spark, root, "coeffs"), cat)


COEFF_KEYS = ["image_id", "c", "detail_level", "band", "v_idx", "u_idx"]
DEFAULT_STEP = 4.0


def quantize_coeffs(spark: SparkSession, root: str, step: float = DEFAULT_STEP) -> DataFrame:
    """Dead-zone quantisation indices of the stored coefficients for one step size."""
    if step <= 0:
        raise ValueError("step must be > 0")
    co = common.table(spark, root, "coeffs").dropDuplicates(COEFF_KEYS)
    return co.select(*COEFF_KEYS, numeric.quantize_index(F.col("q"), step).alias("q_index"))


def dequantize_coeffs(spark: SparkSession, root: str, step: float = DEFAULT_STEP) -> DataFrame:
    """Midpoint reconstruction of the quantisation indices of :func:`quantize_coeffs`."""
    q = quantize_coeffs(spark, root, step)
    return q.select(*COEFF_KEYS, numeric.dequantize_value(F.col("q_index"), step).alias("value"))
