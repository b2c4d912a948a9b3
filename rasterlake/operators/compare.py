"""Comparing images and decode runs: matching, error, invented values, determinism, fingerprints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rasterlake.functions.shapes import coarsest_level, shl
from rasterlake.session import spread


def decoded_positions(decoded: DataFrame) -> DataFrame:
    """Decoded rows with re-delivered copies of a (run, position) removed."""
    place = ["run_id", "c", "y", "x"]
    return spread(decoded, decoded.count(), *place).dropDuplicates(place)


def match_runs(decoded: DataFrame, clean: DataFrame) -> DataFrame:
    """Each run's decoded rows with the source value at their place: ``run_id, image_id, level, c, dv, ev``.

    Decoded rows go to the source by position, ``y << level`` and ``x << level``, so
    no sample is repeated for each run of its image.  ``ev`` is null without a source.
    Both sides have positions of one type, so the samples stay where validation has put them.
    """
    d = decoded_positions(decoded)
    got = d.select(
        "run_id", "image_id", "level", "c", F.col("v").alias("dv"),
        *(shl(F.col(axis).cast("bigint"), F.col("level")).try_cast("int").alias(axis) for axis in ("y", "x")),
    )
    return got.join(clean.withColumnRenamed("v", "ev"), ["image_id", "c", "y", "x"], "left")


def _error() -> Column:
    """Decoded less source value; the square of it may exceed 64 bits, so square it as a double."""
    return F.col("dv") - F.col("ev")


def kept_at_levels(clean: DataFrame, levels: DataFrame) -> DataFrame:
    """Clean samples on multiples of ``2^level`` for each (image_id, level) in ``levels``: ``n_expected``."""
    top = coarsest_level(F.col("y"), F.col("x"))
    counts = clean.groupBy("image_id", top.alias("top")).agg(F.count(F.lit(1)).alias("n"))
    wanted = levels.join(counts, "image_id", "left")
    return wanted.groupBy("image_id", "level").agg(
        F.coalesce(F.sum(F.when(F.col("top") >= F.col("level"), F.col("n"))), F.lit(0)).alias("n_expected")
    )


def verify(decoded: DataFrame, clean: DataFrame) -> DataFrame:
    """Per run: decoded and expected counts, missing, extra, differing, max error, MSE, lossless."""
    matched, err = F.col("ev").isNotNull(), _error()
    runs = match_runs(decoded, clean).groupBy("run_id", "image_id", "level").agg(
        F.count(F.lit(1)).alias("n_decoded"),
        F.count_if(matched).alias("matched"),
        F.count_if(~matched).alias("extra"),
        F.count_if(err != 0).alias("differing"),
        F.max(F.abs(err)).alias("max_abs_error"),
        F.avg(err.cast("double") * err.cast("double")).alias("mse"),
    )
    expected = kept_at_levels(clean, runs.select("image_id", "level").distinct())
    missing = F.col("n_expected") - F.col("matched")
    return runs.join(expected, ["image_id", "level"]).select(
        "run_id", "image_id", "level", "n_decoded", "n_expected", missing.alias("missing"), "extra", "differing",
        "max_abs_error", "mse", ((missing + F.col("extra") + F.col("differing")) == 0).alias("lossless"),
    )


def mse_by_component(decoded: DataFrame, clean: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per run and component over matched pairs: n, MSE and PSNR in dB for the image's depth."""
    m = match_runs(decoded, clean).filter(F.col("ev").isNotNull())
    err = _error().cast("double")
    agg = m.groupBy("run_id", "c", "image_id").agg(F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"))
    agg = agg.join(catalogue.select("image_id", "bit_depth"), "image_id", "left")
    peak = F.pow(F.lit(2.0), F.col("bit_depth")) - 1
    psnr = F.when((F.col("mse") > 0) & F.col("bit_depth").isNotNull(), 10 * F.log10(peak * peak / F.col("mse")))
    return agg.select("run_id", "c", "image_id", "n", "mse", psnr.alias("psnr_db"))


def error_stats(decoded: DataFrame, clean: DataFrame, bound: int = 0) -> DataFrame:
    """Per run: pairs, max absolute error over pairs, decoded min/max and rows below ``bound``."""
    return match_runs(decoded, clean).groupBy("run_id", "image_id").agg(
        F.count("ev").alias("pairs"),
        F.max(F.abs(_error())).alias("max_abs_error"),
        F.min("dv").alias("min_v"),
        F.max("dv").alias("max_v"),
        F.count_if(F.col("dv") < bound).alias("below_bound"),
    )


def new_values(decoded: DataFrame, clean: DataFrame) -> DataFrame:
    """Decoded (image, value) pairs never present in the image's clean samples, with occurrences."""
    counts = decoded.groupBy("image_id", "v").agg(F.count(F.lit(1)).alias("occurrences"))
    source = clean.select("image_id", "v").distinct()
    return counts.join(source, ["image_id", "v"], "left_anti")


def row_hash(*cols: Column) -> Column:
    """64-bit hash of a sample row."""
    return F.xxhash64(*cols)


def set_fingerprint(keys: list[str], c: Column, y: Column, x: Column, v: Column) -> list[Column]:
    """Order-free aggregates of a set of samples: count, XOR and exact sum of row hashes.

    Sum and XOR commute, so the result does not depend on row order or
    partitioning; the sum is DECIMAL so it never overflows.
    """
    h = row_hash(c, y, x, v)
    return [
        F.count(F.lit(1)).alias("n_samples"),
        F.bit_xor(h).alias("hash_xor"),
        F.sum(h.cast("decimal(38,0)")).alias("hash_sum"),
    ]


def determinism(decoded: DataFrame) -> DataFrame:
    """Per (image, level) decoded by two or more runs: runs, distinct outputs, stable."""
    d = decoded_positions(decoded)
    per_run = d.groupBy("image_id", "level", "run_id").agg(
        *set_fingerprint([], F.col("c"), F.col("y"), F.col("x"), F.col("v"))
    )
    fp = F.struct("n_samples", "hash_xor", "hash_sum")
    out = per_run.groupBy("image_id", "level").agg(
        F.count(F.lit(1)).alias("runs"), F.count_distinct(fp).alias("variants")
    )
    return out.filter(F.col("runs") >= 2).withColumn("stable", F.col("variants") == 1)


def unstable_positions(decoded: DataFrame) -> DataFrame:
    """Positions where repeated runs of one (image, level) disagree or some run lacks the position."""
    d = decoded_positions(decoded)
    runs = d.groupBy("image_id", "level").agg(F.count_distinct("run_id").alias("_runs")).filter(F.col("_runs") >= 2)
    pos = d.join(runs, ["image_id", "level"], "left_semi").groupBy("image_id", "level", "c", "y", "x").agg(
        F.count_distinct("v").alias("n_values"), F.count_distinct("run_id").alias("n_runs")
    )
    pos = pos.join(runs, ["image_id", "level"])
    return pos.filter((F.col("n_values") > 1) | (F.col("n_runs") < F.col("_runs"))).drop("_runs")


def latest_decode_at_full_size(decoded: DataFrame) -> DataFrame:
    """Level-0 decoded samples, the latest ``decoded_at`` winning per position (ties: greatest run_id)."""
    lvl0 = decoded.filter(F.col("level") == 0)
    best = lvl0.groupBy("image_id", "c", "y", "x").agg(
        F.max_by(F.col("v"), F.struct("decoded_at", "run_id")).alias("v")
    )
    return best


def compare_sets(a: DataFrame, b: DataFrame) -> DataFrame:
    """Sample-by-sample comparison of two image sets, one row per image in either."""
    keys = ["image_id", "c", "y", "x"]
    j = a.select(*keys, F.col("v").alias("va"), F.lit(1).alias("_a")).join(
        b.select(*keys, F.col("v").alias("vb"), F.lit(1).alias("_b")), keys, "full"
    )
    in_a, in_b = F.col("_a").isNotNull(), F.col("_b").isNotNull()
    agg = j.groupBy("image_id").agg(
        F.count_if(in_a).alias("in_a"),
        F.count_if(in_b).alias("in_b"),
        F.count_if(in_a & ~in_b).alias("missing"),
        F.count_if(in_b & ~in_a).alias("extra"),
        F.count_if(in_a & in_b & ~F.col("va").eqNullSafe(F.col("vb"))).alias("differing"),
        F.max(F.when(in_a, F.col("c"))).alias("ca"), F.max(F.when(in_b, F.col("c"))).alias("cb"),
        F.max(F.when(in_a, F.col("y"))).alias("ya"), F.max(F.when(in_b, F.col("y"))).alias("yb"),
        F.max(F.when(in_a, F.col("x"))).alias("xa"), F.max(F.when(in_b, F.col("x"))).alias("xb"),
    )
    same = (
        F.col("ca").eqNullSafe(F.col("cb")) & F.col("ya").eqNullSafe(F.col("yb")) & F.col("xa").eqNullSafe(F.col("xb"))
        & (F.col("in_a") > 0) & (F.col("in_b") > 0)
    )
    return agg.select(
        "image_id", "in_a", "in_b", "missing", "extra", "differing", same.alias("same_shape"),
        ((F.col("missing") + F.col("extra") + F.col("differing")) == 0).alias("equal"),
    )

