"""Wavelet jobs: band energy, 1-D lifting along rows, decomposition, the pyramid
store and reconstruction, with the audits that check their laws."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rasterlake.functions.shapes import ceil_shift, coarsest_level, pow2
from rasterlake.jobs import common
from rasterlake.operators import lifting, pyramid
from rasterlake.operators.numeric import dequantize_value, quantize_index
from rasterlake.operators.raster import BLOCK, POSITION, subsample
from rasterlake.operators.signalled import detail_by_kernel
from rasterlake.operators.stats import context_bits, entropy
from rasterlake.plans import requests as req
from rasterlake.session import fresh_path, join_samples, per_image, spread, store
from rasterlake.sources import pyramid_store, versioned
from rasterlake.sources.catalog import predict_only
from rasterlake.sources.codestreams import reversible_segments


def _band_sums(bands: DataFrame, keys: list[str], q: str) -> DataFrame:
    whole = F.col(q).cast("bigint").cast("decimal(38,0)")
    return bands.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(whole * whole).cast("decimal(38,0)").alias("energy"),
        F.count_if(F.col(q) != 0).alias("nonzero"),
    )


def band_energy(spark: SparkSession, root: str) -> DataFrame:
    """Energy, size and non-zero count of each band of a one-level 5/3 decomposition per image."""
    blocks = common.image_raster(spark, root, reach=lifting.REACH["rev53"]).select(
        *BLOCK, "y", "x", F.col("v").cast("double").alias("w"),
        F.lit(lifting.KERNEL_CODES["rev53"]).alias("kcode"), F.lit(1).alias("levels"),
    )
    return _band_sums(pyramid.forward_level(blocks, ["rev53"]), ["image_id", "c", "band"], "w")


def rev53_band_energy_by_level(spark: SparkSession, root: str) -> DataFrame:
    """Energy of every band over all levels of a 5/3 decomposition of every image."""
    info = common.image_info(common.catalogue(spark, root)).withColumn("kcode", F.lit(lifting.KERNEL_CODES["rev53"]))
    coeffs = pyramid.decompose(common.stored_raster(spark, root, info), common.max_levels(info), ["rev53"])
    return _band_sums(coeffs, ["image_id", "c", "detail_level", "band"], "q")


def _row_lines(spark: SparkSession, root: str, kernel: str) -> DataFrame:
    r = common.image_raster(spark, root, partition_by=("image_id", "c", "y"))
    return r.select("image_id", "c", "y", "x", F.col("v").cast("double").alias("w"),
                    F.lit(lifting.KERNEL_CODES[kernel]).alias("kcode"))


def dwt1d(spark: SparkSession, root: str, kernel: str) -> DataFrame:
    """One forward lifting step along every raster row: ``image_id, c, y, band, k, value``."""
    lines = lifting.forward(_row_lines(spark, root, kernel), ["image_id", "c", "y"], "x", kernels=[kernel])
    value = F.col("w") if kernel == "irv97" else F.col("w").cast("bigint")
    out = lifting.split_bands(lines, "x")
    return out.select("image_id", "c", "y", "band", "k", value.alias("value"))


def dwt1d_rev53(spark: SparkSession, root: str) -> DataFrame:
    """Reversible 5/3 step along every row."""
    return dwt1d(spark, root, "rev53")


def dwt1d_rev13(spark: SparkSession, root: str) -> DataFrame:
    """Predict-only step (odd samples predicted from the mean of both neighbours) along every row."""
    return dwt1d(spark, root, "rev13")


def dwt1d_rev12(spark: SparkSession, root: str) -> DataFrame:
    """Predict-only step (odd samples minus the preceding even sample) along every row."""
    return dwt1d(spark, root, "rev12")


def dwt1d_irv97(spark: SparkSession, root: str) -> DataFrame:
    """Irreversible 9/7 step along every row, as floating-point coefficients."""
    return dwt1d(spark, root, "irv97")


def idwt1d(spark: SparkSession, root: str, kernel: str = "rev53") -> DataFrame:
    """Rebuild every row from its one-level L/H coefficients; equals the raster for all kernels."""
    coeffs = dwt1d(spark, root, kernel)
    rows = coeffs.select(
        "image_id", "c", "y", lifting.interleave(F.col("band"), F.col("k")).alias("x"),
        F.col("value").cast("double").alias("w"), F.lit(lifting.KERNEL_CODES[kernel]).alias("kcode"),
    )
    rebuilt = lifting.inverse(rows, ["image_id", "c", "y"], "x", kernels=[kernel])
    return rebuilt.select("image_id", "c", "y", "x", F.round("w", 0).cast("bigint").alias("v"))


def decompose(spark: SparkSession, root: str, kernel: str = "rev53", levels: int = 5) -> DataFrame:
    """All rasters decomposed with one kernel and level count: one row per coefficient."""
    info = common.image_info(common.catalogue(spark, root)).withColumns(
        {"kcode": F.lit(lifting.KERNEL_CODES[kernel]), "levels": F.lit(levels)}
    )
    return pyramid.decompose(common.stored_raster(spark, root, info), levels, [kernel]).drop("kcode")


def _valid_settings(info: DataFrame) -> DataFrame:
    """Images whose kernel and level count a write accepts (known kernel, 0..32 levels)."""
    return info.filter(F.col("kcode").isNotNull() & F.col("levels").between(0, 32))


def write_pyramid(spark: SparkSession, root: str) -> DataFrame:
    """Store the pyramid of every catalogued image, with its own kernel and level count, and read it."""
    path = fresh_path(spark, "pyramid")
    build_pyramid_store(spark, root, path)
    return pyramid_store.store_coeffs(spark, path).drop("kcode")


def build_pyramid_store(spark: SparkSession, root: str, path: str) -> str:
    """Decompose every catalogued image and store it under ``path``; returns the committed version.

    Write settings are validated first: images whose kernel or level count a
    writer rejects are listed in the store's ``rejected`` table instead.
    """
    every = common.image_info(common.catalogue(spark, root))
    info = _valid_settings(every)
    raster = common.stored_raster(spark, root, info)
    rejected = every.join(info.select("image_id"), "image_id", "left_anti")
    return pyramid_store.write_pyramid(spark, raster, info, path, rejected)


def read_pyramid(spark: SparkSession, root: str, level: int = 0) -> DataFrame:
    """Images rebuilt at resolution ``level`` from a pyramid store that is filled from the coefficient table.

    Only the detail levels above ``level`` are staged and read.
    """
    if level < 0:
        raise ValueError(f"level must be >= 0, got {level}")
    path = fresh_path(spark, "pyramid")
    coeffs = common.table(spark, root, "coeffs").filter(F.col("detail_level") > level)
    pyramid_store.import_coeffs(spark, coeffs, common.image_info(common.catalogue(spark, root)), path)
    return pyramid_store.read_pyramid(spark, path, level)


def read_region(
    spark: SparkSession, root: str, level: int = 0, top: int = 16, left: int = 16, height: int = 32, width: int = 32
) -> DataFrame:
    """One window of every stored image at resolution ``level``, as a viewer shows it.

    Positions are those in the whole reduced image.  Only coefficients that the window
    depends on leave the scan.
    """
    window = pyramid.Span.window(top, left, height, width)
    info = common.image_info(common.catalogue(spark, root))
    rebuilt = pyramid.reconstruct(
        common.table(spark, root, "coeffs"), info, level, zero_below=level,
        kernels=pyramid_store.kernels_of(info), window=window,
    )
    return pyramid_store.to_samples(rebuilt, info)


def reconstruct_level(spark: SparkSession, root: str, level: int = 0) -> DataFrame:
    """Images rebuilt at ``level`` straight from the coefficient table (no store)."""
    info = common.image_info(common.catalogue(spark, root))
    coeffs = common.table(spark, root, "coeffs")
    rebuilt = pyramid.reconstruct(coeffs, info, level)
    return pyramid_store.to_samples(rebuilt, info)


def reconstruct_skip_data(spark: SparkSession, root: str, skip_data: int = 1, skip_recon: int = 0) -> DataFrame:
    """Preview: the finest ``skip_data`` detail levels treated as zero, output at level ``skip_recon``."""
    if skip_recon < 0 or skip_recon > skip_data:
        raise ValueError("need 0 <= skip_recon <= skip_data")
    info = common.image_info(common.catalogue(spark, root))
    coeffs = common.table(spark, root, "coeffs")
    rebuilt = pyramid.reconstruct(coeffs, info, skip_recon, zero_below=skip_data)
    return pyramid_store.to_samples(rebuilt, info)


def lossless_audit(spark: SparkSession, root: str) -> DataFrame:
    """Decompose and rebuild every reversible-kernel image; ``differing`` must be 0."""
    cat = common.catalogue(spark, root)
    info = common.image_info(cat).filter(F.col("kernel").isin(*lifting.REVERSIBLE) & F.col("levels").between(0, 32))
    r = common.stored_raster(spark, root, info)
    coeffs = pyramid.decompose(r, common.max_levels(info), lifting.REVERSIBLE)
    rebuilt = pyramid.reconstruct(coeffs, info, 0, kernels=lifting.REVERSIBLE, dense=True)
    cmp = join_samples(
        r.select(*POSITION, "v"), rebuilt.select(*POSITION, F.col("w").cast("bigint").alias("w")), r.count(), POSITION, "left"
    )
    per_image = cmp.groupBy("image_id").agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.count_if(~F.col("v").eqNullSafe(F.col("w"))).alias("differing"),
    )
    return per_image.join(info.select("image_id", "kernel", "levels"), "image_id").select(
        "image_id", "kernel", "levels", "n_samples", "differing"
    )


def predict_only_subsample_check(spark: SparkSession, root: str) -> DataFrame:
    """Every reduced level of a predict-only image must equal the exact subsample and add no values.

    One inverse pass from the deepest level yields every reduced level; each
    is compared with the raster's samples on multiples of ``2^r``.
    """
    cat = common.catalogue(spark, root).filter(predict_only())
    info = _valid_settings(common.image_info(cat))
    r = common.stored_raster(spark, root, info)
    kernels = lifting.KERNELS
    coeffs = pyramid.decompose(r, common.max_levels(info), kernels)
    rebuilt = pyramid.reconstruct_levels(coeffs, info, kernels=kernels, dense=True)
    rebuilt = pyramid_store.to_samples_with_level(rebuilt, info)
    # Raster samples kept at level l: y and x both multiples of 2^l.
    top = F.least(coarsest_level(F.col("y"), F.col("x")), F.col("levels"))
    # sequence(1, 0) would count down, so samples kept at no reduced level get an empty list.
    kept_levels = F.when(top >= 1, F.sequence(F.lit(1), top)).otherwise(F.array().cast("array<int>"))
    expected = r.select("image_id", "c", "y", "x", "v", F.explode(kept_levels).alias("level"))
    expected = expected.select(
        "image_id", "level", "c",
        F.call_function("shiftright", F.col("y"), F.col("level")).alias("y"),
        F.call_function("shiftright", F.col("x"), F.col("level")).alias("x"),
        F.col("v").alias("ev"),
    )
    both = expected.join(rebuilt.filter(F.col("level") >= 1), ["image_id", "level", "c", "y", "x"], "full")
    differing = both.groupBy("image_id", "level").agg(
        F.count_if(~F.col("ev").eqNullSafe(F.col("v"))).alias("differing")
    )
    source_values = r.select("image_id", "v").distinct()
    invented = (
        rebuilt.filter(F.col("level") >= 1).select("image_id", "level", "v").distinct()
        .join(source_values, ["image_id", "v"], "left_anti")
        .groupBy("image_id", "level").agg(F.count(F.lit(1)).alias("new_values"))
    )
    levels = cat.select(
        "image_id", "height", "width", "num_components",
        F.explode(F.sequence(F.lit(1), F.greatest(F.col("cod.levels"), F.lit(1)))).alias("level"),
        F.col("cod.levels").alias("n"),
    ).filter(F.col("level") <= F.col("n")).join(info.select("image_id"), "image_id", "left_semi")
    levels = levels.join(r.select("image_id").distinct(), "image_id", "left_semi")
    n_samples = (
        ceil_shift(F.col("height"), F.col("level")).cast("bigint")
        * ceil_shift(F.col("width"), F.col("level"))
        * F.col("num_components")
    )
    out = levels.select("image_id", "level", n_samples.alias("n_samples"))
    out = out.join(differing, ["image_id", "level"], "left").join(invented, ["image_id", "level"], "left")
    return out.select(
        "image_id", "level", "n_samples",
        F.coalesce("differing", F.lit(0)).cast("bigint").alias("differing"),
        F.coalesce("new_values", F.lit(0)).cast("bigint").alias("new_values"),
    )


def _detail_stats(coeffs: DataFrame, suffix: str) -> DataFrame:
    counts = coeffs.filter(F.col("band") != "LL").groupBy("image_id", "q").agg(F.count(F.lit(1)).alias("cnt"))
    return counts.groupBy("image_id").agg(
        F.sum(F.when(F.col("q") != 0, F.col("cnt")).otherwise(0)).alias(f"nz_{suffix}"),
        entropy(F.col("cnt")).alias(f"entropy_{suffix}"),
    )


def kernel_sparsity_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Non-zero detail coefficients and detail entropy of rev12 against rev13, per image."""
    cat = common.catalogue(spark, root)
    info = common.image_info(cat).filter(F.col("levels").between(0, 32))
    r = common.stored_raster(spark, root, info, carry=("levels",))
    n = common.max_levels(info)
    stats = {}
    for kernel in ("rev12", "rev13"):
        rk = r.withColumn("kcode", F.lit(lifting.KERNEL_CODES[kernel]))
        stats[kernel] = _detail_stats(pyramid.decompose(rk, n, [kernel]), kernel)
    images = r.select("image_id").distinct()
    out = images.join(stats["rev12"], "image_id", "left").join(stats["rev13"], "image_id", "left")
    nz12 = F.coalesce("nz_rev12", F.lit(0)).cast("bigint")
    nz13 = F.coalesce("nz_rev13", F.lit(0)).cast("bigint")
    return out.select(
        "image_id", nz12.alias("nz_rev12"), nz13.alias("nz_rev13"),
        F.coalesce("entropy_rev12", F.lit(0.0)).alias("entropy_rev12"),
        F.coalesce("entropy_rev13", F.lit(0.0)).alias("entropy_rev13"),
        F.when(nz13 != 0, nz12 / nz13).alias("ratio"),
    )


def recommend_kernel(spark: SparkSession, root: str) -> DataFrame:
    """Estimated coded size of every image with each reversible kernel, and which is the smallest."""
    info = common.image_info(common.catalogue(spark, root)).filter(F.col("levels").between(0, 32))
    raster = common.stored_raster(spark, root, info, carry=("levels",))
    # Every kernel gets components of its own, numbered c * kernels + kernel, and all are split together.
    kernels = lifting.REVERSIBLE
    n, numbers = len(kernels), F.array(*(F.lit(lifting.KERNEL_CODES[k]) for k in kernels))
    each = raster.select("*", F.posexplode(numbers).alias("_kernel", "kcode")).withColumn("c", F.col("c") * n + F.col("_kernel"))
    coeffs = pyramid.decompose(each.drop("_kernel"), common.max_levels(info), kernels)
    kernel = F.get(F.array(*map(F.lit, kernels)), F.pmod("c", F.lit(n)))
    sizes = context_bits(coeffs).groupBy("image_id", kernel.alias("kernel")).agg(F.sum("bits").alias("bits"))
    least = F.min("bits").over(Window.partitionBy("image_id"))
    return sizes.withColumn("best", F.col("bits") <= least * (1 + 1e-6))


def compare_file_kernels(spark: SparkSession, root: str) -> DataFrame:
    """Detail that each reversible kernel described in a codestream header leaves in the archive's images."""
    segments = store(reversible_segments(common.table(spark, root, "kernel_headers")), "segments")
    lines = common.image_raster(spark, root, ("image_id", "c", "y")).groupBy("image_id", "c", "y").agg(
        F.sort_array(F.collect_list(F.struct("x", "v"))).alias("line")
    )
    measured = detail_by_kernel(lines.select(F.col("line.v").alias("values")), segments)
    return segments.join(measured, "segment").select("path", "details", "nonzero", "sum_abs")


TILE = ["image_id", "level", "c", "ty", "tx"]


def export_viewer_tiles(spark: SparkSession, root: str, size: int = 256) -> DataFrame:
    """Publish every level of every image in tiles of ``size`` by ``size`` samples, and read them.

    Decomposing passes through all reduced levels, so none has to be rebuilt.
    """
    if size < 1:
        raise ValueError(f"tiles need a size of at least 1, got {size}")
    info = _valid_settings(common.image_info(common.catalogue(spark, root)))
    raster, coeffs = common.stored_raster(spark, root, info), fresh_path(spark, "coeffs")
    pyramid.decompose(raster, common.max_levels(info), path=coeffs)
    whole = raster.select("image_id", F.lit(0).alias("level"), "c", "y", "x", F.col("v").cast("double").alias("w"))
    samples = pyramid_store.to_samples_with_level(whole.unionByName(pyramid.read_low_bands(spark, coeffs)), info)
    tile = [F.floor(F.col(axis) / size).cast("int").alias(name) for axis, name in (("y", "ty"), ("x", "tx"))]
    # All levels together have about a third more samples than the raster.
    samples = spread(samples.select("*", *tile), raster.count() * 4 // 3, *TILE)
    tiles = samples.groupBy(*TILE).agg(
        (F.max("y") - F.min("y") + 1).alias("height"), (F.max("x") - F.min("x") + 1).alias("width"),
        F.sort_array(F.collect_list(F.struct("y", "x", "v"))).alias("_rows"),
    )
    path = fresh_path(spark, "tiles")
    versioned.publish(spark, path, {"tiles": tiles.withColumn("values", F.col("_rows.v")).drop("_rows")})
    return versioned.read_published(spark, path, "tiles")


def irv97_roundtrip_error(spark: SparkSession, root: str) -> DataFrame:
    """Float error of a 9/7 decomposition and rebuild per image, before and after rounding."""
    cat = common.catalogue(spark, root)
    info = common.image_info(cat).filter(F.col("levels").between(0, 32)).withColumn(
        "kcode", F.lit(lifting.KERNEL_CODES["irv97"])
    )
    r = common.stored_raster(spark, root, info)
    coeffs = pyramid.decompose(r, common.max_levels(info), ["irv97"])
    rebuilt = pyramid.reconstruct(coeffs, info, 0, kernels=["irv97"], dense=True)
    cmp = join_samples(r.select(*POSITION, "v"), rebuilt, r.count(), POSITION, "left")
    return cmp.groupBy("image_id").agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.max(F.abs(F.col("w") - F.col("v"))).alias("max_abs_error"),
        F.count_if(~F.col("v").eqNullSafe(F.round("w", 0).cast("bigint"))).alias("differing"),
    )


DEFAULT_STEPS = (0.001, 0.002, 0.005, 0.01, 0.05)


def qstep_sweep(spark: SparkSession, root: str, steps: tuple[float, ...] = DEFAULT_STEPS) -> DataFrame:
    """Error of 9/7 images after quantising every coefficient with each step, and whether it rises."""
    cat = common.catalogue(spark, root).filter(F.col("cod.kernel") == "irv97")
    info = common.image_info(cat).filter(F.col("levels").between(0, 32))
    scale = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("bit_depth")).cast("double")
    r = common.stored_raster(spark, root, info, carry=("kcode", "levels", "bit_depth"))
    r = r.withColumn("v", F.col("v") / scale)
    coeffs = pyramid.decompose(r, common.max_levels(info), ["irv97"])
    # Every step gets components of its own, numbered c * steps + step, and all are rebuilt together.
    n_steps = len(steps)
    step_list = F.array(*[F.lit(float(s)) for s in steps])
    sweep = coeffs.select("*", F.posexplode(step_list).alias("step_idx", "step")).withColumns({
        "c": F.col("c") * n_steps + F.col("step_idx"),
        "q": dequantize_value(quantize_index(F.col("q"), F.col("step")), F.col("step")),
    }).drop("step_idx", "step")
    rebuilt = pyramid.reconstruct(sweep, info, 0, kernels=["irv97"], dense=True).withColumns({
        "step_idx": F.pmod("c", F.lit(n_steps)), "c": F.floor(F.col("c") / n_steps).cast("int"),
    })
    err = join_samples(rebuilt, r.select(*POSITION, "v"), r.count() * n_steps, POSITION)
    mse = err.groupBy("image_id", "step_idx").agg(F.avg(F.pow(F.col("w") - F.col("v"), 2)).alias("mse"))
    mse = mse.withColumn("step", F.element_at(step_list, F.col("step_idx") + 1))
    prev = F.lag("mse").over(Window.partitionBy("image_id").orderBy("step"))
    return mse.select("image_id", "step", "mse", (F.col("mse") > prev).alias("rises"))


STEP_EXPONENTS = 160  # quantiser steps to choose from are 2^(-k/4) for k up to this
TRIALS = 5  # steps tried at once within an interval


def _step(exponent: Column) -> Column:
    return F.pow(F.lit(2.0), -exponent / 4)


def tune_quantiser_steps(spark: SparkSession, root: str, max_mse: float = 1e-4) -> DataFrame:
    """A quantiser step for every component of 9/7 images that keeps an error limit which the next larger one breaks.

    The steps of all components are searched together: each pass tries some within the
    interval that is left of each component, and components whose step is found drop
    out.  Without a step that keeps the limit all values are null.
    """
    if not max_mse > 0:
        raise ValueError(f"the error limit must be above 0, got {max_mse}")
    info = common.image_info(common.catalogue(spark, root).filter(F.col("cod.kernel") == "irv97"))
    info = info.filter(F.col("levels").between(0, 32))
    raster = common.stored_raster(spark, root, info, carry=("kcode", "levels", "bit_depth"))
    raster = raster.withColumn("v", F.col("v") / pow2(F.col("bit_depth")).cast("double"))
    coeffs = pyramid.decompose(raster, common.max_levels(info), ["irv97"])
    n, size = TRIALS + 2, raster.count()

    def errors(tried: DataFrame) -> DataFrame:
        """``tested``, the error of each exponent in ``tried``; each has a component of its own meanwhile."""
        each = coeffs.join(per_image(tried), ["image_id", "c"]).select("*", F.posexplode("ks").alias("_at", "_k"))
        quantised = each.withColumns({
            "c": F.col("c") * n + F.col("_at"),
            "q": dequantize_value(quantize_index(F.col("q"), _step(F.col("_k"))), _step(F.col("_k"))),
        }).drop("ks", "_at", "_k")
        rebuilt = pyramid.reconstruct(quantised, info, 0, kernels=["irv97"], dense=True).withColumns(
            {"_at": F.pmod("c", F.lit(n)), "c": F.floor(F.col("c") / n).cast("int")}
        )
        mse = join_samples(rebuilt, raster.select(*POSITION, "v"), size * n, POSITION).groupBy(
            "image_id", "c", "_at"
        ).agg(F.avg(F.pow(F.col("w") - F.col("v"), 2)).alias("mse"))
        return mse.join(tried, ["image_id", "c"]).groupBy("image_id", "c").agg(
            F.collect_list(F.struct(F.get("ks", F.col("_at")).alias("k"), "mse")).alias("tested")
        )

    def between(low: Column, high: Column) -> Column:
        inner = F.array(*(low + F.floor((high - low) * i / (TRIALS + 1)).cast("int") for i in range(1, TRIALS + 1)))
        return F.filter(F.array_distinct(inner), lambda k: (k > low) & (k < high))

    # ``ends`` holds the step that keeps the limit last, behind the next larger one tried, if any.
    ends, found = F.col("ends"), []
    first, last = F.lit(0), F.lit(STEP_EXPONENTS)
    open_parts = raster.select("image_id", "c").distinct().select(
        "image_id", "c", F.array().cast("array<struct<k:int,mse:double>>").alias("ends"),
        F.concat(F.array(first, last), between(first, last)).alias("ks"),
    )
    open_parts = store(open_parts, "steps")
    while not open_parts.isEmpty():
        tested = open_parts.join(errors(open_parts.select("image_id", "c", "ks")), ["image_id", "c"])
        tested = tested.withColumn("tested", F.array_sort(F.concat("ends", "tested")))
        keeps = F.array_position(F.transform("tested", lambda t: t["mse"] <= max_mse), True).cast("int")
        lasts = F.element_at("tested", -1)["mse"] <= max_mse
        ends_now = F.when(lasts, F.slice("tested", F.greatest(keeps - 1, F.lit(1)), F.least(keeps, F.lit(2))))
        state = tested.select("image_id", "c", ends_now.alias("ends")).withColumn(
            "ks", F.when(F.size(ends) == 2, between(F.get(ends, F.lit(0))["k"], F.get(ends, F.lit(1))["k"]))
        )
        state = store(state, "steps")
        is_open = F.coalesce(F.size("ks") > 0, F.lit(False))
        found.append(state.filter(~is_open))
        open_parts = state.filter(is_open)
    best = F.element_at(ends, -1)
    return reduce(DataFrame.unionByName, found or [open_parts]).select(
        "image_id", "c", _step(best["k"]).alias("step"), best["mse"].alias("mse"),
        F.when(F.size(ends) == 2, F.get(ends, F.lit(0))["mse"]).alias("mse_above"),
    )


def label_visibility_by_level(spark: SparkSession, root: str) -> DataFrame:
    """Up to which reduced level each label of a predict-only mask can be seen, and how often there.

    Such a level holds exactly the samples on its grid, so labels are counted by the
    coarsest level that keeps each sample.
    """
    cat = common.catalogue(spark, root).filter(predict_only())
    masks = per_image(cat.select("image_id", F.col("cod.levels").alias("levels")))
    top = F.least(coarsest_level(F.col("y"), F.col("x")), F.col("levels"))
    kept = common.clean(spark, root).join(masks, "image_id").groupBy("image_id", "c", "v", top.alias("level")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return kept.groupBy("image_id", "c", "v").agg(
        F.sum("n").alias("n"), F.max("level").cast("int").alias("last_level"), F.max_by("n", "level").alias("n_last")
    )


# Coefficients are dealt out by these before they are written: a task sorts all it has by detail level.
BAND_LINE = ["image_id", "c", "v_idx"]


def apply_write_requests(spark: SparkSession, root: str) -> DataFrame:
    """Encode each image as its latest valid write request asks, publish the result and read it.

    Beside the coefficients lie the settings of each image and the rejected requests
    with every rule they break.
    """
    requests, cat = common.table(spark, root, "requests"), common.catalogue(spark, root)
    writes = req.write_rules(req.of_kind(requests, "write"), cat)
    latest = Window.partitionBy("image_id").orderBy(F.desc("requested_at"), F.desc("request_id"))
    winning = writes.filter(F.size("rules") == 0).withColumn("_rank", F.row_number().over(latest)).filter("_rank = 1")
    settings = store(
        req.resolve_settings(requests, cat).join(winning.select("request_id", "image_id"), "request_id"), "settings"
    )
    info = cat.join(settings.select("image_id", "kernel", F.col("num_decompositions").alias("levels")), "image_id")
    info = info.withColumn("kcode", lifting.kernel_code(F.col("kernel")))
    raster = common.stored_raster(spark, root, info)
    coeffs = pyramid.decompose(raster, common.max_levels(info))
    scale = pow2(F.col("bit_depth")).cast("double")
    step = cat.select("image_id", "bit_depth").join(settings.select("image_id", "request_id", "qstep"), "image_id")
    index = quantize_index(F.col("q") / scale, F.col("qstep")).cast("double")
    asked = F.when(F.col("qstep") > 0, index).otherwise(F.col("q"))
    encoded = coeffs.join(per_image(step), "image_id").select(
        "image_id", "request_id", *pyramid.BAND_KEYS[1:], asked.alias("q")
    )
    rejected = writes.filter(F.size("rules") > 0).select("request_id", "image_id", "rules")
    path = fresh_path(spark, "encoded")
    versioned.publish(
        spark, path,
        {"coeffs": spread(encoded, raster.count(), *BAND_LINE), "settings": settings, "rejected": rejected},
        {"coeffs": ["detail_level"]},
    )
    stored = versioned.read_published(spark, path, "coeffs")
    return stored.select("image_id", "request_id", *pyramid.BAND_KEYS[1:], "q")


def write_lossy_pyramid(spark: SparkSession, root: str) -> DataFrame:
    """Store 9/7 images as quantisation indices with their own step, read them back and report the error."""
    cat = common.catalogue(spark, root).filter((F.col("cod.kernel") == "irv97") & (F.col("qstep") > 0))
    info = common.image_info(cat).join(cat.select("image_id", "qstep"), "image_id")
    scale = pow2(F.col("bit_depth")).cast("double")
    raster = common.stored_raster(spark, root, info, carry=("kcode", "levels", "bit_depth"))
    coeffs = pyramid.decompose(raster.withColumn("v", F.col("v") / scale), common.max_levels(info), ["irv97"])
    steps = per_image(info.select("image_id", "qstep"))
    indices = coeffs.join(steps, "image_id").withColumn("q_index", quantize_index(F.col("q"), F.col("qstep")))
    path, size = fresh_path(spark, "lossy"), raster.count()
    versioned.publish(
        spark, path,
        {"coeffs": spread(indices.select(*pyramid.BAND_KEYS, "q_index"), size, *BAND_LINE), "images": info},
        {"coeffs": ["detail_level"]},
    )

    stored, images = (versioned.read_published(spark, path, name) for name in ("coeffs", "images"))
    own = per_image(images.select("image_id", "kcode", "qstep"))
    values = stored.join(own, "image_id").withColumn("q", dequantize_value(F.col("q_index"), F.col("qstep")))
    rebuilt = pyramid.reconstruct(values, images, 0, kernels=["irv97"], dense=True)
    back = pyramid_store.to_samples(
        rebuilt.join(per_image(images.select("image_id", scale.alias("scale"))), "image_id")
        .withColumn("w", F.col("w") * F.col("scale")), images,
    )
    error = F.col("v") - F.col("source")
    errors = join_samples(back, raster.select(*POSITION, F.col("v").alias("source")), size, POSITION).groupBy("image_id").agg(
        F.max(F.abs(error)).alias("max_abs_error"), F.avg(error.cast("double") * error.cast("double")).alias("mse")
    )
    sizes = stored.groupBy("image_id").agg(
        F.count(F.lit(1)).alias("n_coeffs"), F.count_if(F.col("q_index") != 0).alias("nonzero")
    )
    return images.select("image_id", "qstep").join(sizes, "image_id").join(errors, "image_id")


def pyramid_store_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write the pyramid store, read it at every level and compare with what decomposing left there.

    One row per level, with the detail levels whose folders the read touched.
    """
    info = _valid_settings(common.image_info(common.catalogue(spark, root)))
    raster = common.stored_raster(spark, root, info)
    path = fresh_path(spark, "pyramid")
    pyramid_store.write_pyramid(spark, raster, info, path)
    stored = pyramid_store.store_meta(spark, path).withColumn("kcode", lifting.kernel_code(F.col("kernel")))
    meta = store(stored.join(raster.select("image_id").distinct(), "image_id", "left_semi"), "images")
    reports, size = [], raster.count()
    for level in range(common.max_levels(meta) + 1):
        images = meta.filter(F.col("levels") >= level)
        coeffs = pyramid_store.store_coeffs(spark, path, level + 1)
        rebuilt = pyramid.reconstruct(coeffs, images, level, dense=True)
        if level:
            wanted = pyramid_store.store_low_band(spark, path, level)
        else:
            wanted = raster.select("image_id", "c", "y", "x", F.col("v").cast("double").alias("w"))
        wanted = pyramid_store.to_samples(wanted, images).withColumnRenamed("v", "wanted")
        # Each level has a quarter of the samples of the one before.
        both = join_samples(pyramid_store.to_samples(rebuilt, images), wanted, size >> 2 * level, POSITION, "left").join(
            per_image(images.select("image_id", "kernel")), "image_id"
        )
        lossy = F.col("kernel") == "irv97"
        exact = F.when(~lossy, F.col("v").cast("decimal(38,0)"))
        off = F.coalesce(F.abs(F.col("v") - F.col("wanted")), F.lit(2)) > F.when(lossy, 1).otherwise(0)
        reports.append(both.agg(
            F.lit(level).alias("level"),
            F.array(*map(F.lit, pyramid_store.touched_levels(coeffs))).cast("array<int>").alias("partitions"),
            F.count_distinct("image_id").alias("images"),
            F.count(F.lit(1)).alias("n_samples"),
            F.coalesce(F.sum(exact), F.lit(0)).cast("decimal(38,0)").alias("sum_v"),
            F.count_if(off).alias("differing"),
        ))
    return reduce(DataFrame.unionByName, reports)


def serve_read_requests(spark: SparkSession, root: str) -> DataFrame:
    """Answer every valid read request from the stored coefficients, publish the answers and read them.

    An image is rebuilt once for each number of discarded detail levels that is asked
    for, through all its sizes, and requests pick theirs.  Requests that break a rule and
    those for images without coefficients are published beside the answers.
    """
    cat, coeffs = common.catalogue(spark, root), common.table(spark, root, "coeffs")
    level = F.coalesce("level", F.lit(0))
    asked = req.read_rules(req.of_kind(common.table(spark, root, "requests"), "read"), cat).select(
        "request_id", "image_id", F.coalesce("skip_data", level).alias("skipped"),
        F.coalesce("skip_recon", level).alias("level"), "rules",
    )
    negative = F.when(F.least("skipped", "level") < 0, F.lit("negative_skip"))
    asked = store(asked.withColumn("rules", F.array_union("rules", F.array_compact(F.array(negative)))), "asked")
    known = per_image(coeffs.select("image_id").distinct())
    valid = asked.filter(F.size("rules") == 0)
    served = valid.join(known, "image_id", "left_semi")
    # Each image and number of discarded levels is rebuilt as an image of its own.
    views = served.select("image_id", "skipped").distinct().withColumn("view", F.monotonically_increasing_id())
    views = per_image(store(views, "views"))

    def as_views(rows: DataFrame) -> DataFrame:
        return rows.join(views, "image_id").drop("image_id").withColumnRenamed("view", "image_id")

    info = as_views(common.image_info(cat))
    kept = as_views(coeffs).filter(F.col("detail_level") > F.col("skipped"))
    rebuilt = pyramid.reconstruct_levels(kept.select(*pyramid.BAND_KEYS, "q"), info, lowest=0)
    samples = pyramid_store.to_samples_with_level(rebuilt, info).withColumnRenamed("image_id", "view")
    wanted = served.join(views, ["image_id", "skipped"]).select("request_id", "image_id", "view", "level")
    answers = samples.join(per_image(wanted), ["view", "level"])
    path = fresh_path(spark, "answers")
    versioned.publish(spark, path, {
        "answers": answers.select("request_id", "image_id", "c", "y", "x", "v"),
        "rejected": asked.filter(F.size("rules") > 0).select("request_id", "rules"),
        "not_stored": valid.join(known, "image_id", "left_anti").select("request_id", "image_id"),
    })
    return versioned.read_published(spark, path, "answers")


def subsample_level(spark: SparkSession, root: str, level: int = 1) -> DataFrame:
    """Exact subsample of every clean image at ``level``: every ``2^level``-th sample on both axes."""
    return subsample(common.clean(spark, root), level)


def densify_raster(spark: SparkSession, root: str, fill: int = 0) -> DataFrame:
    """Every position of each catalogued image with clean samples; missing ones get ``fill``."""
    from rasterlake.operators.raster import densify

    cat = common.catalogue(spark, root)
    return densify(common.clean(spark, root, cat), cat, fill)


def coefficient_layout_audit(spark: SparkSession, root: str) -> DataFrame:
    """Stored coefficients against the band layout implied by each image's extent and level count."""
    from rasterlake.operators.raster import component_extents

    cat = common.catalogue(spark, root)
    extents = component_extents(cat).join(cat.select("image_id", F.col("cod.levels").alias("levels")), "image_id")
    layout = pyramid.band_layout(extents).select(
        "image_id", "c", "detail_level", "band", "bh", "bw",
        (F.col("bh").cast("bigint") * F.col("bw")).alias("expected"),
    )
    keys = ["image_id", "c", "detail_level", "band"]
    positions = (
        common.table(spark, root, "coeffs")
        .groupBy(*keys, "v_idx", "u_idx")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    placed = positions.join(layout.select(*keys, "bh", "bw"), keys, "left")
    inside = (
        F.col("bh").isNotNull() & (F.col("v_idx") >= 0) & (F.col("v_idx") < F.col("bh"))
        & (F.col("u_idx") >= 0) & (F.col("u_idx") < F.col("bw"))
    )
    present = placed.groupBy(*keys).agg(
        F.count_if(inside).alias("present"),
        F.count_if(~inside).alias("outside"),
        F.sum(F.col("rows") - 1).alias("repeats"),
    )
    out = layout.select(*keys, "expected").join(present, keys, "full")
    return out.select(
        *keys,
        F.coalesce("expected", F.lit(0)).cast("bigint").alias("expected"),
        F.coalesce("present", F.lit(0)).cast("bigint").alias("present"),
        F.coalesce("outside", F.lit(0)).cast("bigint").alias("outside"),
        F.coalesce("repeats", F.lit(0)).cast("bigint").alias("repeats"),
    )
