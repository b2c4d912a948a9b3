"""Dense rasters: component extents, zero fill, level shapes, subsampling and tiling.

A *raster* is the clean sample table made dense: one row per (image, component,
row, column) of each component's extent, with missing positions filled.
Components carry their own extent under subsampling:
``ceil(height / dy)`` by ``ceil(width / dx)``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rasterlake.functions.shapes import ceil_shift
from rasterlake.session import block_bits, spread
from rasterlake.sources.ingest import component_height, component_width

POSITION = ["image_id", "c", "y", "x"]
BLOCK = ["image_id", "c", "by", "bx"]


def component_extents(catalogue: DataFrame) -> DataFrame:
    """``image_id, c, ch, cw`` for every component of every catalogued image."""
    comps = catalogue.select(
        "image_id", "height", "width", "downsampling",
        F.explode(F.sequence(F.lit(0), F.greatest(F.col("num_components") - 1, F.lit(-1)))).alias("c"),
    ).filter(F.col("num_components") > 0)
    return comps.select("image_id", "c", component_height().alias("ch"), component_width().alias("cw"))


def grid(
    extents: DataFrame,
    height: str = "ch",
    width: str = "cw",
    keys: tuple[str, ...] = ("image_id", "c"),
    deal: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Every position ``(keys..., y, x)`` of each extent.

    Rows are generated in two steps with a repartition by line between them,
    so the positions of one very large image are generated by many tasks.  ``deal``
    does this otherwise; it gets one row for each line, whose positions run from
    ``_first`` to ``_last``, and may add further runs and columns.
    """
    lines = extents.filter((F.col(height) > 0) & (F.col(width) > 0)).select(
        *keys, F.lit(0).alias("_first"), (F.col(width) - 1).alias("_last"),
        F.explode(F.sequence(F.lit(0), F.col(height) - 1)).alias("y"),
    )
    lines = deal(lines) if deal else lines.repartition(*keys, "y")
    return lines.select("*", F.explode(F.sequence("_first", "_last")).alias("x")).drop("_first", "_last")


def in_blocks(rows: DataFrame, reach: int, first: str = "x", last: str = "x") -> DataFrame:
    """``rows`` once for every square block ``by, bx`` that needs them.

    A block needs its own positions and ``reach`` more on every side, so that values
    which depend on so many neighbours can be computed from it alone.  A row stands for
    the positions from column ``first`` to ``last`` of line ``y``.
    """
    bits = block_bits()

    def blocks(low: str, high: str) -> F.Column:
        start = F.greatest(F.col(low) - reach, F.lit(0))
        return F.explode(F.sequence(F.shiftright(start, bits), F.shiftright(F.col(high) + reach, bits)))

    return rows.select("*", blocks("y", "y").alias("by")).select("*", blocks(first, last).alias("bx"))


def in_own_block(axis: str, block: str) -> F.Column:
    """Whether a row of :func:`in_blocks` lies in its block and not around it."""
    return F.shiftright(axis, block_bits()) == F.col(block)


def extent_sizes(catalogue: DataFrame) -> DataFrame:
    """``image_id, positions``: number of positions over all components of each image."""
    return (
        component_extents(catalogue)
        .groupBy("image_id")
        .agg(F.sum(F.col("ch").cast("bigint") * F.col("cw")).alias("positions"))
    )


def densify(
    clean: DataFrame,
    catalogue: DataFrame,
    fill: int = 0,
    partition_by: tuple[str, ...] = ("image_id", "c", "y"),
    carry: tuple[str, ...] = (),
    reach: int | None = None,
) -> DataFrame:
    """Dense raster of every catalogued image with at least one clean sample.

    Returns ``image_id, c, y, x, v, filled`` and the catalogue columns ``carry``.
    These come with the grid's rows, so that no join by image follows, which would
    bring a whole image into one task.  The clean rows and the grid's lines are
    unioned and hash-partitioned once by ``partition_by``, which may name ``y`` but not
    ``x``: only then are a line's positions generated, and all is reduced per
    position.  A following window over the same keys (a lifting pass along a
    line) reuses that partitioning instead of shuffling again.

    With ``reach``, rows come as :func:`in_blocks` gives them and each block lies in one
    task, whatever ``partition_by`` says.  Only clean samples are shuffled for that.
    """
    present = clean.select("image_id").distinct()
    cat = catalogue.join(present, "image_id", "left_semi")
    extents = component_extents(cat)
    if carry:
        extents = extents.join(cat.select("image_id", *carry), "image_id")
    size = extent_sizes(catalogue).agg(F.sum("positions")).first()[0] or 0
    x = F.col("x")
    known = clean.select("image_id", "c", "y", x.alias("_first"), x.alias("_last"), "v", F.lit(False).alias("_fill"))

    def with_known(lines: DataFrame) -> DataFrame:
        runs = lines.withColumn("_fill", F.lit(True)).unionByName(known, allowMissingColumns=True)
        if reach is None:
            return spread(runs, 2 * size, *partition_by)
        bits, runs = block_bits(), in_blocks(runs, reach, "_first", "_last")
        start = F.shiftleft("bx", bits)
        # A task fills gaps and then sorts by column and by line, so it gets a quarter of the usual rows.
        return spread(runs, 8 * size, *BLOCK).withColumns({
            "_first": F.greatest("_first", start - reach), "_last": F.least("_last", start + (1 << bits) - 1 + reach),
        })

    blocks = BLOCK[2:] if reach is not None else []
    dense = (
        grid(extents, keys=("image_id", "c", *carry), deal=with_known)
        .groupBy(*POSITION, *blocks)
        .agg(F.max(F.when(~F.col("_fill"), F.col("v"))).alias("v"), F.max(F.col("_fill")).alias("_in_grid"),
             F.min(F.col("_fill")).alias("filled"), *[F.max(c).alias(c) for c in carry])
        .filter(F.col("_in_grid"))
    )
    return dense.select(*POSITION, F.coalesce(F.col("v"), F.lit(fill).cast("bigint")).alias("v"), "filled", *carry, *blocks)


def raster(
    clean: DataFrame,
    catalogue: DataFrame,
    partition_by: tuple[str, ...] = ("image_id", "c", "y"),
    carry: tuple[str, ...] = (),
    reach: int | None = None,
) -> DataFrame:
    """Zero-filled raster ``image_id, c, y, x, v`` with the columns ``carry`` (see :func:`densify`)."""
    return densify(clean, catalogue, 0, partition_by, carry, reach).drop("filled")


def level_shapes(catalogue: DataFrame) -> DataFrame:
    """Shape of every component at every level 0..levels: ``ceil(extent / 2^level)``."""
    comps = component_extents(catalogue).join(
        catalogue.select("image_id", F.col("cod.levels").alias("levels")), "image_id"
    )
    levels = comps.select(
        "image_id", "c", "ch", "cw",
        F.explode(F.sequence(F.lit(0), F.greatest(F.col("levels"), F.lit(0)))).alias("level"),
    )
    return levels.select(
        "image_id", "c", "level",
        ceil_shift(F.col("ch"), F.col("level")).alias("height_at"),
        ceil_shift(F.col("cw"), F.col("level")).alias("width_at"),
    )


def subsample(samples: DataFrame, level: int) -> DataFrame:
    """Keep samples on multiples of ``2^level`` in both axes, re-indexed to the reduced grid."""
    if level < 0:
        raise ValueError(f"level must be >= 0, got {level}")
    mask = (1 << level) - 1
    kept = samples.filter((F.col("y").bitwiseAND(mask) == 0) & (F.col("x").bitwiseAND(mask) == 0))
    return kept.select(
        "image_id", "c", F.shiftright("y", level).alias("y"), F.shiftright("x", level).alias("x"), "v"
    )


def assign_tiles(clean: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per-tile statistics after placing every sample on its image's tile grid.

    Reference-grid position ``gx = x + image_offset.x``; tile column
    ``floor((gx - tile_offset.x) / tile_size.w)``, rows likewise.  The
    catalogue side is one row per image (size-checked broadcast); the
    aggregation is partial on the map side.
    """
    from rasterlake.session import broadcast_if_small

    cat = broadcast_if_small(catalogue.select("image_id", "image_offset", "tile_offset", "tile_size"))
    joined = clean.join(cat, "image_id")
    gx = F.col("x") + F.col("image_offset.x")
    gy = F.col("y") + F.col("image_offset.y")
    tx = F.floor((gx - F.col("tile_offset.x")) / F.col("tile_size.w")).cast("int")
    ty = F.floor((gy - F.col("tile_offset.y")) / F.col("tile_size.h")).cast("int")
    return (
        joined.select("image_id", "c", ty.alias("ty"), tx.alias("tx"), "v")
        .groupBy("image_id", "c", "ty", "tx")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("v").alias("min_v"),
            F.max("v").alias("max_v"),
            F.sum("v").alias("sum_v"),
        )
    )
