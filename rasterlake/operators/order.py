"""Delivery order of codestream units, tile-part division and picking listing entries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sort keys of each progression order; P stands for (py, px).
PROGRESSION_KEYS = {
    "LRCP": ("layer", "resolution", "c", "py", "px"),
    "RLCP": ("resolution", "layer", "c", "py", "px"),
    "RPCL": ("resolution", "py", "px", "c", "layer"),
    "PCRL": ("py", "px", "c", "resolution", "layer"),
    "CPRL": ("c", "py", "px", "resolution", "layer"),
}


def _key(i: int, progression: Column) -> Column:
    expr = F.lit(None).cast("int")
    for name, keys in PROGRESSION_KEYS.items():
        expr = F.when(progression == name, F.col(keys[i])).otherwise(expr)
    return expr


def progression_rank(units: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Rank (from 1) of every unit within its image in the image's progression order.

    Ranking is a per-image window; a codestream's units number layers x
    resolutions x components x precincts, which one task sorts easily.
    """
    j = units.join(catalogue.select("image_id", F.upper(F.col("cod.progression")).alias("progression")), "image_id")
    keys = [_key(i, F.col("progression")) for i in range(5)]
    w = Window.partitionBy("image_id").orderBy(*keys, "layer", "resolution", "c", "py", "px")
    return j.select("image_id", "layer", "resolution", "c", "py", "px", "progression", "nbytes",
                    F.row_number().over(w).cast("bigint").alias("rank"))


def divide_parts(ranked: DataFrame, at_resolutions: bool | None = None, at_components: bool = False) -> DataFrame:
    """Tile-parts of each image: a new part at each resolution and/or component change in delivery order.

    When ``at_resolutions`` is None it is true exactly for RLCP images.
    """
    w = Window.partitionBy("image_id").orderBy("rank")
    at_res = F.col("progression") == "RLCP" if at_resolutions is None else F.lit(bool(at_resolutions))
    res_change = at_res & (F.col("resolution") != F.lag("resolution").over(w))
    comp_change = F.lit(bool(at_components)) & (F.col("c") != F.lag("c").over(w))
    starts = F.coalesce(res_change | comp_change, F.lit(False)).cast("int")
    flagged = ranked.withColumn("_start", starts)
    parts = flagged.withColumn(
        "part", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int")
    )
    return parts.groupBy("image_id", "part").agg(
        F.min("rank").alias("first_rank"), F.count(F.lit(1)).alias("units"), F.sum("nbytes").alias("nbytes")
    )


CODESTREAM_PAGE = 34712


def page_listing(pages: DataFrame) -> DataFrame:
    """Every page of every container with its compression, codestream flag and per-file counts."""
    d = pages.dropDuplicates(["path", "page"])
    per_file = d.groupBy("path").agg(
        F.count_distinct("page").alias("pages_in_file"),
        F.count_if(F.col("compression") == CODESTREAM_PAGE).alias("codestream_pages"),
    )
    return d.join(per_file, "path").select(
        "path", "page", "compression", (F.col("compression") == CODESTREAM_PAGE).alias("is_codestream"),
        "byte_offset", "nbytes", "pages_in_file", "codestream_pages",
    )


def entry_at(pages: DataFrame, i: int = 0) -> DataFrame:
    """The ``i``-th codestream page (by page order) of every container that has one."""
    d = pages.dropDuplicates(["path", "page"]).filter(F.col("compression") == CODESTREAM_PAGE)
    n = F.row_number().over(Window.partitionBy("path").orderBy("page")) - 1
    return d.withColumn("_n", n).filter(F.col("_n") == i).select("path", "page", "byte_offset", "nbytes")
