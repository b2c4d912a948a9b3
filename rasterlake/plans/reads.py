"""Byte-range read plans from signalled tile-part lengths, and what reads return.

A codestream written with one tile-part per resolution (coarsest first) and a
tile-part length index lets a decoder at level r read only the main header and
the first ``N - r + 1`` tile-parts.  The plan is computed for a whole request
table at once: a join with the current catalogue, then per-row array sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rasterlake.functions.bytes import bytes_at
from rasterlake.functions.dtype import container_bytes
from rasterlake.functions.shapes import ceil_shift
from rasterlake.plans.requests import of_kind, read_rules
from rasterlake.sources.codestreams import index_lengths

# A read first fetches this many bytes; a plan that fits needs no second read.
FIRST_READ_BYTES = 65536


def prefix_sum(values: Column, count: Column) -> Column:
    """Sum of the first ``count`` entries of an array column."""
    return F.aggregate(F.slice(values, 1, count), F.lit(0).cast("bigint"), lambda acc, v: acc + v)


def index_status(catalogue: DataFrame) -> DataFrame:
    """Whether each codestream's tile-part index supports partial reads, and why not."""
    n = F.col("cod.levels")
    parts = F.size("tile_parts")
    total = F.aggregate(F.col("tile_parts"), F.lit(0).cast("bigint"), lambda acc, v: acc + v)
    status = (
        F.when(F.col("tile_parts").isNull(), F.lit("missing"))
        .when(parts != n + 1, F.lit("wrong_count"))
        .when(F.col("header_size") + total > F.col("nbytes"), F.lit("overflow"))
        .otherwise(F.lit("ok"))
    )
    return catalogue.select(
        "image_id", status.alias("status"),
        F.when(F.col("tile_parts").isNotNull(), parts).alias("parts"),
        F.when(F.col("tile_parts").isNotNull(), total).alias("index_bytes"),
    )


def plan_reads(requests: DataFrame, catalogue: DataFrame) -> DataFrame:
    """One plan row per distinct read request of a catalogued image."""
    reads = of_kind(requests, "read").select("request_id", "image_id", "level", "requested_at")
    cat = catalogue.select("image_id", "path", "byte_offset", "nbytes", "header_size", "tile_parts",
                           F.col("cod.levels").alias("n"))
    j = reads.join(cat, "image_id")
    level = F.greatest(F.least(F.coalesce(F.col("level"), F.lit(0)), F.col("n")), F.lit(0))
    consistent = F.col("tile_parts").isNotNull() & (F.size("tile_parts") == F.col("n") + 1)
    partial = F.col("header_size") + prefix_sum(F.col("tile_parts"), F.col("n") - level + 1)
    use_partial = consistent & (partial <= F.col("nbytes"))
    to_read = F.when(use_partial, partial).otherwise(F.col("nbytes"))
    out = j.select(
        "request_id", "image_id", "path", level.alias("level"), F.col("byte_offset").alias("start"),
        to_read.alias("nbytes_to_read"), (~F.coalesce(use_partial, F.lit(False))).alias("whole_read"),
        "requested_at", "nbytes",
    )
    return out.withColumn("reads", F.when(F.col("nbytes_to_read") <= FIRST_READ_BYTES, 1).otherwise(2))


def _partial_bytes(level: Column, content: str) -> Column:
    """Bytes of a codestream that a read at ``level`` needs, null if it can only be read whole.

    A partial read needs an index with one length per resolution.  Those it uses must lie
    inside the header, and the parts must end inside the codestream.
    """
    needed = F.when(F.col("_count") == F.col("levels") + 1, index_lengths(F.col("levels") - level + 1, content))
    partial = F.col("header_size") + F.aggregate(needed, F.lit(0).cast("bigint"), lambda total, n: total + n)
    return F.when(partial <= F.col("nbytes"), partial)


def plan_from_headers(entries: DataFrame, content: str) -> DataFrame:
    """Bytes that a read needs at each level of every codestream, from the length index in its own header.

    ``entries`` come from :func:`codestreams.with_found_index`.
    """
    levels = entries.withColumn("level", F.explode(F.sequence(F.lit(0), F.col("levels"))))
    planned = levels.select(
        "path", "page", "level", "start", "nbytes", _partial_bytes(F.col("level"), content).alias("_partial")
    )
    to_read = F.coalesce("_partial", "nbytes")
    return planned.select(
        "path", "page", "level", "start", to_read.alias("nbytes_to_read"), F.col("_partial").isNull().alias("whole_read"),
        F.when(to_read <= FIRST_READ_BYTES, 1).otherwise(2).alias("reads"),
    )


def cut_codestreams(entries: DataFrame, content: str, level: int) -> DataFrame:
    """The shorter codestream that a reader at ``level`` needs of every codestream, closed by an end marker.

    Codestreams with fewer levels are cut at their last one.  Those that can only be read
    whole keep all bytes but the last two, in whose place the end marker stands.
    ``entries`` come from :func:`codestreams.with_found_index`.
    """
    if level < 0:
        raise ValueError(f"level must be >= 0, got {level}")
    planned = entries.withColumn("level", F.least(F.lit(level), F.col("levels")))
    partial = planned.withColumn("_partial", _partial_bytes(F.col("level"), content))
    kept = bytes_at(F.col(content), 0, F.coalesce(F.col("_partial"), F.col("nbytes") - 2))
    return partial.select(
        "path", "page", "level", F.col("_partial").isNull().alias("whole_read"),
        F.concat(kept, F.unhex(F.lit("FFD9"))).alias("content"),
    )


PLAN_COLUMNS = ["request_id", "image_id", "path", "level", "start", "nbytes_to_read", "whole_read", "reads"]


def daily_volume(plans: DataFrame) -> DataFrame:
    """Bytes fetched per UTC day and image, whole reads, and bytes saved by partial reads."""
    day = F.to_date(F.to_utc_timestamp("requested_at", F.current_timezone()))
    return plans.groupBy(day.alias("day"), "image_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("nbytes_to_read").alias("bytes"),
        F.count_if("whole_read").alias("whole_reads"),
        F.sum(F.col("nbytes") - F.col("nbytes_to_read")).alias("bytes_saved"),
    )


def output_shapes(requests: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Array shape and byte size each valid read request returns, in the image's channel order."""
    r = read_rules(of_kind(requests, "read"), catalogue).filter(F.size("rules") == 0)
    r = r.drop("_n", "_known").join(
        catalogue.select("image_id", "height", "width", "num_components", "channel_order", "bit_depth")
        .withColumnRenamed("channel_order", "_order"),
        "image_id",
    )
    level = F.coalesce(F.col("skip_recon"), F.col("level"), F.lit(0))
    h, w, c = ceil_shift(F.col("height"), level), ceil_shift(F.col("width"), level), F.col("num_components")
    shape = (
        F.when(c == 1, F.array(h, w))
        .when(F.col("_order") == "CHW", F.array(c, h, w))
        .otherwise(F.array(h, w, c))
    )
    nbytes = h.cast("bigint") * w * c * container_bytes(F.col("bit_depth"))
    return r.select("request_id", "image_id", shape.alias("shape"), nbytes.alias("nbytes_out"))


def bytes_by_resolution(catalogue: DataFrame) -> DataFrame:
    """Signalled tile-part bytes per image and resolution, with per-image and grand totals (rollup)."""
    parts = catalogue.filter(F.col("tile_parts").isNotNull()).select(
        "image_id", F.posexplode("tile_parts").alias("resolution", "nbytes")
    )
    return parts.rollup("image_id", "resolution").agg(
        F.sum("nbytes").alias("nbytes"), F.count(F.lit(1)).alias("parts")
    )
