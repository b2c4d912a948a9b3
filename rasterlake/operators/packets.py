"""Packets of codestreams in delivery order, derived from image headers alone.

An image is cut into tiles, a tile into components, these into resolutions and those
into precincts, each of which has one packet for every layer.  Orders by position
compare precincts of different resolutions and components by the place on the image's
own grid where each begins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rasterlake.functions.shapes import ceil_div, pow2

WHOLE = 32768  # side of precincts whose size is not given

# What packets are sorted by in each progression; (py, px) is where a precinct begins.
PACKET_KEYS = {
    "LRCP": ("layer", "resolution", "c", "precinct"),
    "RLCP": ("resolution", "layer", "c", "precinct"),
    "RPCL": ("resolution", "py", "px", "c", "layer"),
    "PCRL": ("py", "px", "c", "resolution", "layer"),
    "CPRL": ("c", "py", "px", "resolution", "layer"),
}


def _long(name: str) -> Column:
    return F.col(name).cast("bigint")


def _floor_div(a: Column, b: Column) -> Column:
    return ((a - F.pmod(a, b)) / b).cast("bigint")


def _up_to(n: Column, dtype: str = "bigint") -> Column:
    """One row for each of 0 .. n-1, none for n = 0."""
    return F.explode(F.when(n > 0, F.sequence(F.lit(0).cast(dtype), (n - 1).cast(dtype))))


def _tiles(catalogue: DataFrame) -> DataFrame:
    """Tiles of every image with their area on the reference grid, as ``x0, x1, y0, y1``."""
    images = catalogue.select(
        "image_id", F.upper("cod.progression").alias("progression"), F.col("cod.levels").alias("levels"),
        _long("cod.layers").alias("layers"), F.col("cod.precincts").alias("precincts"), "downsampling",
        _long("num_components").alias("components"),
        *(_long(f"image_offset.{a}").alias(f"{a}0") for a in "xy"),
        *((_long(f"image_offset.{a}") + _long(side)).alias(f"{a}1") for a, side in (("x", "width"), ("y", "height"))),
        *(_long(f"tile_offset.{a}").alias(f"{a}t") for a in "xy"),
        _long("tile_size.w").alias("xs"), _long("tile_size.h").alias("ys"),
    ).filter(F.col("progression").isin(*PACKET_KEYS))
    across, down = (ceil_div(F.col(f"{a}1") - F.col(f"{a}t"), F.col(f"{a}s")) for a in "xy")
    tiles = images.withColumns({"across": across, "down": down})
    tiles = tiles.select("*", _up_to(F.col("across") * F.col("down")).alias("tile"))
    place = {"x": F.pmod("tile", "across"), "y": _floor_div(F.col("tile"), F.col("across"))}
    area = {}
    for a, at in place.items():
        start = F.col(f"{a}t") + at * F.col(f"{a}s")
        area[f"{a}0"] = F.greatest(start, F.col(f"{a}0"))
        area[f"{a}1"] = F.least(start + F.col(f"{a}s"), F.col(f"{a}1"))
    return tiles.withColumns(area).drop("xt", "yt", "xs", "ys", "across", "down")


def _precinct_grids(tiles: DataFrame) -> DataFrame:
    """Each tile's components and resolutions with their precincts: ``first``, ``count`` and ``span`` by axis."""
    rows = tiles.select("*", _up_to(F.col("components"), "int").alias("c"))
    rows = rows.select("*", _up_to(F.col("levels") + 1, "int").alias("resolution"))
    sampling, size = F.get("downsampling", F.col("c")), F.get("precincts", F.col("resolution"))
    for a, length in (("x", "w"), ("y", "h")):
        apart = F.coalesce(sampling[f"d{a}"].cast("bigint"), F.lit(1)) * pow2(F.col("levels") - F.col("resolution"))
        side = F.coalesce(size[length].cast("bigint"), F.lit(WHOLE))
        rows = rows.withColumns({"_apart": apart, "_side": side}).withColumns({
            "_low": ceil_div(F.col(f"{a}0"), F.col("_apart")), "_high": ceil_div(F.col(f"{a}1"), F.col("_apart")),
        })
        first = _floor_div(F.col("_low"), F.col("_side"))
        rows = rows.withColumns({
            f"{a}first": first,
            f"{a}count": F.when(F.col("_high") > F.col("_low"), ceil_div(F.col("_high"), F.col("_side")) - first).otherwise(0),
            f"{a}span": F.col("_apart") * F.col("_side"),
        }).drop("_apart", "_side", "_low", "_high")
    return rows


def packet_order(catalogue: DataFrame) -> DataFrame:
    """Every packet with its ``rank`` (from 1) in the delivery order of its image.

    Returns ``image_id, rank, tile, layer, resolution, c, precinct``.  Images with an
    unknown progression have no rows.  Packets are sorted within their tile, and the
    number of packets before a tile follows from the header, so a large tiled image is
    ranked by many tasks.
    """
    grids = _precinct_grids(_tiles(catalogue))
    count = F.col("xcount") * F.col("ycount")
    totals = grids.groupBy("image_id", "tile").agg(F.sum(count * F.col("layers")).alias("_packets"))
    earlier = Window.partitionBy("image_id").orderBy("tile").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("image_id", "tile", F.coalesce(F.sum("_packets").over(earlier), F.lit(0)).alias("_before"))

    packets = grids.select("*", _up_to(count).alias("precinct"))
    packets = packets.select("*", _up_to(F.col("layers"), "int").alias("layer"))
    at = {"x": F.pmod("precinct", "xcount"), "y": _floor_div(F.col("precinct"), F.col("xcount"))}
    packets = packets.withColumns({
        # The first precinct of a row or column may begin before its tile does.
        f"p{a}": F.greatest((F.col(f"{a}first") + i) * F.col(f"{a}span"), F.col(f"{a}0")) for a, i in at.items()
    })
    keys = []
    for i in range(5):
        key = F.lit(None).cast("bigint")
        for name, names in PACKET_KEYS.items():
            if i < len(names):
                key = F.when(F.col("progression") == name, _long(names[i])).otherwise(key)
        keys.append(key)
    within = F.row_number().over(Window.partitionBy("image_id", "tile").orderBy(*keys))
    return packets.withColumn("_within", within).join(totals, ["image_id", "tile"]).select(
        "image_id", (F.col("_before") + F.col("_within")).alias("rank"), "tile", "layer", "resolution", "c", "precinct"
    )
