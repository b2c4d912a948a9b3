"""Cataloguing codestream headers from binary files (ITU-T T.800 main header).

A bare codestream starts with the SOC marker ``FF4F``; the main header is a
run of marker segments (two marker bytes, then a two-byte length that counts
itself and the payload) ending at the first SOT marker ``FF90``.  The walk
follows the lengths segment by segment, so a marker-like byte pair inside
another segment (for example in a comment) is never mistaken for a segment.

A header may be of any size.  Most end within a few segments; only rows that
are still walking after :data:`FIRST_SEGMENTS` go on, in bouts, for as many as their
bytes can hold.  Fields are sliced from the content where it was read: file bodies
are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rasterlake.functions.bytes import bytes_at, uint_at
from rasterlake.functions.evaluate import evaluated_once
from rasterlake.operators.order import CODESTREAM_PAGE
from rasterlake.session import broadcast_if_small, store
from rasterlake.sources import kernels, versioned

FIRST_SEGMENTS = 64
PROGRESSION_NAMES = ["LRCP", "RLCP", "RPCL", "PCRL", "CPRL"]

# Largest width or height of an image that the catalogue takes.
MAX_EXTENT = (1 << 31) - 1
TOO_LARGE = "too_large"

SOC, SOT = 0xFF4F, 0xFF90
SIZ, COD, TLM, ATK = 0xFF51, 0xFF52, 0xFF55, 0xFF79

_SEGMENTS = "array<struct<m:int,pos:int,len:int>>"
_WALK = f"struct<data:binary,pos:int,state:string,segs:{_SEGMENTS}>"


def read_codestream_folder(spark: SparkSession, path: str) -> DataFrame:
    """Files of a folder as codestream rows ``path, modification_time, length, content``."""
    files = spark.read.format("binaryFile").load(path)
    return files.select("path", F.col("modificationTime").alias("modification_time"), "length", "content")


def _walk(start: Column, steps: Column) -> Column:
    """Follow at most one segment per element of ``steps`` from the state ``start``.

    The state carries the content along: reading a field of the row instead would copy
    the whole content every time.
    """

    def step(acc: Column, _i: Column) -> Column:
        content, pos = acc["data"], acc["pos"]
        marker, length = uint_at(content, pos, 2), uint_at(content, pos + 2, 2)
        state = (
            F.when(marker.isNull(), F.lit("truncated"))
            .when(marker == SOT, F.lit("ok"))
            .when(marker < 0xFF00, F.lit("bad_marker"))
            .when(length.isNull() | (length < 2) | (pos + 2 + length > F.length(content)), F.lit("truncated"))
            .otherwise(F.lit("walking"))
        )
        here = F.struct(marker.cast("int").alias("m"), pos.alias("pos"), length.cast("int").alias("len"))
        read_later = (state == "walking") & marker.isin(SIZ, COD, TLM, ATK)
        moved = F.struct(
            content.alias("data"),
            F.when(state == "walking", pos + 2 + length).otherwise(pos).cast("int").alias("pos"),
            state.alias("state"),
            F.when(read_later, F.array_append(acc["segs"], here)).otherwise(acc["segs"]).alias("segs"),
        ).cast(_WALK)
        return F.when(acc["state"] == "walking", moved).otherwise(acc)

    return F.aggregate(steps, start, step)


def with_walk(files: DataFrame, content: str = "content") -> DataFrame:
    """Add ``_walk``: ``pos`` and ``state`` at the end of the header, and its SIZ, COD, TLM and ATK segments.

    ``state`` ends as 'ok' (reached SOT at ``pos``), 'truncated' (ran past the
    bytes) or 'bad_marker' (a segment does not start with FF).
    """
    data, none = F.col(content), F.array().cast("array<int>")
    # So many bouts of so many segments reach the end of the bytes, and neither list is long.
    bout = F.sequence(F.lit(1), F.ceil(F.sqrt(F.length(data) / 4)).cast("int"))

    def while_walking(walk: Column, steps: Column) -> Column:
        return F.when(walk["state"] == "walking", steps).otherwise(none)

    start = F.struct(
        data.alias("data"), F.lit(2).alias("pos"), F.lit("walking").alias("state"), F.array().alias("segs")
    ).cast(_WALK)
    few = _walk(start, F.sequence(F.lit(1), F.lit(FIRST_SEGMENTS)))
    # A list of one holds the state after the first segments, so that it is computed once.
    walked = F.aggregate(
        F.array(few), start, lambda _start, first: F.aggregate(
            while_walking(first, bout), first, lambda acc, _i: _walk(acc, while_walking(acc, bout))
        ),
        lambda end: F.struct(end["pos"].alias("pos"), end["state"].alias("state"), end["segs"].alias("segs")),
    )
    return files.select("*", evaluated_once(F.when(uint_at(data, 0, 2) == SOC, walked)).alias("_walk"))


def _segments(marker: int) -> Column:
    return F.filter("_walk.segs", lambda s: s["m"] == marker)


def _entry_widths(stlm: Column) -> tuple[Column, Column]:
    """Bytes of an entry's tile index and of its length."""
    kind = F.shiftright(stlm, 4).bitwiseAND(3)
    index = F.when(kind == 0, 0).when(kind == 1, 1).otherwise(2)
    return index, F.when(F.shiftright(stlm, 6).bitwiseAND(1) == 1, 4).otherwise(2)


def _entries(data: Column, at: Column) -> tuple[Column, Column]:
    """Number of entries of the length index whose marker is at ``at``, and a reader of the i-th length."""
    index, width = _entry_widths(uint_at(data, at + 5, 1))
    count = F.floor((uint_at(data, at + 2, 2) - 4) / (index + width)).cast("int")
    return count, lambda i: uint_at(data, at + 6 + i * (index + width) + index, width)


def _tile_parts(data: Column) -> Column:
    """Lengths of all TLM segments, joined in the order of their own index."""

    def read(segment: Column) -> Column:
        count, length = _entries(data, segment["pos"])
        numbers = F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))
        return F.struct(
            uint_at(data, segment["pos"] + 4, 1).alias("order"), segment["pos"].alias("pos"),
            F.transform(numbers, length).alias("lengths"),
        )

    ordered = F.array_sort(F.transform(_segments(TLM), read))
    return F.when(F.size(_segments(TLM)) > 0, F.flatten(F.transform(ordered, lambda s: s["lengths"])))


def _power(exponent: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1), exponent.cast("int"))


CATALOG_COLUMNS = [
    "path", "width", "height", "num_components", "bit_depth", "is_signed", "levels", "progression", "layers",
    "block_w", "block_h", "transform", "has_atk", "header_size", "tile_parts",
]
HEADER_COLUMNS = CATALOG_COLUMNS[1:]


def scan(files: DataFrame, content: str = "content") -> DataFrame:
    """Parse every row's codestream bytes: header columns plus ``reason`` (null when accepted)."""
    data = F.col(content)
    siz, cod = F.get(_segments(SIZ), 0), F.get(_segments(COD), 0)
    walked = with_walk(files, content).select("*", siz["pos"].alias("_siz"), cod["pos"].alias("_cod"))
    ps, pc = F.col("_siz"), F.col("_cod")
    depth = uint_at(data, ps + 40, 1)
    width, height = (uint_at(data, ps + at, 4) - uint_at(data, ps + at + 8, 4) for at in (6, 10))
    reason = (
        F.when(data.isNull() | (F.length(data) == 0), F.lit("empty"))
        .when(F.col("_walk").isNull(), F.lit("not_codestream"))
        .when(F.col("_walk.state") != "ok", F.col("_walk.state"))
        .when(ps.isNull(), F.lit("missing_siz"))
        .when(pc.isNull(), F.lit("missing_cod"))
        .when(siz["len"] < 41, F.lit("truncated"))
        .when(F.greatest(width, height) > MAX_EXTENT, F.lit(TOO_LARGE))
    )
    return walked.select(
        "*",
        width.try_cast("int").alias("width"),
        height.try_cast("int").alias("height"),
        uint_at(data, ps + 38, 2).cast("int").alias("num_components"),
        (depth.bitwiseAND(127) + 1).cast("int").alias("bit_depth"),
        (depth >= 128).alias("is_signed"),
        uint_at(data, pc + 9, 1).cast("int").alias("levels"),
        F.get(F.array(*map(F.lit, PROGRESSION_NAMES)), uint_at(data, pc + 5, 1).cast("int")).alias("progression"),
        uint_at(data, pc + 6, 2).cast("int").alias("layers"),
        _power(uint_at(data, pc + 10, 1) + 2).alias("block_w"),
        _power(uint_at(data, pc + 11, 1) + 2).alias("block_h"),
        uint_at(data, pc + 13, 1).cast("int").alias("transform"),
        (F.size(_segments(ATK)) > 0).alias("has_atk"),
        F.col("_walk.pos").cast("bigint").alias("header_size"),
        _tile_parts(data).alias("tile_parts"),
        reason.alias("reason"),
    )


def accepted(files: DataFrame, content: str = "content") -> DataFrame:
    """Scanned rows with a whole header, even of images that are too large for the catalogue."""
    return scan(files, content).filter(F.col("reason").isNull() | (F.col("reason") == TOO_LARGE))


def split_scan(scanned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(catalogue of accepted codestreams, other files with a reason) of scanned rows."""
    good = scanned.filter(F.col("reason").isNull()).select(*CATALOG_COLUMNS)
    return good, scanned.filter(F.col("reason").isNotNull()).select("path", "length", "reason")


def scan_codestreams(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(catalogue of accepted bare codestreams, quarantine of other files with a reason)."""
    return split_scan(scan(files))


def scan_job(files: DataFrame, out_root: str, on_error: str = "quarantine") -> dict[str, int]:
    """Scan ``files`` and publish the tables ``catalog`` and ``quarantine`` under ``out_root``.

    File bytes are read once: the parsed rows, without content, are written first.
    With ``on_error='raise'`` an unparseable file raises instead of going to
    quarantine, and nothing is published.
    """
    scanned = store(scan(files).select(*CATALOG_COLUMNS, "length", "reason"), "scan")
    if on_error == "raise":
        bad = scanned.filter(F.col("reason").isNotNull()).select("path", "reason").first()
        if bad:
            raise ValueError(f"unparseable codestream {bad['path']}: {bad['reason']}")
    good, bad = split_scan(scanned)
    versioned.publish(files.sparkSession, out_root, {"catalog": good, "quarantine": bad})
    return {"catalogued": good.count(), "quarantined": bad.count()}


def size_header(files: DataFrame) -> DataFrame:
    """SIZ segment of accepted codestreams: extent, offsets, tile grid and per-component fields."""
    data, p = F.col("content"), F.col("_siz")

    def pair(at: int, first: str, second: str) -> Column:
        return F.struct(uint_at(data, p + at, 4).alias(first), uint_at(data, p + at + 4, 4).alias(second))

    def component(i: Column) -> Column:
        depth = uint_at(data, p + 40 + i * 3, 1)
        return F.struct(
            (depth.bitwiseAND(127) + 1).cast("int").alias("bit_depth"), (depth >= 128).alias("is_signed"),
            uint_at(data, p + 41 + i * 3, 1).cast("int").alias("dx"),
            uint_at(data, p + 42 + i * 3, 1).cast("int").alias("dy"),
        )

    n = F.col("num_components")
    numbers = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    return accepted(files).select(
        "path",
        (uint_at(data, p + 6, 4) - uint_at(data, p + 14, 4)).alias("width"),
        (uint_at(data, p + 10, 4) - uint_at(data, p + 18, 4)).alias("height"),
        pair(14, "x", "y").alias("image_offset"),
        pair(22, "w", "h").alias("tile_size"),
        pair(30, "x", "y").alias("tile_offset"),
        F.transform(numbers, component).alias("components"),
    )


def _with_kernel(scanned: DataFrame, content: str) -> DataFrame:
    """Add the lifting kernel that the coding segment names by number (from 2 on): ``_segment`` and, decoded, ``_kernel``."""
    data = F.col(content)
    named = F.filter(_segments(ATK), lambda s: uint_at(data, s["pos"] + 5, 1) == F.col("transform"))
    segment = F.when(F.col("transform") >= 2, F.get(named, 0))
    scanned = scanned.withColumn("_segment", bytes_at(data, segment["pos"] + 4, segment["len"] - 2))
    kernel = kernels.lifting_kernel(F.col("_segment"))
    decoded = F.when(F.col("_kernel.steps").isNotNull(), F.col("_kernel"))
    return scanned.withColumn("_kernel", kernel).withColumn("_kernel", decoded)


def coding_header(files: DataFrame) -> DataFrame:
    """COD fields and the lifting kernel of accepted codestreams: ``path, cod, kernel``.

    ``kernel`` is null for the two standard transforms and when its segment is
    missing or cut short.
    """
    data, pc = F.col("content"), F.col("_cod")
    style, levels = uint_at(data, pc + 4, 1), F.col("levels")
    # With bit 0 of the style set, one precinct-size byte per resolution follows (width low, height high).
    size = F.transform(F.sequence(F.lit(0), levels), lambda i: uint_at(data, pc + 14 + i, 1))
    precincts = F.transform(
        size, lambda b: F.struct(_power(b.bitwiseAND(15)).alias("w"), _power(F.shiftright(b, 4)).alias("h"))
    )
    complete = (style.bitwiseAND(1) == 1) & (uint_at(data, pc + 2, 2) >= 13 + levels)
    cod = F.struct(
        style.cast("int").alias("scod"), "progression", "layers",
        (uint_at(data, pc + 8, 1) == 1).alias("color_transform"), "levels", "block_w", "block_h",
        uint_at(data, pc + 12, 1).cast("int").alias("block_style"), "transform",
        F.when(complete, precincts).alias("precincts"),
    )
    return _with_kernel(accepted(files), "content").select("path", cod.alias("cod"), F.col("_kernel").alias("kernel"))


def file_kernels(headers: DataFrame) -> DataFrame:
    """Lifting steps of accepted headers (path, header), and whether reduced reads are exact subsamples.

    The standard transforms 0 (irreversible) and 1 (reversible) both update
    the samples that a reduced read keeps.
    """
    kernel, transform = F.col("_kernel"), F.col("transform")
    return _with_kernel(accepted(headers, "header"), "header").select(
        "path", "transform",
        F.when(transform < 2, transform == 1).otherwise(kernel["reversible"]).alias("reversible"),
        F.when(transform < 2, F.lit(False)).otherwise(kernel["predict_only"]).alias("predict_only"),
        kernel["steps"].alias("steps"),
    )


def reversible_segments(headers: DataFrame) -> DataFrame:
    """``path`` and ``segment``, the described kernel's own bytes, of accepted headers whose kernel is reversible."""
    described = _with_kernel(accepted(headers, "header"), "header").filter(F.col("_kernel.reversible"))
    return described.select("path", F.col("_segment").alias("segment"))


def with_found_index(scanned: DataFrame, content: str = "content") -> DataFrame:
    """Add ``_at`` and ``_count``: the length index as a byte-scanning reader finds it.

    It takes the first byte pair FF 55 in the first ``min(header_size, 200)``
    bytes, even inside another segment.
    """
    data = F.col(content)
    limit = F.least(F.col("header_size"), F.lit(200)).cast("int")
    head = F.hex(bytes_at(data, 0, limit))
    hits = F.filter(
        F.sequence(F.lit(0), limit - 2), lambda i: F.call_function("substr", head, i * 2 + 1, F.lit(4)) == "FF55"
    )
    found = scanned.select("*", evaluated_once(F.array_min(hits)).alias("_at"))
    return found.withColumn("_count", _entries(data, F.col("_at"))[0])


def index_lengths(n: Column, content: str = "content") -> Column:
    """The first ``n`` lengths of the found index, null unless all of them lie inside the header."""
    data, at = F.col(content), F.col("_at")
    index, width = _entry_widths(uint_at(data, at + 5, 1))
    within = at + 6 + n * (index + width) <= F.col("header_size")
    return F.when(within & (n > 0), F.transform(F.sequence(F.lit(0), n - 1), _entries(data, at)[1]))


def tile_part_index(files: DataFrame) -> DataFrame:
    """The found tile-part index of accepted codestreams, and whether it supports partial reads.

    It does if it has one entry per resolution and all entries lie inside the header.
    """
    indexed = with_found_index(accepted(files))
    whole = F.when(F.col("_count") == F.col("levels") + 1, index_lengths(F.col("_count")))
    return indexed.select(
        "path", F.col("_at").isNotNull().alias("found"), F.col("_count").alias("count"),
        whole.isNotNull().alias("usable"), whole.alias("lengths"),
    )


EXTENT_COLUMNS = [
    "path", "page", "byte_offset", "nbytes", "width", "height", "num_components", "bit_depth", "is_signed",
    "levels", "progression", "transform", "header_size", "tile_parts",
]


def page_extents(files: DataFrame, pages: DataFrame) -> DataFrame:
    """Codestream pages with their bytes: ``path, page, byte_offset, nbytes, extent, extent_reason``.

    Pages are gathered into one list per container and brought to the files, whose
    contents stay where they are read; unknown containers are found by path alone.
    """
    listed = pages.filter(F.col("compression") == CODESTREAM_PAGE).select("path", "page", "byte_offset", "nbytes")
    listed = listed.dropDuplicates(["path", "page"])
    by_path = listed.groupBy("path").agg(F.collect_list(F.struct("page", "byte_offset", "nbytes")).alias("_pages"))
    known = files.select("path", "length", "content").join(broadcast_if_small(by_path), "path")
    known = known.select("path", "length", "content", F.inline("_pages"))
    bad = F.when(F.col("nbytes").isNull(), F.lit("no_length")).when(
        F.col("byte_offset") + F.col("nbytes") > F.col("length"), F.lit("beyond_file")
    )
    known = known.select(
        "path", "page", "byte_offset", "nbytes",
        F.when(bad.isNull(), bytes_at(F.col("content"), F.col("byte_offset"), F.col("nbytes"))).alias("extent"),
        bad.alias("extent_reason"),
    )
    unknown = listed.join(files.select("path"), "path", "left_anti").select(
        "path", "page", "byte_offset", "nbytes", F.lit(None).cast("binary").alias("extent"),
        F.when(F.col("nbytes").isNull(), F.lit("no_length")).otherwise(F.lit("unknown_path")).alias("extent_reason"),
    )
    return known.unionByName(unknown)


def scan_pages(files: DataFrame, pages: DataFrame) -> DataFrame:
    """Header columns and ``reason`` (null when accepted) of every codestream page of container files."""
    parsed = scan(page_extents(files, pages), "extent")
    return parsed.withColumn("reason", F.coalesce("extent_reason", "reason"))


def split_pages(scanned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(catalogue of accepted pages, other pages with a reason) of scanned pages."""
    good = scanned.filter(F.col("reason").isNull()).select(*EXTENT_COLUMNS)
    return good, scanned.filter(F.col("reason").isNotNull()).select("path", "page", "byte_offset", "nbytes", "reason")


def scan_extents(files: DataFrame, pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(catalogue of codestreams embedded in container files, quarantine of other codestream pages)."""
    return split_pages(scan_pages(files, pages))


def scan_pages_job(files: DataFrame, pages: DataFrame, out_root: str) -> None:
    """Publish the tables ``catalog`` and ``quarantine`` of container pages under ``out_root``."""
    scanned = store(scan_pages(files, pages).select(*EXTENT_COLUMNS, "reason"), "pages")
    good, bad = split_pages(scanned)
    versioned.publish(files.sparkSession, out_root, {"catalog": good, "quarantine": bad})


def archive_entries(files: DataFrame, pages: DataFrame) -> DataFrame:
    """Every codestream of the archive with its ``status``, parsed header and found index.

    Bare files are those without any page row; of containers, each codestream page is
    an entry.  ``status`` is ok, bad_extent, not_codestream or bad_header.
    """
    bare = files.join(broadcast_if_small(pages.select("path").distinct()), "path", "left_anti").select(
        "path", F.lit(None).cast("int").alias("page"), F.lit(0).cast("bigint").alias("byte_offset"),
        F.col("length").alias("nbytes"), F.col("content").alias("extent"),
        F.lit(None).cast("string").alias("extent_reason"),
    )
    parsed = scan(bare.unionByName(page_extents(files, pages)), "extent")
    status = (
        F.when(F.col("extent_reason").isNotNull(), F.lit("bad_extent"))
        .when(F.col("reason").isin("empty", "not_codestream"), F.lit("not_codestream"))
        .when(F.col("reason").isNotNull(), F.lit("bad_header"))
        .otherwise(F.lit("ok"))
    )
    return parsed.withColumn("status", status).withColumnRenamed("byte_offset", "start")


def inventory(entries: DataFrame) -> DataFrame:
    """The archive's entries with the array shape and type that a reader would return for them."""
    ok, depth = F.col("status") == "ok", F.col("bit_depth")
    dtype = F.when(depth.isin(8, 16, 32), F.concat(F.when(F.col("is_signed"), "int").otherwise("uint"), depth))
    return entries.select(
        "path", "page", "start", "nbytes", "status",
        *[F.when(ok, F.col(c)).alias(c) for c in ("height", "width", "num_components")],
        F.when(ok, dtype).alias("dtype"), F.when(ok, F.col("levels")).alias("levels"),
    )


def inventory_job(files: DataFrame, pages: DataFrame, out_root: str) -> None:
    """Publish the ``catalog`` of readable entries and the ``quarantine`` of all others under ``out_root``."""
    listed = store(inventory(archive_entries(files, pages)), "inventory")
    versioned.publish(files.sparkSession, out_root, {
        "catalog": listed.filter("status = 'ok'"), "quarantine": listed.filter("status != 'ok'"),
    })
