"""Multi-level 2-D wavelet decomposition and reconstruction of rasters.

Each level splits the current LL band: lifting along y (each column), then
along x (each row).  Low-low is ``LL``, high in x ``HL``, high in y ``LH``,
both ``HH``.  Bands of level k get ``detail_level`` k; the final LL gets
``N + 1``.  ``v_idx``/``u_idx`` index a coefficient inside its band.

A component that a task can hold goes through all its levels at once
(:mod:`rasterlake.operators.whole`).  For larger ones every level costs one shuffle
by block forward, and two (one per line direction) back, over a quarter of the
previous level's rows, until what is left fits.  Each level is written once as Parquet, partitioned
by detail level, so deeper levels do not replay the levels above them, an
inverse level reads only its own folder, and a lost executor only recomputes
the current level.

Images may use different kernels and level counts in one run: the kernel is
a per-row code and an image leaves the level loop once its own N is reached.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rasterlake.functions.shapes import ceil_shift
from rasterlake.operators import lifting, whole
from rasterlake.operators.raster import BLOCK, component_extents, grid, in_blocks, in_own_block
from rasterlake.session import ROWS_PER_TASK, fresh_path, per_image, spread, store

BAND_KEYS = ["image_id", "c", "detail_level", "band", "v_idx", "u_idx"]
DETAIL_BANDS = ("HL", "LH", "HH")


def _band_name(hb: F.Column, vb: F.Column) -> F.Column:
    return F.concat(
        F.when(hb == 1, F.lit("H")).otherwise(F.lit("L")), F.when(vb == 1, F.lit("H")).otherwise(F.lit("L"))
    )


def _lines(rows: DataFrame, size: int, line: list[str]) -> DataFrame:
    """``rows`` dealt out by line if there are too many to leave that to the planner."""
    return spread(rows, size, *line) if size > ROWS_PER_TASK else rows


def forward_level(ll: DataFrame, kernels: Iterable[str] | None = None, size: int = 0) -> DataFrame:
    """One 2-D analysis level.

    ``ll``: ``image_id, c, y, x, w, kcode, levels``.  Returns ``image_id, c,
    band, v_idx, u_idx, w, kcode, levels``.  With its number of rows as ``size``, blocks are
    dealt out in parts that suit it.

    A coefficient depends on a few neighbours only, so each block of samples is lifted in
    both directions where one shuffle has brought it, however long its lines are.  A raster
    that comes in blocks (columns ``by, bx``) needs none.
    """
    kernels = tuple(kernels) if kernels is not None else None
    if "bx" not in ll.columns:
        reach = max(lifting.REACH[k] for k in kernels or lifting.KERNELS)
        ll = spread(in_blocks(ll, reach), 2 * size, *BLOCK)  # a task sorts its rows twice
    vert = lifting.forward(ll, [*BLOCK, "x"], "y", kernels=kernels).filter(in_own_block("y", "by"))
    horiz = lifting.forward(vert, [*BLOCK, "y"], "x", kernels=kernels).filter(in_own_block("x", "bx"))
    return horiz.select(
        "image_id", "c",
        _band_name(F.col("x").bitwiseAND(1), F.col("y").bitwiseAND(1)).alias("band"),
        F.shiftright("y", 1).alias("v_idx"), F.shiftright("x", 1).alias("u_idx"), "w", "kcode", "levels",
    )


COEFFS_SCHEMA = (
    "image_id bigint, c int, band string, v_idx int, u_idx int, q double, kcode int, levels int, detail_level int"
)


def read_coeffs(spark: SparkSession, path: str) -> DataFrame:
    """Coefficients in a folder that :func:`decompose` has written, one folder for each detail level."""
    rows = spark.read.schema(COEFFS_SCHEMA).parquet(path)
    return rows.filter("detail_level > 0").select(*BAND_KEYS, "q", "kcode")


def read_low_band(spark: SparkSession, path: str, level: int) -> DataFrame:
    """The low-low band after ``level`` decomposition levels of every image that has so many: ``image_id, c, y, x, w``."""
    rows = spark.read.schema(COEFFS_SCHEMA).parquet(path)
    passed_on = (F.col("detail_level") == -level) & (F.lit(level) > 0)
    final = (F.col("detail_level") == level + 1) & (F.col("band") == "LL")
    return rows.filter(passed_on | final).select(
        "image_id", "c", F.col("v_idx").alias("y"), F.col("u_idx").alias("x"), F.col("q").alias("w")
    )


def read_low_bands(spark: SparkSession, path: str) -> DataFrame:
    """Low-low bands of all images after each of their levels, from 1: ``image_id, level, c, y, x, w``."""
    rows = spark.read.schema(COEFFS_SCHEMA).parquet(path)
    final = (F.col("detail_level") > 1) & (F.col("band") == "LL")
    level = F.when(F.col("detail_level") < 0, -F.col("detail_level")).otherwise(F.col("detail_level") - 1)
    return rows.filter((F.col("detail_level") < 0) | final).select(
        "image_id", level.alias("level"), "c", F.col("v_idx").alias("y"), F.col("u_idx").alias("x"), F.col("q").alias("w")
    )


def decompose(
    samples: DataFrame, max_levels: int, kernels: Iterable[str] | None = None, path: str | None = None
) -> DataFrame:
    """Coefficients of every image: ``image_id, c, detail_level, band, v_idx, u_idx, q, kcode``.

    ``samples``: dense raster rows ``image_id, c, y, x, v, kcode, levels``
    (``levels`` is the image's own N, ``kcode`` its kernel code), read once for
    each of its images with and without levels, so pass a stored table.
    ``max_levels`` bounds the loop (the largest N present).  ``q`` is DOUBLE;
    it holds exact integers for the reversible kernels.

    Each level is written once, to its final place under ``path`` (default: a
    fresh folder in the checkpoint folder).  The low-low band that the next level
    splits lies beside it under the negated level, which readers leave out.
    """
    spark = samples.sparkSession
    path = path or fresh_path(spark, "coeffs")
    kernels = tuple(kernels) if kernels is not None else None

    def write(bands: DataFrame) -> None:
        rows = bands.select(*BAND_KEYS, F.col("w").alias("q"), "kcode", "levels")
        rows.write.mode("append").partitionBy("detail_level").parquet(path)

    ll = samples.select("image_id", "c", "y", "x", F.col("v").cast("double").alias("w"), "kcode", "levels")
    as_band = (F.lit("LL").alias("band"), F.col("y").alias("v_idx"), F.col("x").alias("u_idx"))
    write(ll.filter("levels <= 0").select("*", F.lit(1).alias("detail_level"), *as_band))
    ll = ll.filter("levels >= 1")
    for level in range(1, max_levels + 1):
        parts = whole.by_size(ll)
        write(whole.decompose(parts.small, parts.size, level))
        if parts.large is None:
            break
        place = (
            F.when(F.col("band") != "LL", F.lit(level))
            .when(F.col("levels") == level, F.lit(level + 1))
            .otherwise(F.lit(-level))
        )
        write(forward_level(parts.large, kernels, parts.large.count()).withColumn("detail_level", place))
        ll = spark.read.schema(COEFFS_SCHEMA).parquet(path).filter(F.col("detail_level") == -level).select(
            "image_id", "c", F.col("v_idx").alias("y"), F.col("u_idx").alias("x"), F.col("q").alias("w"), "kcode", "levels"
        ).join(parts.keys, whole.COMPONENT, "left_semi")
    return read_coeffs(spark, path)


def band_layout(extents: DataFrame) -> DataFrame:
    """Expected band sizes: ``image_id, c, detail_level, band, bh, bw`` (plus ``levels``).

    ``extents``: ``image_id, c, ch, cw, levels``.  At level k the LL of level
    k-1 has size (h, w) = ``ceil(extent / 2^(k-1))``; HL is ceil(h/2) x
    floor(w/2), LH floor(h/2) x ceil(w/2), HH floor x floor; the final LL
    (detail level N+1) is ``ceil(extent / 2^N)``.
    """
    lv = extents.select(
        "image_id", "c", "ch", "cw", "levels",
        F.explode(F.sequence(F.lit(1), F.greatest(F.col("levels"), F.lit(0)) + 1)).alias("detail_level"),
    )
    h = ceil_shift(F.col("ch"), F.col("detail_level") - 1)
    w = ceil_shift(F.col("cw"), F.col("detail_level") - 1)
    lv = lv.withColumn("_h", h).withColumn("_w", w)
    hi_h, lo_h = F.shiftright(F.col("_h"), 1), F.shiftright(F.col("_h") + 1, 1)
    hi_w, lo_w = F.shiftright(F.col("_w"), 1), F.shiftright(F.col("_w") + 1, 1)
    final = F.col("detail_level") == F.col("levels") + 1
    bands = F.when(
        final,
        F.array(F.struct(F.lit("LL").alias("band"), F.col("_h").alias("bh"), F.col("_w").alias("bw"))),
    ).otherwise(
        F.array(
            F.struct(F.lit("HL").alias("band"), lo_h.alias("bh"), hi_w.alias("bw")),
            F.struct(F.lit("LH").alias("band"), hi_h.alias("bh"), lo_w.alias("bw")),
            F.struct(F.lit("HH").alias("band"), hi_h.alias("bh"), hi_w.alias("bw")),
        )
    )
    out = lv.select("image_id", "c", "levels", "detail_level", F.explode(bands).alias("b"))
    return out.select("image_id", "c", "levels", "detail_level", "b.band", "b.bh", "b.bw")


def _layout_once(info: DataFrame, max_levels: int | None) -> tuple[DataFrame, int]:
    """Band layout with kernel codes of every image, written once, and the deepest level.

    The layout has a few rows per image, component and level; every level of
    a rebuild reads it, so it is computed once instead of once per level.
    """
    extents = component_extents(info).join(info.select("image_id", "levels", "kcode"), "image_id")
    layout = band_layout(extents.drop("kcode")).join(extents.select("image_id", "c", "kcode"), ["image_id", "c"])
    layout = store(layout)
    if max_levels is None:
        max_levels = int(layout.agg(F.max("levels")).first()[0] or 0)
    return layout, max_levels


class Span(NamedTuple):
    """Part of a grid: rows ``top`` to ``bottom`` and columns ``left`` to ``right``, all included."""

    top: int
    bottom: int
    left: int
    right: int

    @classmethod
    def window(cls, top: int, left: int, height: int, width: int) -> Span:
        """The window of ``height`` by ``width`` whose first position is (``top``, ``left``)."""
        if min(top, left) < 0 or min(height, width) < 1:
            raise ValueError(f"a window needs a place from 0 and a size from 1, got {top, left, height, width}")
        return cls(*(min(edge, (1 << 31) - 8) for edge in (top, top + height - 1, left, left + width - 1)))

    def holds(self, y: str, x: str) -> F.Column:
        return F.col(y).between(self.top, self.bottom) & F.col(x).between(self.left, self.right)


def footprint(window: Span, level: int, deepest: int, kernels: Iterable[str] | None = None) -> dict[int, Span]:
    """Part of every grid from ``level`` to ``deepest`` that a window at ``level`` is rebuilt from.

    A level's bands have half the size of its grid, and each rebuilt line depends on as
    many neighbours more as its kernel reaches.  So deeper spans shrink towards a few
    coefficients, however large the image is.
    """
    reach = max((lifting.REACH[k] for k in (lifting.KERNELS if kernels is None else kernels)), default=0)
    spans = {level: window}
    for k in range(level, deepest):
        spans[k + 1] = Span(*(
            max(0, edge + side * reach) >> 1 for edge, side in zip(spans[k], (-1, 1, -1, 1))
        ))
    return spans


def _dense_band_rows(layout: DataFrame, coeffs: DataFrame | None, span: Span | None = None) -> DataFrame:
    """Rows ``image_id, c, vb, v, hb, u, w, _grid, kcode`` of the bands in ``layout``.

    Grid rows (``_grid`` true, ``w`` null, ``kcode`` set) mark every expected
    position; coefficient rows carry values.  Coefficients of bands not in
    the layout are dropped, and so is everything outside ``span`` in each band.
    """
    top = left = 0
    if span:
        top, left = span.top, span.left
        layout = layout.withColumns({
            "bh": F.least("bh", F.lit(span.bottom + 1)) - top, "bw": F.least("bw", F.lit(span.right + 1)) - left,
        })
        coeffs = coeffs if coeffs is None else coeffs.filter(span.holds("v_idx", "u_idx"))
    cells = grid(
        layout.select("image_id", "c", "detail_level", "band", "bh", "bw", "kcode"),
        height="bh", width="bw", keys=("image_id", "c", "detail_level", "band", "kcode"),
    ).select("image_id", "c", "detail_level", "band", (F.col("y") + top).alias("v_idx"), (F.col("x") + left).alias("u_idx"),
             F.lit(None).cast("double").alias("w"), F.lit(True).alias("_grid"), "kcode")
    if coeffs is not None:
        coef_rows = coeffs.join(
            layout.select("image_id", "c", "detail_level", "band"), ["image_id", "c", "detail_level", "band"],
            "left_semi",
        ).select(*BAND_KEYS, F.col("q").cast("double").alias("w"), F.lit(False).alias("_grid"),
                 F.lit(None).cast("int").alias("kcode"))
        cells = cells.unionByName(coef_rows)
    return cells.select(
        "image_id", "c",
        F.when(F.col("band").substr(2, 1) == "H", 1).otherwise(0).alias("vb"),
        F.col("v_idx").alias("v"),
        F.when(F.col("band").substr(1, 1) == "H", 1).otherwise(0).alias("hb"),
        F.col("u_idx").alias("u"),
        "w", "_grid", "kcode",
    )


def _sizes(bands: DataFrame, rows: F.Column, deepest: int) -> dict[int, int]:
    """Rows of what each level of a rebuild makes, which are all coefficients from that detail level on."""
    counts = {r[0]: r[1] for r in bands.groupBy("detail_level").agg(F.sum(rows)).collect()}
    return {k: sum(n for level, n in counts.items() if level >= k) for k in range(1, deepest + 1)}


def inverse_level(
    rows: DataFrame, kernels: Iterable[str] | None = None, dense: bool = False, size: int = 0
) -> DataFrame:
    """One 2-D synthesis level.

    ``rows``: ``image_id, c, vb, v, hb, u, w, _grid, kcode`` holding the LL of
    this level and its three detail bands.  Grid rows mark expected positions;
    a position without a value is 0; other rows are dropped.  Rows are
    hash-partitioned once by horizontal line, so the per-position reduction
    and the horizontal window share that shuffle.  Returns the rebuilt
    ``image_id, c, y, x, w, kcode`` of the next finer LL, which has about ``size`` rows.
    """
    kernels = tuple(kernels) if kernels is not None else None
    line = ["image_id", "c", "vb", "v"]
    if dense:
        # Complete rows, one per position: the horizontal window's own
        # partitioning by line is the only shuffle before the lifting.
        horiz_in = rows.select(*line, (F.col("u") * 2 + F.col("hb")).alias("x"), "w", "kcode")
        return _inverse_2d(_lines(horiz_in, size, line), line, kernels, size)
    dense_rows = (
        spread(rows, 2 * size, *line)
        .groupBy(*line, "hb", "u")
        .agg(F.max("w").alias("w"), F.max(F.col("_grid").cast("int")).alias("_in"), F.max("kcode").alias("kcode"))
        .filter(F.col("_in") == 1)
        .select(*line, (F.col("u") * 2 + F.col("hb")).alias("x"), F.coalesce(F.col("w"), F.lit(0.0)).alias("w"),
                "kcode")
    )
    return _inverse_2d(dense_rows, line, kernels, size)


def _inverse_2d(horiz_in: DataFrame, line: list[str], kernels: tuple[str, ...] | None, size: int) -> DataFrame:
    """Inverse lifting along x within each line, then along y within each column."""
    horiz = lifting.inverse(horiz_in, line, "x", kernels=kernels)
    vert_in = horiz.select("image_id", "c", "x", (F.col("v") * 2 + F.col("vb")).alias("y"), "w", "kcode")
    column = ["image_id", "c", "x"]
    vert = lifting.inverse(_lines(vert_in, size, column), column, "y", kernels=kernels)
    return vert.select("image_id", "c", "y", "x", "w", "kcode")


def reconstruct(
    coeffs: DataFrame | None,
    info: DataFrame,
    level: int = 0,
    zero_below: int = 0,
    kernels: Iterable[str] | None = None,
    max_levels: int | None = None,
    dense: bool = False,
    window: Span | None = None,
) -> DataFrame:
    """Rebuild images at resolution ``level`` from coefficients.

    ``dense=True`` is for a complete coefficient table without copies that
    carries each row's ``kcode`` (as :func:`decompose` returns it): every
    position is present, so no expected-position grid, union or per-position
    reduction is planned and each level shuffles only its own coefficients.

    ``coeffs``: ``image_id, c, detail_level, band, v_idx, u_idx, q`` (copies
    allowed; a missing coefficient counts as 0).  ``info``: one row per image
    with ``image_id, levels, kcode, height, width, num_components,
    downsampling``.  Detail levels ``1..zero_below`` are treated as all zero
    and never read.  Images with ``levels < max(level, zero_below)`` are
    skipped.  Returns ``image_id, c, y, x, w`` (DOUBLE, unrounded, unclipped).

    The loop runs from the deepest level present down to ``level + 1``; an
    image joins the loop at its own N with its stored LL.  Each level reads
    only the coefficients of its own detail level (a partition filter on a
    store partitioned by ``detail_level``).

    With a ``window`` on the grid of ``level``, only its positions are rebuilt and only
    coefficients in its :func:`footprint` are read.  An image is then known by its
    low-low band.
    """
    if level < 0:
        raise ValueError(f"level must be >= 0, got {level}")
    if zero_below and level > zero_below:
        raise ValueError("the output level may not exceed the number of discarded detail levels")
    if dense:
        if window:
            raise ValueError("a window is read from coefficients that may be incomplete")
        return _reconstruct_dense(coeffs, info, level, zero_below, kernels, max_levels)
    info = info.filter(F.col("levels") >= max(level, zero_below))
    if coeffs is not None:
        # Only images that have a stored pyramid are rebuilt; a catalogue row
        # without any coefficient is not a zero image.
        present = coeffs.filter(F.col("detail_level") > zero_below)
        if window:
            present = present.filter(F.col("band") == "LL")
        present = present.select("image_id").distinct()
        info = info.join(present, "image_id", "left_semi")
    layout, max_levels = _layout_once(info, max_levels)
    sizes = _sizes(layout, F.col("bh").cast("bigint") * F.col("bw"), max_levels)
    spans = footprint(window, level, max(level, max_levels), kernels) if window else {}

    def final_ll(images_with_levels: int) -> DataFrame:
        lay = layout.filter((F.col("band") == "LL") & (F.col("levels") == images_with_levels))
        co = None
        if coeffs is not None:
            co = coeffs.filter((F.col("detail_level") == images_with_levels + 1) & (F.col("band") == "LL"))
        return _dense_band_rows(lay, co, spans.get(images_with_levels))

    def details(detail_level: int) -> DataFrame:
        lay = layout.filter((F.col("band") != "LL") & (F.col("detail_level") == detail_level))
        co = None
        if coeffs is not None and detail_level > zero_below:
            co = coeffs.filter((F.col("detail_level") == detail_level) & (F.col("band") != "LL"))
        return _dense_band_rows(lay, co, spans.get(detail_level))

    current = None
    for k in range(max_levels, level, -1):
        rows = final_ll(k).unionByName(details(k))
        if current is not None:
            rows = rows.unionByName(
                current.select(
                    "image_id", "c", F.lit(0).alias("vb"), F.col("y").alias("v"), F.lit(0).alias("hb"),
                    F.col("x").alias("u"), "w", F.lit(True).alias("_grid"), "kcode",
                )
            )
        # Each rebuilt level is written once: the next level's plan starts from
        # it, which keeps planning flat and bounds recomputation after a lost
        # executor to one level.
        rebuilt = inverse_level(rows, kernels, size=0 if window else sizes[k])
        # Values at the edges of a span lack neighbours; the next level's span leaves them out.
        current = store(rebuilt.filter(spans[k - 1].holds("y", "x")) if window else rebuilt)
    # Images whose N equals the requested level: their stored LL is the answer.
    direct = (
        final_ll(level)
        .groupBy("image_id", "c", "v", "u")
        .agg(F.max("w").alias("w"), F.max(F.col("_grid").cast("int")).alias("_in"))
        .filter(F.col("_in") == 1)
        .select("image_id", "c", F.col("v").alias("y"), F.col("u").alias("x"),
                F.coalesce("w", F.lit(0.0)).alias("w"))
    )
    if current is None:
        return direct
    return direct.unionByName(current.drop("kcode"))


def _band_rows(co: DataFrame, zeroed: bool = False) -> DataFrame:
    """Coefficient rows as ``image_id, c, vb, v, hb, u, w, kcode`` (``w`` 0 when ``zeroed``)."""
    return co.select(
        "image_id", "c",
        F.when(F.col("band").substr(2, 1) == "H", 1).otherwise(0).alias("vb"),
        F.col("v_idx").alias("v"),
        F.when(F.col("band").substr(1, 1) == "H", 1).otherwise(0).alias("hb"),
        F.col("u_idx").alias("u"),
        (F.lit(0.0) if zeroed else F.col("q").cast("double")).alias("w"),
        "kcode",
    )


def _reconstruct_dense(
    coeffs: DataFrame,
    info: DataFrame,
    level: int,
    zero_below: int,
    kernels: Iterable[str] | None,
    max_levels: int | None,
) -> DataFrame:
    """:func:`reconstruct` over a complete coefficient table carrying ``kcode``."""
    lowest = max(level, zero_below)
    if lowest > 0:
        kept = per_image(info.filter(F.col("levels") >= lowest).select("image_id"))
        coeffs = coeffs.join(kept, "image_id", "left_semi")
    parts = whole.by_size(coeffs)
    small = whole.rebuild(parts.small, parts.size, level, zero_below).drop("level")
    if parts.large is None:
        return small
    coeffs = parts.large
    if max_levels is None:
        max_levels = int(info.agg(F.max("levels")).first()[0] or 0)
    sizes = _sizes(coeffs, F.lit(1), max_levels)
    current = None
    for k in range(max_levels, level, -1):
        ll = coeffs.filter((F.col("detail_level") == k + 1) & (F.col("band") == "LL"))
        details = coeffs.filter((F.col("detail_level") == k) & (F.col("band") != "LL"))
        rows = _band_rows(ll).unionByName(_band_rows(details, zeroed=k <= zero_below))
        if current is not None:
            rows = rows.unionByName(
                current.select(
                    "image_id", "c", F.lit(0).alias("vb"), F.col("y").alias("v"), F.lit(0).alias("hb"),
                    F.col("x").alias("u"), "w", "kcode",
                )
            )
        current = store(inverse_level(rows, kernels, dense=True, size=sizes[k]))
    direct = coeffs.filter((F.col("detail_level") == level + 1) & (F.col("band") == "LL")).select(
        "image_id", "c", F.col("v_idx").alias("y"), F.col("u_idx").alias("x"), F.col("q").cast("double").alias("w")
    )
    if current is not None:
        direct = direct.unionByName(current.drop("kcode"))
    return small.unionByName(direct)


def reconstruct_levels(
    coeffs: DataFrame,
    info: DataFrame,
    lowest: int = 1,
    kernels: Iterable[str] | None = None,
    max_levels: int | None = None,
    dense: bool = False,
) -> DataFrame:
    """Every reduced level ``lowest..N`` of every image from one inverse pass.

    The inverse from the deepest level passes through each coarser level on
    its way down, so all of them come out of one plan: ``image_id, level, c,
    y, x, w``.  Level N of an image is its stored LL.  ``dense`` as in
    :func:`reconstruct`.
    """
    if dense:
        return _reconstruct_levels_dense(coeffs, info, lowest, kernels, max_levels)
    layout, max_levels = _layout_once(info, max_levels)
    sizes = _sizes(layout, F.col("bh").cast("bigint") * F.col("bw"), max_levels)

    def final_ll(n: int) -> DataFrame:
        lay = layout.filter((F.col("band") == "LL") & (F.col("levels") == n))
        return _dense_band_rows(lay, coeffs.filter((F.col("detail_level") == n + 1) & (F.col("band") == "LL")))

    def details(k: int) -> DataFrame:
        lay = layout.filter((F.col("band") != "LL") & (F.col("detail_level") == k))
        return _dense_band_rows(lay, coeffs.filter((F.col("detail_level") == k) & (F.col("band") != "LL")))

    outputs = []
    for n in range(max(lowest, 0), max_levels + 1):
        direct = (
            final_ll(n).groupBy("image_id", "c", "v", "u")
            .agg(F.max("w").alias("w"), F.max(F.col("_grid").cast("int")).alias("_in"))
            .filter(F.col("_in") == 1)
            .select("image_id", F.lit(n).alias("level"), "c", F.col("v").alias("y"), F.col("u").alias("x"),
                    F.coalesce("w", F.lit(0.0)).alias("w"))
        )
        outputs.append(direct)
    current = None
    for k in range(max_levels, max(lowest, 0), -1):
        rows = final_ll(k).unionByName(details(k))
        if current is not None:
            rows = rows.unionByName(
                current.select(
                    "image_id", "c", F.lit(0).alias("vb"), F.col("y").alias("v"), F.lit(0).alias("hb"),
                    F.col("x").alias("u"), "w", F.lit(True).alias("_grid"), "kcode",
                )
            )
        current = store(inverse_level(rows, kernels, size=sizes[k]))
        outputs.append(current.select("image_id", F.lit(k - 1).alias("level"), "c", "y", "x", "w"))
    if not outputs:
        # No image reaches ``lowest``: an empty result with the usual columns.
        return coeffs.sparkSession.createDataFrame(
            [], "image_id bigint, level int, c int, y int, x int, w double"
        )
    out = outputs[0]
    for o in outputs[1:]:
        out = out.unionByName(o)
    return out


def _reconstruct_levels_dense(
    coeffs: DataFrame, info: DataFrame, lowest: int, kernels: Iterable[str] | None, max_levels: int | None
) -> DataFrame:
    """:func:`reconstruct_levels` over a complete coefficient table carrying ``kcode``."""
    lowest, parts = max(lowest, 0), whole.by_size(coeffs)
    small = whole.rebuild(parts.small, parts.size, lowest, every=True)
    if parts.large is None:
        return small
    coeffs = parts.large
    if max_levels is None:
        max_levels = int(info.agg(F.max("levels")).first()[0] or 0)
    sizes = _sizes(coeffs, F.lit(1), max_levels)
    stored_ll = coeffs.filter((F.col("band") == "LL") & (F.col("detail_level") >= lowest + 1)).select(
        "image_id", (F.col("detail_level") - 1).alias("level"), "c", F.col("v_idx").alias("y"),
        F.col("u_idx").alias("x"), F.col("q").cast("double").alias("w"),
    )
    outputs = [small, stored_ll]
    current = None
    for k in range(max_levels, lowest, -1):
        ll = coeffs.filter((F.col("detail_level") == k + 1) & (F.col("band") == "LL"))
        details = coeffs.filter((F.col("detail_level") == k) & (F.col("band") != "LL"))
        rows = _band_rows(ll).unionByName(_band_rows(details))
        if current is not None:
            rows = rows.unionByName(
                current.select(
                    "image_id", "c", F.lit(0).alias("vb"), F.col("y").alias("v"), F.lit(0).alias("hb"),
                    F.col("x").alias("u"), "w", "kcode",
                )
            )
        current = store(inverse_level(rows, kernels, dense=True, size=sizes[k]))
        outputs.append(current.select("image_id", F.lit(k - 1).alias("level"), "c", "y", "x", "w"))
    out = outputs[0]
    for o in outputs[1:]:
        out = out.unionByName(o)
    return out
