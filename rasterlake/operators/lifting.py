"""One-dimensional wavelet lifting as window functions.

A *line* is all rows sharing the ``keys`` columns, ordered by ``pos``
(0..n-1, dense).  Each lifting step reads the two neighbours of a position
with ``lag``/``lead`` over ``Window.partitionBy(keys).orderBy(pos)``; every
step uses the same window, so a whole transform costs one shuffle and one
sort per line direction.  Edges use whole-sample symmetric extension: a
missing left neighbour takes the right one and vice versa (``X[-1] = X[1]``,
``X[n] = X[n-2]``), applied to every intermediate sequence.  A line of length
1 passes unchanged.

Kernels (odd positions become high-pass ``H``, even ones low-pass ``L``):

* ``rev12``: ``H = X[2k+1] - X[2k]``; ``L = X[2k]``.
* ``rev13``: ``H = X[2k+1] - floor((X[2k] + X[2k+2]) / 2)``; ``L = X[2k]``.
* ``rev53``: rev13's ``H``, then ``L = X[2k] + floor((H[k-1] + H[k] + 2) / 4)``.
* ``irv97``: four floating-point steps (predict, update, predict, update)
  then scaling ``H * K``, ``L / K``.

Values are carried as DOUBLE.  For the three reversible kernels every
intermediate is an integer well below 2^53, so the arithmetic is exact and
``floor`` matches integer floor division.  The kernel is a per-row integer
code, so images with different kernels share one plan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Kernel names and the integer codes carried per row.
KERNEL_CODES = {"rev12": 0, "rev13": 1, "rev53": 2, "irv97": 3}
KERNELS = tuple(KERNEL_CODES)
REVERSIBLE = ("rev53", "rev13", "rev12")

# How many neighbours on either side a rebuilt value depends on: one for each step.
REACH = {"rev12": 1, "rev13": 1, "rev53": 2, "irv97": 4}

# CDF 9/7 lifting coefficients and scaling constant (ITU-T T.800 Annex F).
ALPHA = -1.586134342059924
BETA = -0.052980118572961
GAMMA = 0.882911075530934
DELTA = 0.443506852043971
K = 1.230174104914001


def kernel_code(kernel: Column) -> Column:
    """Integer code of a kernel name column (null for unknown names)."""
    expr = F.lit(None).cast("int")
    for name, code in reversed(list(KERNEL_CODES.items())):
        expr = F.when(kernel == name, F.lit(code)).otherwise(expr)
    return expr


def _steps_needed(kernels: Iterable[str] | None) -> tuple[bool, bool]:
    """(needs an update step, needs the 9/7 steps) for the kernels present."""
    ks = set(KERNELS if kernels is None else kernels)
    unknown = ks - set(KERNELS)
    if unknown:
        raise ValueError(f"unknown kernel(s): {sorted(unknown)}")
    return bool(ks & {"rev53", "irv97"}), "irv97" in ks


class _Line:
    """SQL text for one line window: neighbours with symmetric extension at both ends.

    Steps are written as SQL expressions and applied with one ``selectExpr``
    each: the whole step crosses to the JVM as one string instead of dozens
    of column-builder calls, which keeps planning cheap for deep pyramids.
    """

    def __init__(self, keys: Sequence[str], pos: str, kcode: str):
        self.over = f"OVER (PARTITION BY {', '.join(f'`{k}`' for k in keys)} ORDER BY `{pos}`)"
        self.odd = f"(`{pos}` & 1) = 1"
        self.k = f"`{kcode}`"

    def neighbours(self, df: DataFrame, cols: list[str], v: str) -> DataFrame:
        """Add ``_pl``/``_pr``: the values before and after each position (null past the ends)."""
        return df.selectExpr(
            *[f"`{c}`" for c in cols], f"lag(`{v}`, 1) {self.over} AS `_pl`", f"lead(`{v}`, 1) {self.over} AS `_pr`"
        )

    left = "coalesce(`_pl`, `_pr`)"
    right = "coalesce(`_pr`, `_pl`)"

    def case(self, branches: dict[str, str], default: str) -> str:
        """``CASE kcode WHEN <code> THEN ... ELSE default END`` over the given kernels."""
        whens = " ".join(f"WHEN {KERNEL_CODES[name]} THEN {expr}" for name, expr in branches.items())
        return f"CASE {self.k} {whens} ELSE {default} END"


def _step(
    df: DataFrame, line: _Line, cols: list[str], value: str, expr: str, extra: list[str] | None = None
) -> DataFrame:
    """One lifting step: neighbours, then ``value`` replaced by SQL ``expr`` over them."""
    df = line.neighbours(df, cols, value)
    out = [f"{expr} AS `{c}`" if c == value else f"`{c}`" for c in cols]
    return df.selectExpr(*out, *(extra or []))


def forward(
    df: DataFrame,
    keys: Sequence[str],
    pos: str,
    value: str = "w",
    kcode: str = "kcode",
    kernels: Iterable[str] | None = None,
) -> DataFrame:
    """Forward lifting in place: ``value`` becomes L at even and H at odd positions.

    ``kernels`` names the kernels that can occur (it only decides which steps
    are planned; rows pick their kernel from ``kcode``).
    """
    need_update, need_97 = _steps_needed(kernels)
    line = _Line(keys, pos, kcode)
    x, odd = f"`{value}`", line.odd
    cols = list(df.columns)
    l, r = line.left, line.right

    h = line.case(
        {
            "rev12": f"{x} - {l}",
            "rev13": f"{x} - floor(({l} + {r}) / 2)",
            "rev53": f"{x} - floor(({l} + {r}) / 2)",
            "irv97": f"{x} + ({ALPHA!r}) * ({l} + {r})",
        },
        "CAST(NULL AS DOUBLE)",
    )
    extra = [f"{l} IS NULL AS `_single`"] if need_97 else []
    df = _step(df, line, cols, value, f"CASE WHEN {odd} THEN {h} ELSE {x} END", extra)
    keep = cols + (["_single"] if need_97 else [])

    if need_update:
        u = line.case(
            {"rev53": f"{x} + floor(({l} + {r} + 2) / 4)", "irv97": f"{x} + ({BETA!r}) * ({l} + {r})"}, x
        )
        df = _step(df, line, keep, value, f"CASE WHEN NOT {odd} AND {l} IS NOT NULL THEN {u} ELSE {x} END")

    if need_97:
        is97 = f"{line.k} = {KERNEL_CODES['irv97']}"
        df = _step(df, line, keep, value, f"CASE WHEN {odd} AND {is97} THEN {x} + ({GAMMA!r}) * ({l} + {r}) ELSE {x} END")
        d = f"CASE WHEN NOT {odd} AND {is97} AND {l} IS NOT NULL THEN {x} + ({DELTA!r}) * ({l} + {r}) ELSE {x} END"
        df = _step(df, line, keep, value, d)
        scaled = f"CASE WHEN {odd} THEN {x} * {K!r} WHEN `_single` THEN {x} ELSE {x} / {K!r} END"
        df = df.selectExpr(*[f"CASE WHEN {is97} THEN {scaled} ELSE {x} END AS `{c}`" if c == value else f"`{c}`"
                             for c in cols])
    return df


def inverse(
    df: DataFrame,
    keys: Sequence[str],
    pos: str,
    value: str = "w",
    kcode: str = "kcode",
    kernels: Iterable[str] | None = None,
) -> DataFrame:
    """Inverse lifting in place: interleaved L (even) / H (odd) back to samples.

    Undoes the forward steps in reverse order with opposite signs and the
    same edge extension, so ``inverse(forward(x)) == x`` exactly for the
    reversible kernels.
    """
    need_update, need_97 = _steps_needed(kernels)
    line = _Line(keys, pos, kcode)
    x, odd = f"`{value}`", line.odd
    cols = list(df.columns)
    l, r = line.left, line.right

    if need_97:
        is97 = f"{line.k} = {KERNEL_CODES['irv97']}"
        unscaled = f"CASE WHEN {odd} THEN {x} / {K!r} WHEN {l} IS NULL THEN {x} ELSE {x} * {K!r} END"
        df = _step(df, line, cols, value, f"CASE WHEN {is97} THEN {unscaled} ELSE {x} END")
        df = _step(
            df, line, cols, value,
            f"CASE WHEN NOT {odd} AND {is97} AND {l} IS NOT NULL THEN {x} - ({DELTA!r}) * ({l} + {r}) ELSE {x} END",
        )
        df = _step(df, line, cols, value, f"CASE WHEN {odd} AND {is97} THEN {x} - ({GAMMA!r}) * ({l} + {r}) ELSE {x} END")

    if need_update:
        u = line.case(
            {"rev53": f"{x} - floor(({l} + {r} + 2) / 4)", "irv97": f"{x} - ({BETA!r}) * ({l} + {r})"}, x
        )
        df = _step(df, line, cols, value, f"CASE WHEN NOT {odd} AND {l} IS NOT NULL THEN {u} ELSE {x} END")

    p = line.case(
        {
            "rev12": f"{x} + {l}",
            "rev13": f"{x} + floor(({l} + {r}) / 2)",
            "rev53": f"{x} + floor(({l} + {r}) / 2)",
            "irv97": f"{x} - ({ALPHA!r}) * ({l} + {r})",
        },
        "CAST(NULL AS DOUBLE)",
    )
    return _step(df, line, cols, value, f"CASE WHEN {odd} THEN {p} ELSE {x} END")


def split_bands(df: DataFrame, pos: str, band: str = "band", index: str = "k") -> DataFrame:
    """Name the interleaved coefficients: band 'L' (even) or 'H' (odd) and index ``pos >> 1``."""
    return df.withColumn(band, F.when(F.col(pos).bitwiseAND(1) == 1, F.lit("H")).otherwise(F.lit("L"))).withColumn(
        index, F.shiftright(F.col(pos), 1)
    )


def interleave(band: Column, index: Column) -> Column:
    """Line position of a coefficient: ``2k`` for L, ``2k + 1`` for H."""
    return index * 2 + F.when(band == "H", 1).otherwise(0)
