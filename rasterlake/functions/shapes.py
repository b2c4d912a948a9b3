"""Integer shape arithmetic: ceil division, powers of two, level extents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def shl(value: Column, bits: Column | int) -> Column:
    """``value << bits`` where ``bits`` may be a column."""
    return F.call_function("shiftleft", value, bits if isinstance(bits, Column) else F.lit(bits))


def shr(value: Column, bits: Column | int) -> Column:
    """``value >> bits`` (arithmetic, i.e. floor division by ``2^bits``); ``bits`` may be a column."""
    return F.call_function("shiftright", value, bits if isinstance(bits, Column) else F.lit(bits))


def pow2(level: Column | int) -> Column:
    """``2^level`` as BIGINT."""
    return shl(F.lit(1).cast("bigint"), level)


def ceil_div(a: Column, b: Column) -> Column:
    """``ceil(a / b)`` for non-negative ``a`` and positive ``b``, in integers."""
    top = a + b - 1
    return ((top - F.pmod(top, b)) / b).cast("bigint")


def ceil_shift(d: Column, level: Column | int) -> Column:
    """``ceil(d / 2^level)``: the extent of a resolution level (97 -> 49 -> 25 ...)."""
    return shr(d + pow2(level) - 1, level).cast("int")


def coarsest_level(y: Column, x: Column) -> Column:
    """The greatest level at which an exact subsample keeps (y, x): both are multiples of ``2^level``.

    It is the number of zero bits that end ``y | x``, and 62 at the origin.
    """
    bits = y.bitwiseOR(x)
    return F.when(bits == 0, F.lit(62)).otherwise(bit_length(bits.bitwiseAND(-bits)) - 1)


def bit_length(v: Column) -> Column:
    """Bits needed for a non-negative integer (0 for 0)."""
    return F.when(v <= 0, F.lit(0)).otherwise(F.length(F.bin(v)))
