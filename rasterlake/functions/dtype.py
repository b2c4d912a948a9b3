"""Data-type ranges, clipping and wrap-around as Column expressions.

Sample values are carried as BIGINT whatever the image's declared type; the
declared type lives in the catalogue as ``bit_depth`` and ``is_signed``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _pow2(bits: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bits)


def dtype_lo(bit_depth: Column, is_signed: Column) -> Column:
    """Smallest value of the type: ``-2^(b-1)`` if signed else 0."""
    return F.when(is_signed, -_pow2(bit_depth - 1)).otherwise(F.lit(0).cast("bigint"))


def dtype_hi(bit_depth: Column, is_signed: Column) -> Column:
    """Largest value of the type: ``2^(b-1)-1`` if signed else ``2^b-1``."""
    return F.when(is_signed, _pow2(bit_depth - 1) - 1).otherwise(_pow2(bit_depth) - 1)


def container_bits(bit_depth: Column) -> Column:
    """Storage width of a depth: 8, 16 or 32 bits (12-bit samples live in 16-bit words)."""
    return F.when(bit_depth <= 8, 8).when(bit_depth <= 16, 16).otherwise(32)


def container_bytes(bit_depth: Column) -> Column:
    """Bytes per sample of the storage word: 1, 2 or 4."""
    return F.shiftright(container_bits(bit_depth), 3)


def clip(v: Column, bit_depth: Column, is_signed: Column) -> Column:
    """Clamp into the type's range; 32-bit depths pass unchanged."""
    clipped = F.least(F.greatest(v, dtype_lo(bit_depth, is_signed)), dtype_hi(bit_depth, is_signed))
    return F.when(bit_depth == 32, v).otherwise(clipped)


def wrap(v: Column, bit_depth: Column, is_signed: Column) -> Column:
    """Two's-complement narrowing to the storage word (no clipping).

    Unsigned: ``v mod 2^b``; signed: the value in ``[-2^(b-1), 2^(b-1))``
    congruent to ``v``.  ``pmod`` keeps the arithmetic in BIGINT, where a
    narrowing cast would raise under ANSI mode.
    """
    bits = container_bits(bit_depth)
    modulus = _pow2(bits)
    half = _pow2(bits - 1)
    return F.when(is_signed, F.pmod(v + half, modulus) - half).otherwise(F.pmod(v, modulus))


def dtype_name(bit_depth: Column, is_signed: Column) -> Column:
    """``int8``, ``uint16`` ... from depth and sign."""
    return F.concat(F.when(is_signed, F.lit("int")).otherwise(F.lit("uint")), bit_depth.cast("string"))
