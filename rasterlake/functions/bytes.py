"""Reading big-endian integers out of binary columns.

A field is sliced from the binary value itself, so reading one costs the same
wherever it lies, and no copy of the whole content is made.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_int(v: Column | int) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def bytes_at(content: Column, offset: Column | int, nbytes: Column | int) -> Column:
    """``nbytes`` bytes from ``offset`` (0-based), fewer at the end of the content."""
    return F.substring(content, (as_int(offset) + 1).cast("int"), as_int(nbytes).cast("int"))


def uint_at(content: Column, offset: Column | int, nbytes: Column | int) -> Column:
    """Big-endian unsigned integer of ``nbytes`` bytes at ``offset`` (null past the end)."""
    field = bytes_at(content, offset, nbytes)
    return F.when(F.length(field) == nbytes, F.conv(F.hex(field), 16, 10).cast("bigint"))
