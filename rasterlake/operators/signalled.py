"""Reversible lifting by steps that a codestream header describes.

Lines come as arrays and are laid end to end, so that one NumPy operation serves all
lines of a batch.  A step changes the positions of one parity by values of the other;
undoing it is therefore exact, whatever its coefficients are.  Sums are 64-bit integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rasterlake.session import store
from rasterlake.sources.kernels import decode_kernel

KERNELS_PER_SCAN = 1000  # segments that are sent to the tasks at once; each is at most 64 KiB, mostly a few bytes
VALUES_AT_ONCE = 1 << 16  # values that are transformed together, so that they stay in the processor's cache
PLACES_KEPT = 64  # arrays of neighbours' places, each with half as many numbers

DETAIL = "segment binary, details bigint, nonzero bigint, sum_abs decimal(38,0)"
_DETAIL_ARROW = pa.schema(
    [("segment", pa.binary()), ("details", pa.int64()), ("nonzero", pa.int64()), ("sum_abs", pa.decimal128(38, 0))]
)


class Lines:
    """Values of several lines end to end, with each one's place in its line and this line's length.

    Where the neighbours of a position lie does not depend on the kernel, so such
    places are kept for the kernels that follow.
    """

    def __init__(self, values: np.ndarray, lengths: np.ndarray):
        self.values = values
        self.length = np.repeat(lengths, lengths)
        self.begin = np.repeat(np.cumsum(lengths) - lengths, lengths)
        self.place = np.arange(len(values)) - self.begin
        self.rows = [np.flatnonzero((self.place % 2 == parity) & (self.length > 1)) for parity in (0, 1)]
        self._known: dict[tuple[int, int, bool], np.ndarray] = {}

    def _neighbour(self, parity: int, shift: int, mirrored: bool) -> np.ndarray:
        """Values ``shift`` places from those of ``parity``; beyond the ends, from a place of the same parity inside."""
        key = parity, shift, mirrored
        if key not in self._known:
            if len(self._known) == PLACES_KEPT:
                self._known.clear()
            rows = self.rows[parity]
            place, last = self.place[rows] + shift, self.length[rows] - 1
            if mirrored:
                place = np.abs(place) % (2 * last)
                place = np.minimum(place, 2 * last - place)
            else:
                place = np.where(place < 0, place & 1, place)
                place = np.where(place > last, last - ((last - place) & 1), place)
            self._known[key] = self.begin[rows] + place
        return self.values[self._known[key]]

    def lift(self, kernel: dict, forward: bool) -> None:
        """Transform all lines in place, or back; lines of length 1 stay as they are."""
        steps = list(enumerate(kernel["steps"]))
        for i, step in reversed(steps) if forward else steps:
            parity = (i + kernel["first"]) % 2
            rows = self.rows[parity]
            total = np.full(len(rows), int(step["residue"]), np.int64)
            for k, coef in enumerate(step["coefs"]):
                if kernel["symmetric"]:
                    shifts = -1 - 2 * k, 1 + 2 * k
                else:
                    shifts = ((-1 if parity else 1) + 2 * (k + step["offset"]),)
                total += int(coef) * sum(self._neighbour(parity, s, kernel["mirrored"]) for s in shifts)
            change = total >> min(step["exponent"], 63)
            self.values[rows] += change if forward else -change


def _parts(column: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Values and lengths of the lines, :data:`VALUES_AT_ONCE` values or one line more at a time."""
    values, ends = column.flatten().to_numpy(), column.offsets.to_numpy().astype(np.int64)
    ends = ends - ends[0]
    cuts = np.flatnonzero(np.diff(ends[:-1] // VALUES_AT_ONCE)) + 1
    for first, last in pairwise([0, *cuts.tolist(), len(column)]):
        yield values[ends[first]:ends[last]], np.diff(ends[first:last + 1])


def _measure(batches: Iterator[pa.RecordBatch], segments: list[bytes]) -> Iterator[pa.RecordBatch]:
    kernels = [decode_kernel(s) for s in segments]
    sums = [[0, 0, 0] for _ in segments]
    for values, lengths in (part for batch in batches for part in _parts(batch.column(0))):
        lines = Lines(values, lengths)
        odd = lines.place % 2 == 1
        for kernel, sums_of in zip(kernels, sums):
            lines.values = values.copy()
            lines.lift(kernel, forward=True)
            details = np.abs(lines.values[odd])
            high, low = (details >> 32).sum(), (details & 0xFFFFFFFF).sum()  # neither can overflow
            for i, n in enumerate((len(details), np.count_nonzero(details), (int(high) << 32) + int(low))):
                sums_of[i] += int(n)
            lines.lift(kernel, forward=False)
            if not np.array_equal(lines.values, values):
                raise ArithmeticError("a transformed line did not come back")
    yield pa.RecordBatch.from_arrays(
        [pa.array(segments, pa.binary()), *(pa.array([s[i] for s in sums], pa.int64()) for i in (0, 1)),
         pa.array([Decimal(s[2]) for s in sums], pa.decimal128(38, 0))],
        schema=_DETAIL_ARROW,
    )


def _described(segment: Column) -> Column:
    """What a segment says of its kernel, equal for equal kernels."""

    def described(segments: pd.Series) -> pd.Series:
        return segments.map(lambda s: repr(decode_kernel(s)))

    return F.pandas_udf(described, "string")(segment)


def detail_by_kernel(lines: DataFrame, segments: DataFrame) -> DataFrame:
    """How much detail each reversible kernel leaves in all ``lines`` (values array<bigint>).

    ``segments`` (segment binary) hold described kernels.  Equal ones are applied once, also
    if their segments differ in number format or in bytes behind the last step.
    Returns for each ``details``, the number of odd positions, and how many of them are
    other than 0 (``nonzero``) and their absolute sum (``sum_abs``).  Every line is
    transformed back and compared.
    """
    described = store(segments.select("segment").distinct().withColumn("_kernel", _described(F.col("segment"))), "segments")
    kernels = store(described.groupBy("_kernel").agg(F.min("segment").alias("segment")), "kernels")
    scans = -(-kernels.count() // KERNELS_PER_SCAN)
    if not scans:
        return lines.sparkSession.createDataFrame([], DETAIL)
    lines = store(lines.select("values"), "lines")
    found = []
    for scan in range(scans):
        here = kernels.filter(F.pmod(F.xxhash64("segment"), F.lit(scans)) == scan)
        payloads = [bytes(r["segment"]) for r in here.collect()]
        found.append(lines.mapInArrow(partial(_measure, segments=payloads), DETAIL))
    sums = (F.sum(c).cast(t).alias(c) for c, t in (("details", "bigint"), ("nonzero", "bigint"), ("sum_abs", "decimal(38,0)")))
    measured = reduce(DataFrame.union, found).groupBy("segment").agg(*sums)
    by_kernel = kernels.join(measured, "segment").drop("segment")
    return described.join(by_kernel, "_kernel").drop("_kernel")
