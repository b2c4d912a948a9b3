"""Lifting by described steps, against a plain model and the built-in 5/3 kernel (all kernels are made up)."""

from __future__ import annotations

import struct
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from rasterlake.operators import signalled
from rasterlake.operators.signalled import Lines, detail_by_kernel
from rasterlake.sources.kernels import decode_kernel


def segment(steps, symmetric=True, mirrored=True, first=0):
    """Bytes of a reversible kernel with 16-bit numbers: steps are (offset, exponent, residue, coefficients)."""
    flags = 1 << 12 | symmetric << 11 | mirrored << 14 | first << 13 | 1 << 8 | 7
    out = struct.pack(">HB", flags, len(steps))
    for offset, exponent, residue, coefs in steps:
        out += (b"" if symmetric else struct.pack("b", offset)) + struct.pack(">Bh", exponent, residue)
        out += struct.pack(f">B{len(coefs)}h", len(coefs), *coefs)
    return out


REV53 = segment([(0, 2, 2, [1]), (0, 1, 1, [-1])])


def _plain(line, kernel):
    """Transform a line, position by position."""
    x, n = list(map(int, line)), len(line)

    def at(j):
        if kernel["mirrored"]:
            while not 0 <= j < n:
                j = -j if j < 0 else 2 * (n - 1) - j
        while j < 0:
            j += 2
        while j >= n:
            j -= 2
        return x[j]

    for i in reversed(range(len(kernel["steps"]) if n > 1 else 0)):
        step = kernel["steps"][i]
        for j in range((i + kernel["first"]) % 2, n, 2):
            total = int(step["residue"])
            for k, coef in enumerate(map(int, step["coefs"])):
                if kernel["symmetric"]:
                    total += coef * (at(j - 1 - 2 * k) + at(j + 1 + 2 * k))
                else:
                    total += coef * at((j - 1 if j % 2 else j + 1) + 2 * k + 2 * step["offset"])
            x[j] += total // 2 ** step["exponent"]
    return x


@pytest.mark.parametrize("payload", [
    REV53,
    segment([(0, 4, 8, [5, -1, 2]), (0, 1, 0, [-1]), (0, 3, 1, [3])], mirrored=False, first=1),
    segment([(-2, 3, 4, [1, 2, -7, 1]), (1, 0, 0, [-1, 1])], symmetric=False),
    segment([(-1, 2, -3, [1, 2]), (3, 1, 0, [-1])], symmetric=False, mirrored=False, first=1),
])
def test_lines_equal_the_model_and_come_back(payload):
    rng = np.random.default_rng(3)
    lengths = np.array([1, 2, 3, 4, 5, 8, 17, 1, 30])
    values = rng.integers(-500, 500, lengths.sum())
    kernel, lines = decode_kernel(payload), Lines(values.copy(), lengths)
    lines.lift(kernel, forward=True)
    parts = np.split(values, np.cumsum(lengths)[:-1])
    assert lines.values.tolist() == [v for part in parts for v in _plain(part, kernel)]
    lines.lift(kernel, forward=False)
    assert np.array_equal(lines.values, values)


def test_described_5_3_steps_leave_its_detail(spark):
    lines = spark.createDataFrame([([3, 9, 4, 1],), ([7],), ([1, 5],), ([],)], "values array<bigint>")
    segments = spark.createDataFrame([(bytearray(REV53), 1), (bytearray(REV53), 2)], "segment binary, path int")
    # Details: 9 - floor((3 + 4) / 2) = 6, 1 - 4 = -3 and 5 - 1 = 4.
    assert [tuple(r)[1:] for r in detail_by_kernel(lines, segments).collect()] == [(3, 3, 13)]
    assert detail_by_kernel(lines, segments.limit(0)).count() == 0


def test_kernels_that_differ_in_spare_bytes_only_are_applied_once(spark, monkeypatch):
    sent = []
    monkeypatch.setattr(signalled, "partial", lambda f, segments: sent.extend(segments) or partial(f, segments=segments))
    lines = spark.createDataFrame([([3, 9, 4, 1],), ([1, 5],)], "values array<bigint>")
    padded = [REV53 + bytes(n) for n in range(5)]
    found = detail_by_kernel(lines, spark.createDataFrame([(bytearray(s),) for s in padded], "segment binary"))
    assert sorted((bytes(r[0]), *r[1:]) for r in found.collect()) == [(s, 3, 3, 13) for s in padded]
    assert len(sent) == 1


def test_parts_hold_every_line_once(monkeypatch):
    monkeypatch.setattr(signalled, "VALUES_AT_ONCE", 4)
    lines = [[1, 2, 3], [], [4, 5], [6] * 9, [7], [], [8, 9]]
    column = pa.array([[0], *lines], pa.list_(pa.int64())).slice(1)
    parts = [(v.tolist(), n.tolist()) for v, n in signalled._parts(column)]
    assert len(parts) > 2
    assert [x for v, _ in parts for x in v] == [x for line in lines for x in line]
    assert [n for _, lengths in parts for n in lengths] == list(map(len, lines))
    assert all(len(v) == sum(n) for v, n in parts)
