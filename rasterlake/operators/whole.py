"""Wavelet levels of components that a task can hold: one shuffle for all levels of a component.

Spark deals out the rows by component and each becomes a NumPy array, which goes through
all its levels at once.  The steps are those of :mod:`rasterlake.operators.lifting`, in
the same order, so both give the same values to the last bit.  Larger components are left
to the windows there, which spread a component's lines over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rasterlake.operators.lifting import ALPHA, BETA, DELTA, GAMMA, KERNELS, K
from rasterlake.session import spread, store

COMPONENT = ["image_id", "c"]
WHOLE = 1 << 20  # rows of a component that one task takes at once
ROWS_AT_ONCE = 1 << 16  # rows that a task gives back together


class Parts(NamedTuple):
    """Rows of the components up to :data:`WHOLE` rows, how many they are, and rows and keys of the others, if any."""

    small: DataFrame
    size: int
    large: DataFrame | None
    keys: DataFrame | None


def by_size(rows: DataFrame) -> Parts:
    """``rows`` parted by the size of their component."""
    sizes = store(rows.groupBy(*COMPONENT).agg(F.count(F.lit(1)).alias("n")), "sizes")
    fits = F.col("n") <= WHOLE
    size, others = sizes.agg(F.sum(F.when(fits, F.col("n"))), F.count_if(~fits)).first()
    if not others:
        return Parts(rows, size or 0, None, None)
    keys = F.broadcast(sizes.filter(~fits).select(*COMPONENT))  # few, since each has so many rows
    return Parts(rows.join(keys, COMPONENT, "left_anti"), size or 0, rows.join(keys, COMPONENT, "left_semi"), keys)


def _components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each component in turn; they come one component after the other."""
    held, last = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(name).to_numpy() for name in COMPONENT])
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        for first, end in pairwise([0, *cuts.tolist(), batch.num_rows]):
            key = tuple(keys[:, first])
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            last = key
            held.append(batch.slice(first, end - first))
    if held:
        yield pa.Table.from_batches(held)


def per_component(rows: DataFrame, size: int, function: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """``function`` applied to each component of ``rows``, which are ``size`` in all.

    Most components are small, so results go back many at a time.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, n = [], 0
        for component in _components(batches):
            made.append(function(component))
            n += made[-1].num_rows
            if n >= ROWS_AT_ONCE:
                yield from pa.concat_tables(made).combine_chunks().to_batches(max_chunksize=ROWS_AT_ONCE)
                made, n = [], 0
        if made:
            yield from pa.concat_tables(made).combine_chunks().to_batches()

    return spread(rows, size, *COMPONENT).sortWithinPartitions(*COMPONENT).mapInArrow(apply, schema)


def _around(odd: np.ndarray, n: int) -> np.ndarray:
    """Sum of the odd values before and after each of ``n`` even places, mirrored at the ends."""
    return np.concatenate((odd[:1], odd))[:n] + np.concatenate((odd, odd[-1:]))[:n]


def _between(even: np.ndarray, n: int) -> np.ndarray:
    """Sum of the even values before and after each of ``n`` odd places, mirrored at the end."""
    return even[:n] + np.concatenate((even[1:], even[-1:]))[:n]


def _forward(values: np.ndarray, kernel: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Low and high half of all columns of ``values``."""
    low, high = values[0::2], values[1::2]
    n, m = len(low), len(high)
    if not m:
        return low, high
    if kernel == "irv97":
        high = high + ALPHA * _between(low, m)
        low = low + BETA * _around(high, n)
        high = high + GAMMA * _between(low, m)
        low = low + DELTA * _around(high, n)
        return low / K, high * K
    if kernel is None:
        return low, np.full_like(high, np.nan)
    if kernel == "rev12":
        return low, high - low[:m]
    high = high - np.floor(_between(low, m) / 2)
    return (low + np.floor((_around(high, n) + 2) / 4) if kernel == "rev53" else low), high


def _inverse(low: np.ndarray, high: np.ndarray, kernel: str | None) -> np.ndarray:
    """The columns that :func:`_forward` has split."""
    n, m = len(low), len(high)
    if m and kernel == "irv97":
        low, high = low * K, high / K
        low = low - DELTA * _around(high, n)
        high = high - GAMMA * _between(low, m)
        low = low - BETA * _around(high, n)
        high = high - ALPHA * _between(low, m)
    elif m and kernel == "rev12":
        high = high + low[:m]
    elif m and kernel is None:
        high = np.full_like(high, np.nan)
    elif m:
        if kernel == "rev53":
            low = low - np.floor((_around(high, n) + 2) / 4)
        high = high + np.floor(_between(low, m) / 2)
    values = np.empty((n + m, low.shape[1]))
    values[0::2], values[1::2] = low, high
    return values


def _column(table: pa.Table, name: str) -> np.ndarray:
    return table.column(name).to_numpy()


def _first(table: pa.Table, name: str):
    return table.column(name)[0].as_py()


def _kernel(table: pa.Table) -> str | None:
    code = _first(table, "kcode")
    return None if code is None else KERNELS[code]


def _array(rows: np.ndarray, columns: np.ndarray, values: np.ndarray) -> np.ndarray:
    if not len(rows):
        return np.empty((0, 0))
    out = np.full((rows.max() + 1, columns.max() + 1), np.nan)
    out[rows, columns] = values
    return out


def _rows(table: pa.Table, arrays: list[tuple[dict, np.ndarray]], row: str, column: str, value: str, schema: pa.Schema) -> pa.Table:
    """One row for each value of ``arrays``; other columns come from each one's labels or else from ``table``."""
    sizes = [a.size for _, a in arrays]
    made = {
        row: np.concatenate([np.repeat(np.arange(a.shape[0], dtype=np.int32), a.shape[1]) for _, a in arrays]),
        column: np.concatenate([np.tile(np.arange(a.shape[1], dtype=np.int32), a.shape[0]) for _, a in arrays]),
        value: pa.array(np.concatenate([a.ravel() for _, a in arrays]), from_pandas=True),
    }
    for name in set(schema.names) - set(made):
        if name in arrays[0][0]:
            labels = pa.array([label[name] for label, _ in arrays], schema.field(name).type)
            made[name] = labels.take(pa.array(np.repeat(np.arange(len(arrays)), sizes)))
        else:
            made[name] = pa.repeat(pa.scalar(_first(table, name), schema.field(name).type), sum(sizes))
    return pa.table([made[name] for name in schema.names], schema=schema)


COEFFS = pa.schema([
    ("image_id", pa.int64()), ("c", pa.int32()), ("band", pa.string()), ("v_idx", pa.int32()), ("u_idx", pa.int32()),
    ("w", pa.float64()), ("kcode", pa.int32()), ("levels", pa.int32()), ("detail_level", pa.int32()),
])
COEFFS_DDL = (
    "image_id bigint, c int, band string, v_idx int, u_idx int, w double, kcode int, levels int, detail_level int"
)


def _split(table: pa.Table, level: int) -> pa.Table:
    kernel, levels, bands = _kernel(table), _first(table, "levels"), []
    low = _array(*(_column(table, name) for name in ("y", "x", "w")))
    for k in range(level, levels + 1):
        top, bottom = _forward(low, kernel)
        (low, hl), (lh, hh) = (tuple(half.T for half in _forward(part.T, kernel)) for part in (top, bottom))
        named = {"LL": low, "HL": hl, "LH": lh, "HH": hh}
        for band, values in named.items():
            place = k if band != "LL" else k + 1 if k == levels else -k
            bands.append(({"band": band, "detail_level": place}, values))
    return _rows(table, bands, "v_idx", "u_idx", "w", COEFFS)


def decompose(ll: DataFrame, size: int, level: int = 1) -> DataFrame:
    """All bands from ``level`` on of rows ``image_id, c, y, x, w, kcode, levels``, low-low ones of each level included.

    Those that a further level splits have the negated level as ``detail_level``.
    """
    return per_component(ll, size, partial(_split, level=level), COEFFS_DDL)


SAMPLES = pa.schema([
    ("image_id", pa.int64()), ("level", pa.int32()), ("c", pa.int32()), ("y", pa.int32()), ("x", pa.int32()),
    ("w", pa.float64()),
])
SAMPLES_DDL = "image_id bigint, level int, c int, y int, x int, w double"


def bands_of(table: pa.Table) -> Iterator[tuple[int, str, np.ndarray]]:
    """Detail level, name and coefficients of each band in ``table``."""
    names = table.column("band").combine_chunks().dictionary_encode()
    codes, levels = names.indices.to_numpy(), _column(table, "detail_level")
    v, u, q = (_column(table, name) for name in ("v_idx", "u_idx", "q"))
    which = levels.astype(np.int64) * len(names.dictionary) + codes
    order = np.argsort(which, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(which[order])) + 1):
        yield int(levels[part[0]]), names.dictionary[int(codes[part[0]])].as_py(), _array(v[part], u[part], q[part])


def _join(table: pa.Table, level: int, zero_below: int, every: bool) -> pa.Table:
    kernel, bands = _kernel(table), {(k, band): values for k, band, values in bands_of(table)}
    deepest = max((k for k, band in bands if band == "LL"), default=0) - 1
    if deepest < level:
        return SAMPLES.empty_table()
    low = bands[deepest + 1, "LL"]
    found = [({"level": deepest}, low)]
    for k in range(deepest, level, -1):
        rows, columns = low.shape
        hl, lh = (bands.get((k, band)) for band in ("HL", "LH"))
        hl = np.empty((rows, 0)) if hl is None else hl
        lh = np.empty((0, columns)) if lh is None else lh
        hh = bands.get((k, "HH"), np.empty((len(lh), hl.shape[1])))
        if k <= zero_below:
            hl, lh, hh = (np.zeros_like(band) for band in (hl, lh, hh))
        top, bottom = (_inverse(left.T, right.T, kernel).T for left, right in ((low, hl), (lh, hh)))
        low = _inverse(top, bottom, kernel)
        found.append(({"level": k - 1}, low))
    return _rows(table, found if every else found[-1:], "y", "x", "w", SAMPLES)


def rebuild(coeffs: DataFrame, size: int, level: int, zero_below: int = 0, every: bool = False) -> DataFrame:
    """Samples ``image_id, level, c, y, x, w`` at ``level``, or with ``every`` at all levels from there on.

    ``coeffs`` are complete and without copies.  Detail levels up to ``zero_below`` count as 0.
    """
    rows = coeffs.select(*COMPONENT, "detail_level", "band", "v_idx", "u_idx", F.col("q").cast("double").alias("q"), "kcode")
    return per_component(rows, size, partial(_join, level=level, zero_below=zero_below, every=every), SAMPLES_DDL)
