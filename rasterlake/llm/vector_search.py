"""Exact nearest vectors by inner product, with bounds from segment statistics.

A vector is cut into segments, and each segment is kept as its mean and its
deviation.  By the Cauchy-Schwarz inequality the inner product of two vectors
lies within ``sum(n * mean * mean') +- sum(dev * dev')``, which is the same as a
lower and an upper bound on their distance.  Few long segments discard most
candidates cheaply, more and shorter ones discard others, and only what is left
is multiplied exactly.

Queries and candidates are dealt into blocks of bounded size.  Each pair of
blocks is one group, so the work spreads over the cluster, and only the best of
each block are compared in the end.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 2048
SEGMENTS = (4, 16)  # coarse to fine

_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def segment_statistics(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean times the root of its length, and root of summed squared deviations, of each segment."""
    means, deviations = [], []
    for part in np.array_split(vectors, min(segments, max(1, vectors.shape[1])), axis=1):
        root = np.sqrt(max(1, part.shape[1]))
        mean = part.sum(axis=1) / root
        means.append(mean)
        deviations.append(np.sqrt(np.maximum((part * part).sum(axis=1) - mean * mean, 0)))
    return np.stack(means, axis=1), np.stack(deviations, axis=1)


def best_in_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest inner products of each query: positions of queries and vectors, and scores."""
    own = query_ids[:, None] == ids[None, :]
    q, v = queries.astype(float), vectors.astype(float)
    alive = ~own
    size = np.abs(q).max(initial=0) * np.abs(v).max(initial=0) * max(1, q.shape[1])
    for segments in SEGMENTS:
        if len(ids) <= k + 1:
            break
        (qm, qd), (vm, vd) = segment_statistics(q, segments), segment_statistics(v, segments)
        middle, spread = qm @ vm.T, qd @ vd.T + 1e-9 * size
        low = np.where(own, -np.inf, middle - spread)
        kth = np.partition(low, len(ids) - k, axis=1)[:, len(ids) - k]
        alive &= middle + spread >= kth[:, None]
    columns = np.flatnonzero(alive.any(axis=0))
    if size < 2**53:
        scores = np.rint(q @ v[columns].T).astype(np.int64)
    else:
        scores = queries @ vectors[columns].T
    alive = alive[:, columns]
    if len(columns) > k:
        ranked = np.where(alive, scores, np.iinfo(np.int64).min)
        alive &= scores >= np.partition(ranked, len(columns) - k, axis=1)[:, len(columns) - k, None]
    rows, places = np.nonzero(alive)
    found, places = scores[rows, places], columns[places]
    order = np.lexsort((ids[places], -found, rows))
    rows, places, found = rows[order], places[order], found[order]
    top = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return rows[top], places[top], found[top]


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    column = table["vector"].combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False)
    return table["id"].to_numpy(), values.reshape(len(column), -1)


def _search_cell(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    if not len(queries) or not len(candidates):
        return _FOUND.empty_table()
    (query_ids, q), (ids, v) = _matrix(queries), _matrix(candidates)
    rows, places, scores = best_in_block(query_ids, q, ids, v, k)
    return pa.table([query_ids[rows], ids[places], scores], schema=_FOUND)


def search(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """The ``k`` rows with the highest inner product for each row where ``is_query`` holds.

    ``vector_col`` is an array of integers whose products fit 64 bits.  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller
    id, and a row is no match for its own id.  Vectors of different lengths are not
    compared.  Rows with a null id, a null vector or a null component take no part,
    repeated rows count once, other columns are not read, and an empty table gives
    an empty result.
    """
    rows = vectors.select(
        F.col(id_col).cast("bigint").alias("id"),
        F.col(vector_col).cast("array<bigint>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks"),
    )
    rows = rows.filter("id is not null and vector is not null and forall(vector, x -> x is not null)").distinct()
    n_rows, n_queries = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, query_blocks = (max(1, -(-n // block_rows)) for n in (n_rows, n_queries))

    def dealt(side: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return side.select(
            "id", "vector", F.size("vector").alias("width"),
            F.pmod(F.xxhash64("id", "vector"), F.lit(n)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other),
        )

    cell = ("width", "query_block", "block")
    asked = dealt(rows.filter("asks"), "query_block", query_blocks, "block", blocks).groupBy(*cell)
    given = dealt(rows, "block", blocks, "query_block", query_blocks).groupBy(*cell)
    found = asked.cogroup(given).applyInArrow(
        partial(_search_cell, k=k), "query_id bigint, vec_id bigint, score bigint"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
