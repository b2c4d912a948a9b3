"""Approximate nearest vectors by inner product with a permutation index.

Vectors that lie close together see the same pivots in about the same order.  So each
vector is represented by its nearest pivots in order, and every pivot has an inverted
file of the vectors that list it, with their places.  The files of a query's own pivots
give the footrule distance between its list and all others, and only the vectors with
the nearest lists are multiplied exactly.

The index is built in blocks, each with pivots of its own, which lie far apart so that a
crowd of equal vectors takes only one of them.  Vectors of a block have similar norms and
get one more component that makes the norms equal; then the largest inner product and the
smallest distance are the same neighbour.  Blocks hold a bounded number of rows, dealt by a
hash of the id, so no group of copies or long vectors lands in one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rasterlake.session import broadcast_if_small, store

BLOCK_ROWS = 4096
PIVOTS = 128
LISTED = 64  # nearest pivots that represent a vector
PIVOT_SAMPLE = 2048  # rows of a block among which its pivots are chosen
RERANKED = 512  # vectors of a block that are multiplied exactly for each query; more if lists tie

_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def distant_pivots(vectors: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` of the vectors, each as far as possible from those chosen before it."""
    chosen, nearest = [0], vectors @ vectors[0]
    while len(chosen) < min(n, len(vectors)):
        chosen.append(int(np.argmin(nearest)))
        nearest = np.maximum(nearest, vectors @ vectors[chosen[-1]])
    return vectors[chosen]


def places(vectors: np.ndarray, pivots: np.ndarray, listed: int) -> np.ndarray:
    """For each pivot and vector, ``listed`` less the pivot's place among the vector's nearest; 0 if not listed."""
    listed = min(listed, len(pivots))
    order = np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :listed]
    out = np.zeros((len(vectors), len(pivots)), np.uint8)
    np.put_along_axis(out, order, np.broadcast_to(np.arange(listed, 0, -1, dtype=np.uint8), order.shape), 1)
    return np.ascontiguousarray(out.T)


def footrule(query: np.ndarray, files: np.ndarray) -> np.ndarray:
    """Footrule distance of a query's list of pivots to the list of every vector in the inverted files.

    With places counted down from the length ``n`` of the lists and 0 for a missing
    pivot, the distances of all places add up to ``n(n + 1)`` less twice the sum of the
    smaller ones, so only the files of the query's own pivots are read.
    """
    own = query > 0
    n = int(query.max(initial=0))
    return n * (n + 1) - 2 * np.minimum(files[own], query[own, None]).sum(axis=0, dtype=np.int32)


def search_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int, reranked: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query the positions and the inner products of up to ``k`` near vectors, best first."""
    scaled = vectors / np.abs(vectors).max()
    squares = (scaled * scaled).sum(axis=1)
    lifted = np.column_stack([scaled, np.sqrt(squares.max() - squares)])
    pivots = distant_pivots(lifted[:PIVOT_SAMPLE], PIVOTS)
    files = places(lifted, pivots, LISTED)
    directions = queries / np.abs(queries).max(axis=1, keepdims=True)
    asked = places(np.column_stack([directions, np.zeros(len(queries))]), pivots, LISTED).T
    found = []
    for query_id, query, listed in zip(query_ids, queries, asked):
        distance = footrule(listed, files)
        distance[ids == query_id] = np.iinfo(np.int32).max
        last = np.partition(distance, reranked - 1)[reranked - 1] if len(ids) > reranked else distance.max()
        near = np.flatnonzero((distance <= last) & (ids != query_id))
        score = (vectors[near] * query).sum(axis=1)  # summed alike in every row, so that equal vectors tie
        best = np.lexsort((ids[near], -score))[:k]
        found.append((near[best], score[best]))
    return found


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    column = table["vector"].combine_chunks()
    return table["id"].to_numpy(), column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def search(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_rows: int = BLOCK_ROWS,
    reranked: int = RERANKED,
) -> DataFrame:
    """About the ``k`` rows with the largest inner product for each row where ``is_query`` holds.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product in
    double precision; ties go to the smaller id, and a row is no match for its own id.
    Every row is indexed.  Tables of up to ``reranked`` rows are searched exactly.

    Rows with a null id take no part, nor do null or zero vectors or those with a null or
    non-finite component.  Vectors of different lengths are not compared, repeated rows
    count once, other columns are not read, and an empty table gives an empty result.
    """
    rows = vectors.select(
        F.col(id_col).cast("bigint").alias("id"),
        F.col(vector_col).cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks"),
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.filter(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)).distinct()
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    norm = F.greatest(F.least(norm, F.lit(1e150)), F.lit(1e-150))  # squares beyond the range of doubles
    rows = rows.withColumn("width", F.size("vector")).withColumn("band", F.round(F.log2(norm)).cast("int"))

    def dealt(n: Column) -> Column:
        return F.pmod(F.xxhash64("id"), n).cast("int")

    bands = store(
        rows.groupBy("width", "band").agg(
            F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"), F.count_if("asks").alias("queries")
        ),
        "bands",
    )
    blocks, n_queries = bands.agg(F.sum("blocks"), F.sum("queries")).first()
    parts = max(1, -(-(n_queries or 0) // block_rows))
    tasks = 2 * parts * (blocks or 1)
    cell = ("width", "band", "block", "part")
    near = broadcast_if_small(bands.drop("queries"))
    given = rows.join(near, ["width", "band"]).select(
        "id", "vector", "width", "band", dealt(F.col("blocks")).alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
    )
    queries = rows.filter("asks").select("id", "vector", "width").toDF("id", "vector", "width")  # columns of its own
    asked = queries.join(near, "width").select(
        "id", "vector", "width", "band", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        dealt(F.lit(parts)).alias("part"),
    )

    def search_cell(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not len(queries) or not len(candidates):
            return _FOUND.empty_table()
        (query_ids, q), (ids, v) = _matrix(queries), _matrix(candidates)
        found = search_block(query_ids, q, ids, v, k, reranked)
        near = np.concatenate([n for n, _ in found])
        return pa.table(
            [np.repeat(query_ids, [len(n) for n, _ in found]), ids[near], np.concatenate([s for _, s in found])],
            schema=_FOUND,
        )

    sides = [side.repartition(tasks, *cell).groupBy(*cell) for side in (asked, given)]  # small cells, much work
    found = sides[0].cogroup(sides[1]).applyInArrow(
        search_cell, "query_id bigint, vec_id bigint, score double"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
