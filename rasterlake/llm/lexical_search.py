"""Exact ranked lexical search: sparse ball trees over the documents of each task.

A document is a sparse vector with one value for each of its terms, which rises with the
term's occurrences and falls with the document's length.  A query is a vector of term
weights, so a score is an inner product.  Documents are halved into ever smaller balls.  A
ball with centre ``c`` and radius ``r`` holds no score above ``q.c + |q| r``, a bound that is
widened by more than any rounding error.  The most promising balls are opened first, and a
ball is left closed once no query can gain from it.  In the smallest balls, scores are
computed exactly in integers.

Texts are read once: their term counts are stored, less those terms that no query holds.
Queries are searched in blocks of bounded size, and each task returns its best documents.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rasterlake.llm.shingles import CHUNK_BYTES, word_hashes
from rasterlake.llm.texts import utf8_column
from rasterlake.session import store

LENGTH_PERCENT = 75  # share of a document's length, relative to the mean, in its scores
LEAF_ROWS = 128
BLOCK_TERMS = 1 << 14  # of all queries in a block; a longer query is a block of its own
BLOCK_QUERIES = 512
FILTER_BITS = 20  # leading bits of a term's hash by which unasked terms are left out

_IS_BREAK = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_COUNTED = pa.schema([("id", pa.int64()), ("n_terms", pa.int64()), ("terms", pa.binary()), ("counts", pa.binary())])
_FOUND = pa.schema([("item_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])


def count_terms(batches: Iterator[pa.RecordBatch], asked: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """Term hashes of each text (id, text) with their counts; ``asked`` marks the leading bits of terms to keep."""
    for batch in batches:
        data, offsets = utf8_column(batch.column(1))
        at = 0
        while at < len(batch):
            stop = int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, side="right")) - 1
            stop = min(max(at + 1, stop), len(batch))
            hashes, before = word_hashes(
                data[offsets[at] : offsets[stop]], offsets[at : stop + 1] - offsets[at], _IS_BREAK
            )
            owner = np.repeat(np.arange(stop - at), np.diff(before))
            if asked is not None:
                kept = asked[hashes >> np.uint64(64 - FILTER_BITS)]
                hashes, owner = hashes[kept], owner[kept]
            order = np.lexsort((hashes, owner))
            hashes, owner = hashes[order], owner[order]
            first = np.ones(len(hashes), bool)
            first[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
            first = np.flatnonzero(first)
            counts = np.diff(np.append(first, len(hashes)))
            hashes, border = hashes[first], np.searchsorted(owner[first], np.arange(stop - at + 1))
            spans = list(zip(border[:-1].tolist(), border[1:].tolist()))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(at, stop - at),
                    pa.array(np.diff(before).astype(np.int64)),
                    pa.array([hashes[a:b].tobytes() for a, b in spans], pa.binary()),
                    pa.array([counts[a:b].tobytes() for a, b in spans], pa.binary()),
                ],
                schema=_COUNTED,
            )
            at = stop


def _flat(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and count of all entries of a batch."""
    terms, counts = (np.frombuffer(b"".join(batch[c].to_pylist()), t) for c, t in (("terms", "<u8"), ("counts", "<i8")))
    sizes = np.fromiter((len(t) // 8 for t in batch["terms"].to_pylist()), np.int64, len(batch))
    return np.repeat(np.arange(len(batch)), sizes), terms, counts


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row, terms, counts = _flat(batch)
        yield pa.RecordBatch.from_arrays(
            [pa.array(batch["id"].to_numpy()[row]), pa.array(terms.view(np.int64)), pa.array(counts)],
            ["item_id", "term", "repeats"],
        )


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms = np.frombuffer(b"".join(batch["terms"].to_pylist()), "<i8")
        terms, documents = np.unique(terms, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(documents)], ["term", "documents"])


class BallTree:
    """Sparse rows (row, column, value), halved into balls down to ``LEAF_ROWS`` rows.

    ``order`` lists the rows so that each ball ``i`` holds ``order[spans[i][0]:spans[i][1]]``;
    the halves of a ball are ``halves[i]``, or None for the smallest.
    """

    def __init__(self, row: np.ndarray, column: np.ndarray, value: np.ndarray, n_columns: int):
        self.start = np.searchsorted(row, np.arange(row[-1] + 2))
        self.column, self.value, self.width = column, value, n_columns
        self.squares = np.bincount(row, value * value)
        self.order = np.arange(len(self.squares))
        self.spans, self.halves, self.centres, self.radii = [], [], [], []
        self._ball(0, len(self.order))
        self.centres, self.radii = np.stack(self.centres), np.array(self.radii)

    def entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the entries of ``rows`` lie, and the place in ``rows`` that each belongs to."""
        sizes = self.start[rows + 1] - self.start[rows]
        owner = np.repeat(np.arange(len(rows)), sizes)
        return np.arange(len(owner)) + (self.start[rows] - np.cumsum(sizes) + sizes)[owner], owner

    def _dense(self, row: int) -> np.ndarray:
        out = np.zeros(self.width)
        part = slice(self.start[row], self.start[row + 1])
        out[self.column[part]] = self.value[part]
        return out

    def _ball(self, low: int, high: int) -> int:
        number, rows = len(self.spans), self.order[low:high]
        at, owner = self.entries(rows)
        column, value = self.column[at], self.value[at]

        def along(direction: np.ndarray) -> np.ndarray:
            return np.bincount(owner, value * direction[column], len(rows))

        centre = np.bincount(column, value, self.width) / len(rows)
        apart = np.maximum(self.squares[rows] - 2 * along(centre) + centre @ centre, 0)
        self.spans.append((low, high))
        self.halves.append(None)
        self.centres.append(centre)
        self.radii.append(np.sqrt(apart.max()))
        if len(rows) > LEAF_ROWS:
            edge = self._dense(rows[np.argmax(apart)])
            other = self._dense(rows[np.argmax(self.squares[rows] - 2 * along(edge))])
            middle = len(rows) // 2
            self.order[low:high] = rows[np.argpartition(along(edge - other), middle)]
            self.halves[number] = self._ball(low, low + middle), self._ball(low + middle, high)
        return number


class Queries:
    """A block of queries over a sorted vocabulary, with the best ``k`` documents found for each so far."""

    def __init__(self, item: np.ndarray, term: np.ndarray, repeats: np.ndarray, weight: np.ndarray, k: int):
        self.vocabulary, first, column = np.unique(term.view(np.uint64), return_index=True, return_inverse=True)
        self.items, row = np.unique(item, return_inverse=True)
        self.root = np.sqrt(weight[first])  # the same scores come from values and weights closer in size
        self.weights = np.zeros((len(self.items), len(self.vocabulary)))
        self.weights[row, column] = repeats * weight
        self.scores = np.zeros((len(self.items), k), np.int64)
        self.ids = np.full((len(self.items), k), np.iinfo(np.int64).max)

    def search(self, ids: np.ndarray, row: np.ndarray, column: np.ndarray, value: np.ndarray) -> None:
        """Take in documents with integer ``value`` in ``column`` of the vocabulary."""
        tree = BallTree(row, column, value * self.root[column], len(self.vocabulary))
        scaled = np.divide(self.weights, self.root, out=np.zeros_like(self.weights), where=self.root > 0)
        norms = np.sqrt((scaled * scaled).sum(axis=1))[:, None]
        sizes = np.sqrt((tree.centres * tree.centres).sum(axis=1)) + tree.radii + np.sqrt(tree.squares.max())
        bounds = scaled @ tree.centres.T + norms * (tree.radii + 1e-6 * sizes) + 1e-6
        waiting = [(-bounds[:, 0].max(), 0)]
        while waiting:
            ball = heapq.heappop(waiting)[1]
            hopeful = np.flatnonzero(bounds[:, ball] >= np.maximum(self.scores[:, -1], 1))
            if not len(hopeful):
                continue
            if tree.halves[ball]:
                for half in tree.halves[ball]:
                    heapq.heappush(waiting, (-bounds[hopeful, half].max(), half))
            else:
                rows = tree.order[slice(*tree.spans[ball])]
                at, owner = tree.entries(rows)
                self._score(hopeful, ids[rows], owner, column[at], value[at])

    def _score(
        self, queries: np.ndarray, ids: np.ndarray, row: np.ndarray, column: np.ndarray, value: np.ndarray
    ) -> None:
        used, column = np.unique(column, return_inverse=True)
        values, weights = np.zeros((len(used), len(ids))), self.weights[np.ix_(queries, used)]
        values[column, row] = value
        if weights.sum(axis=1).max() * value.max() < 2**53:  # then doubles hold every sum exactly
            scores = (weights @ values).astype(np.int64)
        else:
            scores = weights.astype(np.int64) @ values.astype(np.int64)
        gain = scores.max(axis=1) >= np.maximum(self.scores[queries, -1], 1)
        queries, scores = queries[gain], scores[gain]
        scores = np.hstack([self.scores[queries], scores])
        ids = np.hstack([self.ids[queries], np.broadcast_to(ids, (len(queries), len(ids)))])
        best = np.lexsort((ids, -scores))[:, : self.scores.shape[1]]
        self.scores[queries] = np.take_along_axis(scores, best, 1)
        self.ids[queries] = np.take_along_axis(ids, best, 1)

    def found(self) -> pa.RecordBatch:
        query, place = np.nonzero(self.scores)
        return pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (self.items[query], self.ids[query, place], self.scores[query, place])], schema=_FOUND
        )


def document_values(tf: np.ndarray, n_terms: np.ndarray, documents: int, length: int) -> np.ndarray:
    """Value of a term that occurs ``tf`` times in a document of ``n_terms`` terms."""
    relative = 100 - LENGTH_PERCENT + LENGTH_PERCENT * n_terms * documents // length
    return 1_000_000_000 * tf // (1000 * tf + 8 * relative)


def _search(
    batches: Iterator[pa.RecordBatch], block: tuple[np.ndarray, ...], k: int, documents: int, length: int
) -> Iterator[pa.RecordBatch]:
    queries = Queries(*block, k)
    vocabulary = queries.vocabulary
    for batch in batches:
        row, terms, tf = _flat(batch)
        column = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
        known = np.flatnonzero(vocabulary[column] == terms)
        if len(known):
            row, column = row[known], column[known]
            value = document_values(tf[known], batch["n_terms"].to_numpy()[row], documents, length)
            held, row = np.unique(row, return_inverse=True)
            queries.search(batch["id"].to_numpy()[held], row, column, value)
    yield queries.found()


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring of ``docs`` (doc_id, text) for each of ``items`` (item_id, text).

    Terms are runs of ASCII letters, digits and all characters beyond ASCII; only A-Z are
    lower-cased.  A rare term weighs more, repeated terms of an item count repeatedly.
    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score`` (above 0); equal scores go
    by ``doc_id``.

    Rows with a null id take no part.  Null texts have no terms, and documents without
    terms do not count as documents.  Repeated rows of ``docs`` are documents of their own;
    those of ``items`` count once, and different texts of one item make up one query.  Other
    columns are not read, and an empty table on either side gives an empty result.
    """
    asked = items.select(F.col("item_id").cast("bigint").alias("id"), "text").dropna().distinct()
    terms = asked.mapInArrow(count_terms, "id bigint, n_terms bigint, terms binary, counts binary")
    terms = terms.mapInArrow(_entries, "item_id bigint, term bigint, repeats bigint")
    terms = store(terms.groupBy("item_id", "term").agg(F.sum("repeats").alias("repeats")), "item_terms")

    marks = np.zeros(1 << FILTER_BITS, bool)
    leading = terms.select(F.shiftrightunsigned("term", 64 - FILTER_BITS).cast("int").alias("bits")).distinct()
    marks[leading.toPandas()["bits"].to_numpy(int)] = True  # at most as many rows as marks
    rows = docs.select(F.col("doc_id").cast("bigint").alias("id"), "text").filter("id is not null")
    counted = store(
        rows.mapInArrow(partial(count_terms, asked=marks), "id bigint, n_terms bigint, terms binary, counts binary"),
        "terms",
    )
    documents, length = counted.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()

    held = counted.select("terms").mapInArrow(_document_frequencies, "term bigint, documents bigint")
    held = held.groupBy("term").agg(F.sum("documents").alias("documents"))
    weight = F.floor(1000 * F.log((2.0 * documents + 2) / (2.0 * F.col("documents") + 1)))
    size = terms.agg(F.count("*"), F.count_distinct("item_id")).first()
    blocks = max(1, -(-size[0] // BLOCK_TERMS), -(-size[1] // BLOCK_QUERIES))
    weighted = store(
        terms.join(held, "term").select(
            "item_id", "term", "repeats", weight.alias("weight"),
            F.pmod(F.xxhash64("item_id"), F.lit(blocks)).alias("block"),
        ),
        "queries",
    )
    found = []
    for number in range(blocks):
        block = weighted.filter(F.col("block") == number).drop("block").toPandas()
        if len(block):
            columns = tuple(block[c].to_numpy(np.int64) for c in ("item_id", "term", "repeats", "weight"))
            searched = counted.mapInArrow(
                partial(_search, block=columns, k=k, documents=documents, length=length),
                "item_id bigint, doc_id bigint, score bigint",
            )
            found.append(store(searched, "found"))
    if not found:
        return items.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (
        reduce(DataFrame.union, found)
        .withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .select("item_id", "rank", "doc_id", "score")
    )
