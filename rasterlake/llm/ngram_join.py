"""Exact self-join of texts whose sets of word shingles have a high Jaccard similarity.

Two sets of sizes ``a`` and ``b`` with similarity ``J`` differ in at most
``(a + b)(1 - J)/(1 + J)`` elements.  Shingles are hashed into more segments than
that, with one scheme of segments per band of sizes, so some segments of two
similar sets must be equal.  Which segments are indexed follows from cost:

- Of ``m`` segments at least ``m - d`` agree for a difference of ``d``.  If both sides
  order their segments alike, with the fullest and so the most selective first, the
  first ``d + 1`` of each side have one in common, and the rest need no index.
- In short texts segments say little.  There fewer and longer ones are taken and each
  is also indexed without any one of its elements, which bridges two differences.
- What two sets share may be a segment of which nothing is left, which any two sets can
  have in common.  Such a segment is not indexed.  Both sets have it, so both are also
  hashed into segments anew, until one with content must be among those they share.

Equal signatures only make candidates.  They join texts to groups, in which all pairs
are compared exactly by counting shared shingles.  Large groups are cut into blocks and
compared block by block, and every block passes on one link per text, not all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rasterlake.llm.components import connected_components
from rasterlake.llm.shingles import distinct, mix, shingle_sets
from rasterlake.session import broadcast_if_small, store

WORDS = 5
PERCENT = 80
SPARE_SEGMENTS = 1.2
COLLISION_COST = 32.0  # of a signature without any element, in signatures; halves with each element
BLOCK_SHINGLES = 1 << 20
SIGNATURES_PER_BUCKET = 1 << 19
ATTEMPTS = 16  # at segments with content, of which nearly all sets need one or two
TEXTS_AT_ONCE = 2048  # whose signatures are held together
_U = np.uint64


@lru_cache(maxsize=None)
def band_start(band: int, percent: int) -> int:
    """The smallest set size of a band; similar sets lie in the same or in neighbouring bands."""
    if band == 0:
        return 1
    below = band_start(band - 1, percent)
    return max(below + 1, -(-below * 100 // percent))


@lru_cache(maxsize=None)
def scheme(band: int, percent: int) -> tuple[int, bool]:
    """Number of segments of a band, and whether they are also indexed without one element."""
    most = band_start(band + 1, percent) - 1
    apart = 2 * most * (100 - percent) // (100 + percent)
    exact, bridged = math.ceil((apart + 1) * SPARE_SEGMENTS), apart // 2 + 1
    cost_exact = (apart + 1) * (1 + COLLISION_COST * 2.0 ** -(most / exact))
    cost_bridged = most + bridged * (1 + COLLISION_COST * 2.0 ** -(most / bridged - 1))
    return (bridged, True) if apart and cost_bridged < cost_exact else (exact, False)


def _segment_signatures(
    shingles: np.ndarray, segments: int, bridged: bool, apart: int, salt: np.uint64
) -> tuple[np.ndarray, bool]:
    """Signatures of the segments with content, and whether one without content would be needed too."""
    segment = mix(shingles ^ salt) % _U(segments)
    order = np.argsort(segment, kind="stable")
    segment, value = segment[order], mix(shingles[order])
    first = np.flatnonzero(np.append(True, segment[1:] != segment[:-1]))
    sums, sizes = np.add.reduceat(value, first), np.diff(np.append(first, len(segment)))
    own = mix(segment[first] * _U(1 << 20) + salt)
    whole = mix(sums ^ own)
    if bridged:
        more = np.repeat(sizes, sizes) > 1
        less = mix((np.repeat(sums, sizes) - value) ^ np.repeat(own, sizes))[more]
        return np.append(whole, less), len(first) < segments or not more.all()
    kept = np.lexsort((whole, -sizes))[: apart + 1]
    return whole[kept], len(kept) <= apart


def signatures(shingles: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Signatures of a set; two sets of at least ``percent`` similarity share one."""
    n, out = len(shingles), []
    band = 0
    while band_start(band + 1, percent) <= n:
        band += 1
    largest = n * 100 // percent  # of the sets that can be similar
    for at in (band, band + 1):
        if largest < band_start(at, percent):
            break
        segments, bridged = scheme(at, percent)
        apart = (n + min(largest, band_start(at + 1, percent) - 1)) * (100 - percent) // (100 + percent)
        for attempt in range(ATTEMPTS):
            salt = _U(at * ATTEMPTS + attempt + 77)
            found, lacking = _segment_signatures(shingles, segments, bridged, apart, salt)
            out.append(found)
            if not lacking:
                break
        else:  # one signature stands for all segments without content
            out.append(mix(np.array([at], _U)))
    return distinct(np.concatenate(out))


def set_key(shingles: np.ndarray) -> int:
    """A signed 64-bit key of a set, equal for equal sets."""
    total = np.add.reduce(mix(shingles ^ _U(0x5BD1E995)), keepdims=True) + _U(len(shingles))
    return int(mix(total).view(np.int64)[0])


def _keys(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [(len(s), set_key(s) if len(s) else None) for s in shingle_sets(batch.column(1), words)]
        sizes, keys = zip(*sets) if sets else ((), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64())], ["doc_id", "n_shingles", "key"]
        )


def _hubs(marks: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each signature with its smallest key, and the distinct links of all other keys to that one."""
    order = np.lexsort((keys, marks))
    marks, keys = marks[order], keys[order]
    first = np.flatnonzero(np.append(True, marks[1:] != marks[:-1]))
    hub = np.repeat(keys[first], np.diff(np.append(first, len(marks))))
    links = np.unique(np.stack([keys, hub], axis=1)[keys != hub], axis=0)
    return marks[first], keys[first], links


def _signature_blocks(
    batches: Iterator[pa.RecordBatch], words: int, percent: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Signatures with their sets' keys, as one pair of arrays per part of a batch and bucket of signatures.

    Sets that share a signature within a part are linked here, by a mark of their
    own, and only one of them goes on with it.  So a signature of very many sets has
    one entry per part.
    """
    parts = (b.column(0).slice(at, TEXTS_AT_ONCE) for b in batches for at in range(0, len(b), TEXTS_AT_ONCE))
    for part in parts:
        found: dict[int, np.ndarray] = {}
        for shingles in shingle_sets(part, words):
            if len(shingles):
                key = set_key(shingles)
                if key not in found:
                    found[key] = signatures(shingles, percent)
        if not found:
            continue
        marks, keys, links = _hubs(
            np.concatenate(list(found.values())),
            np.repeat(np.array(list(found), np.int64), [len(s) for s in found.values()]),
        )
        pair = mix(mix(links[:, 0].astype(_U)) ^ links[:, 1].astype(_U))
        marks, keys = np.concatenate([marks, pair, pair]), np.concatenate([keys, links[:, 0], links[:, 1]])
        bucket = (mix(marks) % _U(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        bucket, marks, keys = bucket[order], marks[order], keys[order]
        first = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
        last = np.append(first[1:], len(bucket))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(bucket[first]),
                pa.array([marks[a:b].tobytes() for a, b in zip(first, last)], pa.binary()),
                pa.array([keys[a:b].tobytes() for a, b in zip(first, last)], pa.binary()),
            ],
            ["bucket", "marks", "keys"],
        )


def _stars(table: pa.Table) -> pa.Table:
    """A link from every set to the smallest key with which it shares a signature."""
    marks = np.frombuffer(b"".join(table["marks"].to_pylist()), np.uint64)
    keys = np.frombuffer(b"".join(table["keys"].to_pylist()), np.int64)
    links = _hubs(marks, keys)[2]
    return pa.table({"a": links[:, 0], "b": links[:, 1]})


def linked(
    sets: list[np.ndarray], copies: np.ndarray, side: np.ndarray | None, percent: int = PERCENT
) -> tuple[np.ndarray, np.ndarray]:
    """Compare all sets, or only those of different ``side``, by counting shared shingles.

    Returns for each set the first set of its component and its links, in copies.
    """
    n, sizes = len(sets), np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    values, ids = np.unique(np.concatenate(sets), return_inverse=True)
    posting = owner[np.argsort(ids, kind="stable")]
    stop = np.cumsum(np.bincount(ids, minlength=len(values)))
    start = np.append(0, stop[:-1])
    component, links = np.arange(n), np.zeros(n, np.int64)
    at = np.append(0, np.cumsum(sizes))
    for i in range(n):
        own = ids[at[i] : at[i + 1]]
        own = own[stop[own] - start[own] > 1]
        if not len(own):
            continue
        lengths = stop[own] - start[own]
        place = np.arange(lengths.sum()) + np.repeat(start[own] - np.append(0, np.cumsum(lengths)[:-1]), lengths)
        shared = np.bincount(posting[place], minlength=n)
        near = 100 * shared >= percent * (sizes[i] + sizes - shared)
        near[i] = False
        if side is not None:
            near &= side != side[i]
        near = np.flatnonzero(near)
        if len(near):
            links[i] = copies[near].sum()
            joined = np.unique(np.append(component[near], component[i]))
            if len(joined) > 1:
                component[np.isin(component, joined)] = joined[0]
    return component, links


def _compare(table: pa.Table, percent: int) -> pa.Table:
    first = np.unique(table["key"].to_numpy(), return_index=True)[1]  # repeated rows come repeatedly
    table = table.take(first)
    keys = table["key"].to_numpy()
    sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
    across = table["low"][0].as_py() != table["high"][0].as_py()
    component, links = linked(
        sets, table["copies"].to_numpy(), table["block"].to_numpy() if across else None, percent
    )
    return pa.table({"a": keys, "b": keys[component], "links": links})


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, sets = batch.column("key").to_pylist(), list(shingle_sets(batch.column("text"), words))
        # An id that stands for several texts brings them all; only the one meant has this key.
        meant = [len(s) > 0 and set_key(s) == key for s, key in zip(sets, keys)]
        column = pa.array([s.tobytes() if m else None for s, m in zip(sets, meant)], pa.binary())
        kept = batch.drop_columns(["text"]).append_column("shingles", column)
        yield kept.filter(pa.array(meant, pa.bool_()))


def similar_texts(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = WORDS,
    percent: int = PERCENT,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Groups of texts that are linked by a Jaccard similarity of at least ``percent`` hundredths.

    One row per input row: ``doc_id``, ``n_shingles`` (distinct shingles of ``words``
    words), ``component_id`` (smallest id that links lead to) and ``n_links`` (documents
    directly linked, equal ones included).

    A text with fewer words is one shingle.  Null and empty texts have none and are
    linked with nothing, nor are rows with a null id.  Repeated rows are linked with each
    other.  Other columns are not read, and an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    keyed = store(
        rows.mapInArrow(partial(_keys, words=words), "doc_id bigint, n_shingles bigint, key bigint"), "keys"
    )
    unique = keyed.filter("key is not null and doc_id is not null").groupBy("key").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("n_shingles").alias("n_shingles")
    )
    expected = keyed.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0] // 2
    buckets = max(12, expected // SIGNATURES_PER_BUCKET)
    marked = rows.filter("doc_id is not null").select("text").mapInArrow(
        partial(_signature_blocks, words=words, percent=percent, buckets=buckets),
        "bucket bigint, marks binary, keys binary",
    )
    candidates = marked.groupBy("bucket").applyInArrow(_stars, "a bigint, b bigint")
    groups = store(connected_components(candidates), "groups")

    members = groups.withColumnRenamed("id", "key").join(unique, "key")
    sizes = members.groupBy("root").agg(F.sum("n_shingles").alias("size"))
    bins = max(1, (sizes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]) // block_shingles)
    alone = F.col("size") > block_shingles  # other groups share a cell
    members = members.join(sizes, "root").select(
        "key", "doc_id", "copies",
        F.when(alone, F.col("root")).otherwise(F.pmod(F.xxhash64("root"), F.lit(bins))).alias("grp"),
        F.ceil(F.col("size") / block_shingles).cast("int").alias("blocks"),
    )
    texts = rows.join(broadcast_if_small(members), "doc_id").select("key", "copies", "grp", "blocks", "text")
    sets = texts.mapInArrow(
        partial(_sets, words=words), "key bigint, copies bigint, grp bigint, blocks int, shingles binary"
    )
    block = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    cells = sets.withColumn("block", block).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    ).select(
        "key", "copies", "shingles", "block", "grp", "blocks",
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
    )
    compared = store(
        cells.groupBy("grp", "blocks", "low", "high").applyInArrow(
            lambda table: _compare(table, percent), "a bigint, b bigint, links bigint"
        ),
        "links",
    )
    roots = connected_components(compared.filter("a != b")).withColumnRenamed("id", "key")
    links = compared.groupBy(F.col("a").alias("key")).agg(F.sum("links").alias("links"))
    found = unique.join(roots, "key", "left").join(links, "key", "left").select(
        "key", "doc_id", "copies", F.coalesce("root", "key").alias("root"), F.coalesce("links", F.lit(0)).alias("links")
    )
    least = found.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    found = found.join(least, "root").select(
        "key", "component_id", (F.col("links") + F.col("copies") - 1).alias("n_links")
    )
    return keyed.join(found, "key", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        F.when(F.col("doc_id").isNotNull(), F.col("n_links")).otherwise(0).alias("n_links"),
    ).fillna(0, ["n_links"])
