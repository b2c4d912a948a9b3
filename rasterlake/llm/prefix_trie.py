"""Trie of the turns that conversations have in common, counted by peeling off last turns.

A conversation is the path of its turns, each reduced to a hash and a size.  Paths are
sorted over the cluster, so every node of the trie is a run of neighbouring paths.  A
task works through its runs from the greatest depth upwards: conversations that end there
join the nodes left over from below, the nodes are counted and returned, their last turn is
stripped, and what has become equal is merged.

A run may go on in the next batch or task, however many conversations begin alike.  All
counts are therefore kept as sums: what one conversation adds to its nodes depends only on
how many turns it shares with its neighbours.  Nodes on the border of a batch are returned
in parts, and only these are shuffled and added up.  Where two tasks meet, neither has seen
the other's side; the difference is worked out from the paths at their borders.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rasterlake.session import broadcast_if_small, store

KEY_BYTES = 16  # of a turn's hash

NO_END = hashlib.sha256(b"").hexdigest()

_COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_LONGS = ("depth", "conv_id", "parent_conv_id", *_COUNTS, "first_end")
_PEELED = (
    ", ".join(f"{c} bigint" for c in _LONGS)
    + ", node binary, parent binary, ends string, ends_sha256 string, border binary, sizes array<bigint>, last boolean"
)
_ARROW = pa.schema(
    [(c, pa.int64()) for c in _LONGS]
    + [("node", pa.binary()), ("parent", pa.binary()), ("ends", pa.string()), ("ends_sha256", pa.string())]
    + [("border", pa.binary()), ("sizes", pa.list_(pa.int64())), ("last", pa.bool_())]
)


def prefixes(path: bytes) -> list[bytes]:
    """One key for each number of leading turns of a path, from none to all."""
    digest, out = hashlib.blake2b(digest_size=KEY_BYTES), []
    for at in range(0, len(path) + 1, KEY_BYTES):
        out.append(digest.digest())
        digest.update(path[at : at + KEY_BYTES])
    return out


class Run:
    """Neighbouring conversations in order of their paths.

    ``before`` and ``after`` count the turns that each shares with its neighbours; -1
    stands for a neighbour that this task doesn't see.
    """

    def __init__(self, ids: np.ndarray, paths: list[bytes], sizes: np.ndarray):
        self.ids, self.paths, self.sizes = ids, paths, sizes
        self.depths = np.array([len(p) // KEY_BYTES for p in paths])
        self.start = np.cumsum(self.depths) - self.depths
        shared = self._shared(np.frombuffer(b"".join(paths), "<u8").reshape(-1, 2))
        self.before, self.after = np.append(-1, shared), np.append(shared, -1)

    def _shared(self, turns: np.ndarray) -> np.ndarray:
        least = np.minimum(self.depths[1:], self.depths[:-1])
        shared = np.zeros(len(least), np.int64)
        pairs, depth = np.flatnonzero(least > 0), 0
        while len(pairs):
            alike = (turns[self.start[pairs] + depth] == turns[self.start[pairs + 1] + depth]).all(axis=1)
            pairs, depth = pairs[alike], depth + 1
            shared[pairs] = depth
            pairs = pairs[least[pairs] > depth]
        return shared

    def part(self, low: int, high: int) -> Run:
        """The conversations from ``low`` to before ``high``, which keep what they know of their neighbours."""
        out = object.__new__(Run)
        out.ids, out.paths, out.depths = self.ids[low:high], self.paths[low:high], self.depths[low:high]
        out.before, out.after = self.before[low:high], self.after[low:high]
        out.start, out.sizes = self.start[low:high], self.sizes
        return out

    def peel(self) -> pa.RecordBatch:
        """All nodes of these conversations, from the deepest to the root.

        A node that may go on beyond the run is only a part: it has a key (``node``), its
        ids at the end are listed instead of hashed, and its children name it by this key.
        """
        last = len(self.ids) - 1
        open_first = self.depths[0] if self.before[0] < 0 else self.before[0]
        open_last = self.depths[last] if self.after[last] < 0 else self.after[last]
        keys = prefixes(self.paths[0]), prefixes(self.paths[last])
        by_depth = np.argsort(self.depths, kind="stable")
        border = np.searchsorted(self.depths[by_depth], np.arange(self.depths.max() + 2))
        first = low = begins = np.zeros(0, np.int64)
        sums = np.zeros((3, 0), np.int64)  # conversations, leaves and saved bytes of each node
        levels: list[dict] = []
        for depth in range(int(self.depths.max()), -1, -1):
            ended = by_depth[border[depth] : border[depth + 1]]
            alone = np.stack([np.ones_like(ended), self.after[ended] < depth, np.zeros_like(ended)])
            rows = np.append(first, ended)
            order = np.argsort(rows, kind="stable")
            new = self.before[rows[order]] < depth
            new[0] = True
            at = np.flatnonzero(new)
            node = np.empty(len(rows), np.int64)  # that each survivor and each ended conversation belongs to
            node[order] = np.cumsum(new) - 1
            children = np.bincount(node[: len(first)], begins, len(at)).astype(np.int64)
            low = np.minimum.reduceat(np.append(low, self.ids[ended])[order], at)
            sums = np.add.reduceat(np.append(sums, alone, axis=1)[:, order], at, axis=1)
            n_ended = np.bincount(node[len(first) :], minlength=len(at))
            key = np.full(len(at), None, object)
            if self.depths[last] >= depth and open_last >= depth:
                key[-1] = keys[1][depth]
            if rows[order[0]] == 0 and open_first >= depth:
                key[0] = keys[0][depth]
            if levels:
                above = node[: len(first)]
                levels[-1] |= {"parent": key[above], "parent_conv_id": low[above]}
            first = rows[order][at]
            begins = (self.before[first] < depth).astype(np.int64)
            if depth:
                sums[2] += (sums[0] - begins) * self.sizes[self.start[first] + depth - 1]
            levels.append(
                {"depth": np.full(len(at), depth), "conv_id": low, "n_convs": sums[0], "n_children": children,
                 "n_leaves": sums[1], "saved_tokens": sums[2].copy(), "node": key, **self._ends(first, n_ended, key)}
            )
        levels[-1] |= {"parent": np.array([None]), "parent_conv_id": np.array([None])}
        return _batch({name: np.concatenate([level[name] for level in levels]) for name in levels[0]})

    def _ends(self, first: np.ndarray, n_ended: np.ndarray, key: np.ndarray) -> dict[str, np.ndarray]:
        """Ids of the conversations that end at each node: they come first in its run, in order."""
        ends, digests, least = (np.full(len(first), None, object) for _ in range(3))
        digests[:] = NO_END
        for i in np.flatnonzero(n_ended):
            ids = self.ids[first[i] : first[i] + n_ended[i]]
            text = ",".join(map(str, ids.tolist()))
            if key[i] is None:
                digests[i] = hashlib.sha256(text.encode()).hexdigest()
            else:
                ends[i], least[i] = text, int(ids[0])
        return {"ends": ends, "ends_sha256": digests, "first_end": least}


def _batch(columns: dict) -> pa.RecordBatch:
    """Rows of the common schema from some of its columns."""
    n = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in _ARROW], schema=_ARROW
    )


def _peel_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of one task's sorted conversations, and the first and last of these."""

    def border(run: Run, row: int, last: bool) -> pa.RecordBatch:
        sizes = run.sizes[run.start[row] : run.start[row] + run.depths[row]]
        return _batch({"border": [run.paths[row]], "sizes": [sizes], "conv_id": [run.ids[row]], "last": [last]})

    held: pa.RecordBatch | None = None  # the last two rows: one already peeled, one that waits for its neighbour
    peeled = 0
    run = None
    for batch in batches:
        if not len(batch):
            continue
        table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
        run = Run(
            table["conv_id"].to_numpy(), table["path"].to_pylist(),
            table["sizes"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.int64),
        )
        if held is None:
            yield border(run, 0, False)
        n = len(table)
        if n - 1 > peeled:
            yield run.part(peeled, n - 1).peel()
        kept = min(n, 2)
        peeled = kept - 1
        held = table.slice(n - kept).to_batches()[0]
        run = run.part(n - kept, n)
    if run is not None:
        yield run.part(peeled, len(run.ids)).peel()
        yield border(run, len(run.ids) - 1, True)


def _corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What two tasks counted too much or too little, for all nodes that go on from one to the other.

    Each row holds the last conversation of a task (``path``, ``sizes``) and the first of
    the next (``following``).  Both tasks took every shared node for one that begins with
    them, and the former took its last conversation for a leaf.
    """
    for batch in batches:
        for path, sizes, following in zip(*(batch[c].to_pylist() for c in ("path", "sizes", "following"))):
            a, b = prefixes(path), prefixes(following)
            shared = sum(x == y for x, y in zip(a, b)) - 1
            saved = np.append(np.cumsum(sizes[:shared][::-1])[::-1], 0).astype(np.int64)
            depth = np.arange(shared + 1)
            yield _batch({
                "depth": depth, "node": a[: shared + 1], "parent": [None, *a[:shared]], "n_convs": 0 * depth,
                "n_children": -(depth < shared).astype(np.int64), "saved_tokens": np.append(saved[:1], saved[:-1]),
                "n_leaves": np.full(shared + 1, -int(len(path) == shared * KEY_BYTES)),
            })


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the listed ids of each node, whose lists come one after the other."""
    node, digest = None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])

    for batch in batches:
        for key, ends in zip(batch["node"].to_pylist(), batch["ends"].to_pylist()):
            if key == node:
                digest.update(b",")
            else:
                if node is not None:
                    yield done()
                node, digest = key, hashlib.sha256()
            digest.update(ends.encode())
    if node is not None:
        yield done()


def build_trie(messages: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of leading turns, the empty one included.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may name
    further ids (``conv_id``) that have no turns and so only count at the root.  Columns:

    - ``conv_id``: smallest conversation that begins with these turns; with ``depth``, the
      number of turns, it names the node, and ``parent_conv_id`` names the parent
    - ``n_convs``, ``n_children``: conversations and next turns that go on from here
    - ``n_leaves``: sequences below that nobody continues, itself included
    - ``saved_tokens``: bytes of text that needn't be computed again if every turn of this
      subtree is computed once for all its conversations
    - ``ends_sha256``: digest of the ids that end here, ascending and comma-joined

    Turns go by number, null first; those with equal numbers go by content.  Null roles
    and texts are empty, repeated rows are turns of their own, and rows with a null
    ``conv_id`` take no part.  Other columns are not read; without conversations there is
    no node.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.struct(
        "turn",
        F.substring(F.sha2(F.concat_ws(":", F.length(role), role, text), 256), 1, 2 * KEY_BYTES).alias("key"),
        F.octet_length(text).cast("bigint").alias("size"),
    )
    turns = messages.select(F.col("conv_id").cast("bigint").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        turns = turns.unionByName(
            conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")), allowMissingColumns=True
        )
    paths = turns.filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    paths = paths.select(
        "conv_id",
        F.unhex(F.array_join(F.transform("turns", lambda t: t["key"]), "")).alias("path"),
        F.transform("turns", lambda t: t["size"]).alias("sizes"),
    )
    in_order = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    peeled = store(in_order.mapInArrow(_peel_sorted, _PEELED), "peeled")

    tasks = Window.orderBy("border", "conv_id", "last")  # two rows per task
    ends = peeled.filter("border is not null").select(
        "last", F.col("border").alias("path"), "sizes", F.lead("border").over(tasks).alias("following")
    )
    met = ends.filter(F.col("last") & F.col("following").isNotNull()).mapInArrow(_corrections, _PEELED)
    nodes = peeled.filter("border is null")
    listed = nodes.filter("ends is not null").select("node", "first_end", "ends")
    listed = listed.repartition("node").sortWithinPartitions("node", "first_end")
    listed = listed.mapInArrow(_hash_ends, "node binary, ends_sha256 string")
    parts = nodes.filter("node is not null").unionByName(met)
    whole = parts.groupBy("depth", "node", "parent").agg(F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in _COUNTS))
    whole = store(whole.join(listed, "node", "left").fillna(NO_END, ["ends_sha256"]), "open_nodes")

    columns = ["conv_id", "depth", "parent_conv_id", *_COUNTS, "ends_sha256"]
    inside = nodes.filter("node is null")
    above = whole.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    below = inside.filter("parent is not null").drop("parent_conv_id").select("parent", *set(columns) - {"parent_conv_id"})
    below = below.unionByName(whole.filter("depth > 0").drop("node"))
    root = whole.filter("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("bigint"))
    return (
        inside.filter("parent is null").select(columns)
        .unionByName(below.join(broadcast_if_small(above), "parent").select(columns))
        .unionByName(root.select(columns))
    )
