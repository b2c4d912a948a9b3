"""Prefix trie against a plain one, over many task and batch borders."""

import hashlib

import numpy as np
import pytest

from rasterlake.llm import prefix_trie

SCHEMA = "conv_id bigint, turn int, role string, text string, path string, node int"


def _plain(chats):
    nodes = {}
    for conv_id, turns in chats.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(turns[:depth], []).append(conv_id)
    out = {}
    for node in sorted(nodes, key=len, reverse=True):
        below = [n for n in out if len(n) == len(node) + 1 and n[:-1] == node]
        size = len(node[-1][1].encode()) if node else 0
        ends = ",".join(map(str, sorted(c for c in nodes[node] if chats[c] == node)))
        out[node] = (
            min(nodes[node]), len(node), min(nodes[node[:-1]]) if node else None, len(nodes[node]), len(below),
            sum(out[n][5] for n in below) or 1, sum(out[n][6] for n in below) + (len(nodes[node]) - 1) * size,
            hashlib.sha256(ends.encode()).hexdigest(),
        )
    return sorted(out.values(), key=str)


def _trie(spark, chats, rows=()):
    messages = [(c, i, r, t, "clash", 0) for c, turns in chats.items() for i, (r, t) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id bigint")
    return sorted(map(tuple, prefix_trie.build_trie(spark.createDataFrame(messages + list(rows), SCHEMA), ids).collect()), key=str)


@pytest.mark.parametrize("batch", [10000, 7, 1])
def test_equals_plain_trie(spark, batch):
    rng = np.random.default_rng(batch)
    chats = {}
    for c in rng.permutation(300).tolist():
        turns = [("user", "hello"), ("assistant", "é")] * 2 if c % 3 else []
        turns += [("user", "ab"[x]) for x in rng.integers(0, 2, rng.integers(0, 5))]
        chats[c] = tuple(turns)
    chats |= {1000 + c: (("user", "same"),) * 3 for c in range(90)}
    chats |= {2000 + c: (("user", "same"),) * (3 + c) for c in range(40)}
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert _trie(spark, chats) == _plain(chats)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_odd_rows(spark):
    rows = [(1, None, None, "b", "", 0), (1, 5, "a", None, "", 0), (None, 0, "a", "b", "", 0)]
    rows += [(2, 3, "", "b", "", 0), (2, 4, "a", "", "", 0), (2, 4, "a", "", "", 0)]
    expected = _plain({1: (("", "b"), ("a", "")), 2: (("", "b"), ("a", ""), ("a", "")), 3: ()})
    assert _trie(spark, {3: ()}, rows) == expected
    assert _trie(spark, {}) == []
