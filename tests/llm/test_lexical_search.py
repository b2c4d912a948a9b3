"""Ranked lexical search against a plain scorer."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from rasterlake.llm import lexical_search

DOCS, ITEMS = "doc_id bigint, text string, score string, term int", "item_id bigint, text string, rank int"


def _terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def _plain(docs, items, k=10):
    bags = [(i, Counter(_terms(t))) for i, t in docs if i is not None]
    n_docs, length = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    asked = {}
    for item, text in dict.fromkeys(items):
        if item is not None:
            asked.setdefault(item, Counter()).update(_terms(text))
    out = set()
    for item, query in asked.items():
        scores = []
        for doc_id, bag in bags:
            m = 25 + 75 * bag.total() * n_docs // max(length, 1)
            weigh = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) for t in query}
            scores.append((-sum(
                r * weigh[t] * (10**9 * bag[t] // (1000 * bag[t] + 8 * m)) for t, r in query.items() if bag[t]
            ), doc_id))
        out |= {(item, r + 1, d, -s) for r, (s, d) in enumerate(sorted(scores)[:k]) if s < 0}
    return out


def _found(spark, docs, items):
    docs = spark.createDataFrame([(i, t, "clash", 0) for i, t in docs], DOCS)
    return sorted(map(tuple, lexical_search.search(docs, spark.createDataFrame([(*i, 0) for i in items], ITEMS)).collect()))


@pytest.mark.parametrize("block_queries", [512, 4])
def test_equals_plain_scoring(spark, monkeypatch, block_queries):
    monkeypatch.setattr(lexical_search, "BLOCK_QUERIES", block_queries)
    rng = np.random.default_rng(7)
    words = ["Äpfel", "ab1", "of", "The", "the", "x_y", "漢字", "don't", *(f"w{i}" for i in range(200))]
    share = 1 / np.arange(1, len(words) + 1)

    def draw(n):
        return " ".join(rng.choice(words, n, p=share / share.sum()))

    docs = [(i, draw(int(rng.integers(0, 60)))) for i in range(900)]
    docs += [(900 + i, docs[5][1]) for i in range(300)] + [(2000, draw(30000)), (2001, None), (2002, "..."), (None, "w1")]
    docs += docs[:2]
    items = [(i, draw(12)) for i in range(12)] + [(20, None), (21, ""), (22, "unseen"), (None, "the"), (23, "w3 w3 w3")]
    items += [items[0], (1, "w150 w7")]
    assert _found(spark, docs, items) == sorted(_plain(docs, items))


def test_empty_tables(spark):
    assert _found(spark, [], [(1, "a b")]) == [] and _found(spark, [(1, "a b")], []) == []


def test_balls_hold_their_rows():
    rng = np.random.default_rng(1)
    dense = rng.integers(0, 5, (1000, 30)) * (rng.random((1000, 30)) < 0.2)
    dense[:, 0] += 1
    row, column = np.nonzero(dense)
    tree = lexical_search.BallTree(row, column, dense[row, column].astype(float), 30)
    for (low, high), centre, radius in zip(tree.spans, tree.centres, tree.radii):
        assert np.linalg.norm(dense[tree.order[low:high]] - centre, axis=1).max() <= radius + 1e-9
    leaves = [tree.spans[i] for i, halves in enumerate(tree.halves) if halves is None]
    assert sum(b - a for a, b in leaves) == 1000 and max(b - a for a, b in leaves) <= lexical_search.LEAF_ROWS
