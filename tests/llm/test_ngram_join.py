"""N-gram join against brute force, over many sizes and on odd rows."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from rasterlake.llm import ngram_join
from rasterlake.llm.components import connected_components
from rasterlake.llm.shingles import shingle_sets


def _set(text, n=5):
    words = [w for w in (text or "").replace("\t", " ").replace("\n", " ").lower().split(" ") if w]
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if len(words) >= n else set(
        [tuple(words)] if words else []
    )


def _brute(rows, percent=80):
    sets = [_set(t) for _, t in rows]
    root, links = list(range(len(rows))), [0] * len(rows)

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            same = len(sets[i] & sets[j])
            if same and 100 * same >= percent * len(sets[i] | sets[j]):
                links[i] += 1
                links[j] += 1
                root[find(i)] = find(j)
    least = defaultdict(list)
    for i, (doc_id, _) in enumerate(rows):
        least[find(i)].append(doc_id)
    return sorted((d, len(sets[i]), min(least[find(i)]), links[i]) for i, (d, _) in enumerate(rows))


def _edited(rng, words, n):
    words = list(words)
    for _ in range(n):
        at = int(rng.integers(0, len(words)))
        kind = rng.integers(0, 3)
        words[at : at + (kind != 2)] = [] if kind == 0 and len(words) > 1 else [f"w{rng.integers(0, 3000)}"]
    return words


@pytest.mark.parametrize("block_shingles", [1 << 20, 600])
def test_equals_brute_force(spark, block_shingles):
    rng = np.random.default_rng(3)
    shared = [f"s{i}" for i in range(60)]
    texts = [None, "", " \n\t", "One", "one ", "a b c", "A  b\tc", "x" * 5000]
    for size in (5, 6, 8, 9, 10, 12, 13, 17, 20, 26, 33, 50, 80, 150, 400):
        for _ in range(3):
            base = [f"w{i}" for i in rng.integers(0, 3000, size)]
            texts.append(" ".join(base))
            texts += [" ".join(_edited(rng, base, int(rng.integers(0, 2 + size // 30)))) for _ in range(4)]
        texts.append(" ".join(shared + base))
    texts += texts[20:24]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    rows = [(int(i), t) for i, t in rows]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in rows], "doc_id bigint, text string, key string, a int")
    found = ngram_join.similar_texts(docs, block_shingles=block_shingles).collect()
    assert sorted(tuple(r) for r in found) == _brute(rows)


@pytest.mark.parametrize("size", [5, 7, 9, 12, 16, 25, 60, 200, 900])
def test_similar_sets_share_a_signature(size):
    rng = np.random.default_rng(size)
    for _ in range(200):
        common = rng.integers(0, 2**63, size, dtype=np.uint64)
        apart = int(rng.integers(0, size // 4 + 1))
        left = int(rng.integers(0, apart + 1))
        a = np.unique(np.append(common, rng.integers(0, 2**63, left, dtype=np.uint64)))
        b = np.unique(np.append(common, rng.integers(0, 2**63, apart - left, dtype=np.uint64)))
        assert 100 * size >= 80 * (size + apart)
        assert len(np.intersect1d(ngram_join.signatures(a), ngram_join.signatures(b)))


def test_odd_tables(spark):
    schema = "doc_id bigint, text string"
    assert ngram_join.similar_texts(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (1, "something else"), (None, "a b c d e f"), (7, "Something  else")]
    found = ngram_join.similar_texts(spark.createDataFrame(rows, schema)).collect()
    assert sorted(tuple(r) for r in found if r.doc_id) == [(1, 1, 1, 1), (1, 2, 1, 1), (1, 2, 1, 1), (7, 1, 1, 1)]
    assert [tuple(r) for r in found if r.doc_id is None] == [(None, 2, None, 0)]


def test_shingles_do_not_cross_texts_or_depend_on_white_space():
    texts = pa.array(["ab c", "a bc", "AB\x0bC ", None, "a b c d e", "b c d e f", "a b c d e f"])
    sets = [set(s.tolist()) for s in shingle_sets(texts)]
    assert sets[0] == sets[2] != sets[1] and not sets[3]
    assert sets[6] == sets[4] | sets[5] and len(sets[6]) == 2


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5)]
    found = connected_components(spark.createDataFrame(chain, "a bigint, b bigint")).collect()
    wanted = {i: 100 for i in range(100, 161)} | {i: 7 for i in range(200, 260)} | {7: 7, 5: 5}
    assert {r.id: r.root for r in found} == wanted and len(found) == len(wanted)


def test_short_unrelated_sets_share_no_signature():
    rng = np.random.default_rng(5)
    owners = defaultdict(int)
    for size in range(1, 30):
        for _ in range(300):
            for mark in ngram_join.signatures(rng.integers(0, 2**63, size).astype(np.uint64)).tolist():
                owners[mark] += 1
    assert max(owners.values()) == 1


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(6)
    for _ in range(4000):
        size = int(rng.integers(5, 50))
        drawn = rng.integers(0, 2**63, size + 12).astype(np.uint64)
        a, b = drawn[:size], drawn[int(rng.integers(0, size // 5 + 1)) : size + int(rng.integers(0, size // 5 + 1))]
        both, either = len(np.intersect1d(a, b)), len(np.union1d(a, b))
        if 100 * both >= 80 * either:
            assert len(np.intersect1d(ngram_join.signatures(a), ngram_join.signatures(b)))
