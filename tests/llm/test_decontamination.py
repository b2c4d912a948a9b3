"""Benchmark decontamination against a full edit-distance search, and odd rows."""

import numpy as np
import pytest

from rasterlake.llm import decontamination as leaks

SYLLABLES = ["tor", "an", "el", "mi", "ka", "ro", "ben", "so", "li", "du"]


def _prose(rng, words):
    return " ".join("".join(rng.choice(SYLLABLES, rng.integers(1, 4))) for _ in range(words))


def _distance(passage, text):
    """Least edits between the passage and any part of the text."""
    row = np.zeros(len(text) + 1, int)
    for i, c in enumerate(passage):
        new = np.empty_like(row)
        new[0] = i + 1
        for j, d in enumerate(text):
            new[j + 1] = min(row[j] + (c != d), row[j + 1] + 1, new[j] + 1)
        row = new
    return int(row.min())


@pytest.mark.parametrize("seed", range(12))
def test_edited_passages_are_found_with_their_distance(seed):
    rng = np.random.default_rng(seed)
    items = [(i, _prose(rng, int(rng.integers(8, 30)))) for i in range(8)]
    index = leaks.PassageIndex.build(items)
    passage = list(items[3][1])
    for _ in range(int(rng.integers(0, len(passage) // 8))):
        at = int(rng.integers(0, len(passage)))
        passage[at : at + int(rng.integers(0, 2))] = ["", "q", "zz"][int(rng.integers(0, 3))]
    text = _prose(rng, 25) + " " + "".join(passage) + " " + _prose(rng, 15)
    found = {index.item_ids[p]: edits for p, _, _, edits in index.search(leaks.codes(leaks.normal(text)))}
    for item_id, item in items:
        edits, budget = _distance(item, leaks.normal(text)), leaks.edit_budget(len(item))
        assert found.get(item_id) == (edits if edits <= budget else None)


def test_rows_and_spans(spark):
    rng = np.random.default_rng(1)
    item, long = _prose(rng, 20), _prose(rng, 400)
    shouted = "  Été:\n" + item.upper().replace(" ", "\t ") + "  end"
    middle = long[1000:1700]
    docs = [(1, shouted), (2, None), (3, ""), (4, _prose(rng, 3000)), (None, item), (5, "x " + middle), (1, shouted)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in docs], "doc_id bigint, text string, item_id string")
    bench = spark.createDataFrame([(7, item), (8, None), (9, "too short"), (10, long)], "item_id bigint, text string")
    for block_chars in (10**6, 300):
        found = leaks.leaks(docs, bench, block_chars=block_chars).collect()
        assert {(r.doc_id, r.item_id) for r in found} == {(1, 7), (None, 7), (5, 10)}
        assert [shouted[r.start : r.end] for r in found if r.doc_id == 1] == [shouted[7:-5]] * 2
    assert leaks.leaks(docs.limit(0), bench).count() == 0
    assert leaks.leaks(docs, bench.limit(0)).count() == 0


def test_short_passages_are_found_word_for_word(spark):
    items = [(1, "What is the sum?"), (2, "yes"), (None, "what  is the SUM?")]
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    texts = ["He asked: (what is\nthe sum?)", "Somewhat is the sum?", "yes", "What is the sum?x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = leaks.leaks(docs, bench).collect()
    assert sorted((r.doc_id, r.item_id or 0) for r in found) == [(0, 0), (0, 1)]
    assert {texts[0][r.start : r.end] for r in found} == {"(what is\nthe sum?)"}
    assert {r.doc_id for r in leaks.leaks(docs, bench, least_words=1).collect()} == {0, 2}


def test_many_passages_with_one_beginning(spark):
    rng = np.random.default_rng(3)
    start = "Which of the following statements is "
    items = [(i, start + _prose(rng, 9)) for i in range(300)]
    page = " ".join([start + _prose(rng, 9) for _ in range(40)] + [items[5][1].replace("an", "en", 1)] * 2)
    index = leaks.PassageIndex.build(items)
    assert [index.item_ids[f[0]] for f in index.search(leaks.codes(leaks.normal(page)))] == [5, 5]
