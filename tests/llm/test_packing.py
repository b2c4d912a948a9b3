"""Packing: exact round trips, full windows and odd rows."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from rasterlake.llm import packing

SCHEMA = "doc_id bigint, text string, ids string, sequence_id int"


def _rebuilt(rows):
    docs = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        docs.setdefault(r.doc_id, []).append(r)
    return docs


def test_ids_equal_the_tokenizer_and_sequences_are_gapless(spark):
    texts = {
        1: "One sentence. Another one!  Two spaces   and\n\nlines. it's 3.14",
        2: "",
        3: None,
        4: "word " * 5000,
        5: "Ein Satz über Bäume. " * 700,
        6: "a <|endoftext|> b",
        7: "漢字 кириллица   x\0y",
    }
    docs = spark.createDataFrame([(i, t, "clash", 0) for i, t in texts.items()], SCHEMA).coalesce(1)
    rows = packing.pack(docs).collect()
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc_id, pieces in _rebuilt(rows).items():
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in pieces), "<u4").tolist()
        assert ids == reference.encode(texts[doc_id] or "", add_special_tokens=False).ids + [packing.END_ID]
        assert [p.start for p in pieces] == np.cumsum([0] + [p.length for p in pieces])[:-1].tolist()
        assert {p.doc_tokens for p in pieces} == {len(ids)}
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= packing.SEQUENCE_TOKENS
    assert (len(ends) - 1) * packing.SEQUENCE_TOKENS < 1.05 * sum(ends.values())


@pytest.mark.parametrize("space", [" ", "\t", "\n", "\r\n \u3000"])
def test_endless_white_space_gives_the_ids_of_the_tokenizer(space):
    folder = os.environ["TOKENIZER_DIR"]
    reference = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    bpe = packing.tokenizer(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    run = space * (1_200_000 // len(space))
    for text in (run, f"a {run}b. {run}<|endoftext|>{run}", f"{run}\x1c{run[1:]}7"):
        assert bpe.encode(text).tolist() == reference.encode(text, add_special_tokens=False).ids


def test_empty_table_and_repeated_rows(spark):
    assert packing.pack(spark.createDataFrame([], SCHEMA)).count() == 0
    twice = spark.createDataFrame([(1, "a b", "", 0)] * 2 + [(None, "c", "", 0)], SCHEMA)
    assert sorted((r.doc_id is None, r.length) for r in packing.pack(twice).collect()) == [
        (False, 3), (False, 3), (True, 2)
    ]


@pytest.mark.parametrize("seed", range(5))
def test_cuts_cost_no_more_than_any_other_choice(seed):
    rng = np.random.default_rng(seed)
    length = 12
    at = np.cumsum(rng.integers(1, 8, 14)).tolist()
    penalties = rng.integers(0, 5, 14).tolist()
    cuts = packing.WindowCuts(length)
    cuts.feed(at, penalties)
    chosen = cuts.settle(final=True)
    price = dict(zip(at, penalties))

    def cost(borders):
        return sum(length - (b - a) + price[b] for a, b in zip(borders, borders[1:]))

    best = {0: 0}
    for b in at:
        best[b] = min(best[a] + length - (b - a) + price[b] for a in best if b - a <= length)
    assert cost(chosen) == best[at[-1]]
