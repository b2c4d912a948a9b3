"""The corpus pipeline on small documents.  The credential and the copies are made up for the test."""

import os
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from rasterlake.llm import packing

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
ENGLISH = "the of and that with this from have were which their about would there when them".split()
GERMAN = "der die und nicht mit eine auch sich über wird sind für ein durch nach wurde".split()


def test_each_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    rng = np.random.default_rng(0)

    def prose(words, n=60):
        return " ".join(rng.choice(words, n)) + "."

    clean = [(i, prose(ENGLISH if i % 2 else GERMAN), "en" if i % 2 else "de") for i in range(1, 41)]
    passage = prose(ENGLISH, 30)
    extra = [
        (50, None, "en"), (51, "", "en"), (52, "12 34 !!", "en"),
        (60, clean[0][1] + " end", "en"), (61, clean[0][1], "en"),
        (70, prose(ENGLISH) + " " + passage + " " + prose(ENGLISH), "en"),
        (80, prose(ENGLISH) + " password=Zx81kqp0aa", None),
    ]
    rows = [(i, t, lang, None, len(t or "")) for i, t, lang in clean + extra]
    spark.createDataFrame(rows + rows[:1], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        texts.setdefault(p.doc_id, []).extend(np.frombuffer(bytes(p.ids), "<u4").tolist())
    assert set(texts) == {i for i, _, _ in clean} | {80}
    for doc_id, text, _ in clean:
        assert texts[doc_id] == reference.encode(text, add_special_tokens=False).ids + [packing.END_ID]
    assert reference.decode(texts[80][:-1]).endswith(" [REDACTED]")


def test_benchmark_passages_go_by_text_whatever_the_id(spark, tmp_path):
    rng = np.random.default_rng(1)
    passage, clean, other = (" ".join(rng.choice(ENGLISH, 30)) for _ in range(3))
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, f"so {passage} end"), (None, clean), (5, passage), (5, other), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.without_benchmark(spark, docs, str(tmp_path)).collect()
    assert {(r.doc_id, r.text) for r in kept} == {(None, clean), (5, other), (6, None)}


def test_stages_keep_the_columns_and_bear_odd_tables(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd)
        assert kept.columns == docs.columns
        assert 0 < kept.count() <= docs.count()
        assert stage(spark, docs.limit(0), odd).count() == 0


def test_without_any_known_language_all_documents_stay(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, None)], "doc_id bigint, text string, lang string")
    assert corpus_pipeline.known_language(spark, docs, "").count() == 2


def test_repeated_rows_count_once_and_rows_without_an_id_stay(spark):
    rows = [(1, "one text"), (1, "one text"), (1, "another"), (None, "one text"), (None, "one text"), (2, "third")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.one_of_each_group(spark, docs, "").collect()
    assert Counter(map(tuple, kept)) == {
        (1, "one text"): 1, (1, "another"): 1, (2, "third"): 1, (None, "one text"): 2
    }
