"""Pipeline from raw documents to packed training sequences.

Every stage takes the documents that the one before has kept and returns a
DataFrame; :func:`run` writes each result as Parquet and reads it again, so a lost
executor repeats part of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rasterlake.llm import decontamination, language_id, ngram_join, packing, secret_scan
from rasterlake.session import broadcast_if_small, store
from rasterlake.sources.tables import read_table

LEAST_LANGUAGE_SCORE = 0.3


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is recognised.

    Dropped are texts without letters (null and empty ones too) and those in which no
    language reaches ``LEAST_LANGUAGE_SCORE``.  If no document has a language to learn
    from, none can be recognised and all documents stay.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs
    found = F.col("_language")
    kept = docs.withColumn("_language", language_id.identify(docs, model))
    kept = kept.filter((found["lang"] != language_id.UNKNOWN) & (found["score"] >= LEAST_LANGUAGE_SCORE))
    return kept.drop("_language")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near copies.

    Rows with the same id and text count once.  Documents without an id are in no group
    and always stay.
    """
    groups = store(ngram_join.similar_texts(docs), "similar")
    dropped = groups.filter(F.col("doc_id") != F.col("component_id")).select("doc_id")
    kept = docs.join(broadcast_if_small(dropped), "doc_id", "left_anti").select(docs.columns)
    repeated = groups.filter("doc_id is not null").groupBy("doc_id").count().filter("count > 1").select("doc_id")
    repeated = store(repeated, "repeated")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(docs.columns)
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark.

    Each text decides for itself, by its hash: ids may be null or repeated.
    """
    text_key = F.xxhash64("text")
    found = decontamination.leaks(docs.select(text_key.alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    leaking = store(found.select(F.col("doc_id").alias("_text_key")).distinct(), "leaks")
    return docs.withColumn("_text_key", text_key).join(leaking, "_text_key", "left_anti").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials; every document stays."""
    return secret_scan.redact(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents in training sequences, with their token ids."""
    return packing.pack(docs)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmark),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; the result is written and read again like the others."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
