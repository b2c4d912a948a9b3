"""Corpus jobs: each applies one operator to its whole table and returns a compact result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rasterlake.llm import (
    chat_format,
    decontamination,
    language_id,
    lexical_search,
    license_scan,
    ngram_join,
    packing,
    pivot_index,
    quality,
    secret_scan,
    toxicity,
    vector_search,
)
from rasterlake.llm.texts import holdout_bucket
from rasterlake.sources.tables import read_table

QUALITY_THRESHOLD = 0.3


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pieces of all documents in packed sequences, with a checksum in place of their ids."""
    pieces = packing.pack(read_table(spark, root, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def scan_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials found in every document: counts by form, and all spans as ``kind:start:end``."""
    found = secret_scan.scan(read_table(spark, root, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def format_conversations(messages: DataFrame) -> DataFrame:
    """Digests of formatted conversations, each read back from its string and its loss mask.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn,
    ``loss_sha256`` the texts that are learnt.
    """
    chats = chat_format.format_chats(
        messages.withColumn("content", chat_format.text_part(F.coalesce("text", F.lit(""))))
    )
    turns, learnt = chat_format.parse_turns(F.col("formatted")), chat_format.learnt_text(
        F.col("formatted"), F.col("loss_spans")
    )
    read = chats.select("conv_id", "formatted", turns.alias("turns"), learnt.alias("learnt"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("bigint").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )


def search_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches, by integer inner product, of every fiftieth embedding among all others."""
    x = F.transform("embedding", lambda c: c.cast("double"))
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    vectors = read_table(spark, root, "embeddings").select(
        "vec_id", F.when(finite, F.transform(x, lambda c: F.floor(c * 256))).alias("vector")
    )
    return vector_search.search(vectors, F.col("vec_id") % 50 == 0)


def rank_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that fit each benchmark item best by their terms."""
    return lexical_search.search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def find_near_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """About twenty nearest embeddings, by inner product, of every twentieth one."""
    return pivot_index.search(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt from three quarters of those whose language is given."""
    docs = read_table(spark, root, "documents")
    held_out = holdout_bucket(F.col("doc_id"), 4) == 2
    model = language_id.train(docs.filter(~held_out))
    named = docs.select("doc_id", held_out.alias("held_out"), language_id.identify(docs, model).alias("found"))
    return named.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labels."""
    docs = read_table(spark, root, "documents")
    held_out = holdout_bucket(F.col("doc_id"), 5) == 0
    labels = read_table(spark, root, "labels").filter(~held_out)
    model = quality.train(docs, labels.select("doc_id", F.col("quality").alias("label")))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def group_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of near copies: five-word shingles, similarity 0.8 or more."""
    return ngram_join.similar_texts(read_table(spark, root, "documents"))


def find_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Where documents hold passages of the benchmark, word for word or with few edits."""
    return decontamination.leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def scan_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in every document."""
    return license_scan.scan(read_table(spark, root, "documents"))


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels."""
    docs = read_table(spark, root, "documents")
    held_out = holdout_bucket(F.col("doc_id"), 5) == 0
    labels = read_table(spark, root, "labels").filter(~held_out)
    model = toxicity.train(docs, labels.select("doc_id", F.col("toxic").alias("label")))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
