"""Language identification from character n-grams.

Texts become hashed counts of one to three lower-case characters, weighted by
TF-IDF.  Document frequencies come from all labelled documents; the classifier
is fitted on a bounded sample of them that is even over the languages, and its
temperature on a part of the sample that it has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rasterlake.llm.linear_model import fit_temperature, softmax, train_ftrl

BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
TRAINING_DOCS = 3000  # expected size of the sample over all languages
UNKNOWN = "und"
_FACTORS = np.array([2654435761, 2246822519, 3266489917], np.uint32)


def gram_counts(text: str) -> np.ndarray:
    """Counts of hashed 1-, 2- and 3-character sequences of the whole text."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    counts = np.zeros(BUCKETS, np.int64)
    hashed = np.zeros(len(codes), np.uint32)
    for n, factor in enumerate(_FACTORS):
        if len(codes) <= n:
            break
        hashed = (hashed[: len(codes) - n] ^ codes[n:]) * factor
        hashed ^= hashed >> np.uint32(15)
        counts += np.bincount(hashed & np.uint32(BUCKETS - 1), minlength=BUCKETS)
    return counts


@dataclass
class LanguageModel:
    """Languages, IDF of each bucket, weights with the intercept last, and temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        index = np.flatnonzero(counts)
        value = np.log1p(counts[index]) * self.idf[index]
        return index, value / max(1e-12, float(np.sqrt(value @ value)))

    def logits(self, row: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        index, value = row
        return value @ self.weights[index] + self.weights[-1]

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and calibrated probability; ``und`` and 0 without letters or without languages."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        p = softmax(self.logits(self.features(gram_counts(text))) / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def _frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    seen, n = np.zeros(BUCKETS, np.int64), 0
    for docs in batches:
        for text in docs["text"]:
            seen += gram_counts(text) > 0
            n += 1
    found = np.flatnonzero(seen)
    yield pd.DataFrame({"bucket": np.append(found, -1), "n_docs": np.append(seen[found], n)})


def _sparse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for docs in batches:
        counts = [gram_counts(t) for t in docs["text"]]
        grams = [np.flatnonzero(c) for c in counts]
        yield pd.DataFrame({
            "lang": docs["lang"],
            "grams": [g.astype("<u2").tobytes() for g in grams],
            "counts": [c[g].astype("<u4").tobytes() for c, g in zip(counts, grams)],
        })


def train(labelled: DataFrame, training_docs: int = TRAINING_DOCS, seed: int = 0) -> LanguageModel:
    """Learn from ``labelled`` (doc_id, text, lang); null texts and languages are left out.

    Document frequencies cover every row.  The fit uses about ``training_docs`` rows,
    picked by a hash of id and text, as many of each language as there are.
    """
    rows = labelled.select("doc_id", "text", "lang").filter("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(BUCKETS), np.zeros((BUCKETS + 1, 0)))
    totals = rows.select("text").mapInPandas(_frequencies, "bucket int, n_docs bigint")
    seen = totals.groupBy("bucket").agg(F.sum("n_docs").alias("n_docs")).toPandas()
    n_docs = int(seen.n_docs[seen.bucket == -1].sum())
    seen = seen[seen.bucket >= 0]
    idf = np.zeros(BUCKETS)
    idf[seen.bucket] = np.log((1 + n_docs) / (1 + seen.n_docs)) + 1

    share = F.create_map(
        *(F.lit(x) for lang in languages for x in (lang, min(1.0, training_docs / len(languages) / sizes[lang])))
    )
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / float(1 << 30)
    sample = rows.filter(draw < share[F.col("lang")]).select("text", "lang").mapInPandas(
        _sparse, "lang string, grams binary, counts binary"
    ).toPandas().sort_values(["lang", "grams", "counts"])
    model = LanguageModel(languages, idf, np.zeros((BUCKETS + 1, len(languages))))
    features = []
    for grams, counts in zip(sample.grams, sample.counts):
        dense = np.zeros(BUCKETS, np.int64)
        dense[np.frombuffer(grams, "<u2")] = np.frombuffer(counts, "<u4")
        features.append(model.features(dense))
    targets = np.searchsorted(languages, sample.lang)
    order = np.random.default_rng(seed).permutation(len(features))
    held, used = np.split(order, [len(order) // 5])
    model.weights = train_ftrl([features[i] for i in used], targets[used], BUCKETS, len(languages), seed=seed)
    unseen = np.array([model.logits(features[i]) for i in held]).reshape(len(held), len(languages))
    model.temperature = fit_temperature(unseen, targets[held])
    return model


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> Column:
    """Column of ``docs`` with the struct (lang, score) of each whole text.

    Null and empty texts, and texts without a letter, are ``und`` with score 0.
    """

    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])

    return F.pandas_udf(predicted, "lang string, score double")(docs[text_col])
