"""Quality of documents from their statistics, by histogram gradient boosting.

Each text becomes a few numbers: shares of character kinds, lengths of words and
lines, and how much of it repeats.  Boosted trees are grown over binned values,
where one weighted count per bin gives the gain of every split, and are stored as
complete binary trees in flat arrays, so that a batch of documents walks down all
of them with a few array lookups.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rasterlake.llm.texts import labelled_sample

TRAINING_DOCS = 20_000  # expected size of the sample of labelled documents
BINS = 64
DEPTH = 4
TREES = 120
LEARNING_RATE = 0.1

FEATURES = (
    "log_chars", "letters", "upper", "digits", "spaces", "line_feeds", "sentence_marks", "commas", "brackets",
    "symbols", "wide", "word_length", "distinct_words", "top_word", "repeats_in_a_row", "one_letter_words",
    "words_a_line", "distinct_lines",
)


def _byte_kinds() -> np.ndarray:
    kinds = np.zeros((256, 10))
    groups = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".!?", ",;:",
              "()[]{}<>", "#$%&*+/=@\\^_|~-\"'`"]
    for i, group in enumerate(groups):
        kinds[[ord(c) for c in group], i] = 1
    kinds[128:, 9] = 1
    return kinds


_KINDS = _byte_kinds()


def statistics(text: str | None) -> np.ndarray:
    """The :data:`FEATURES` of a whole text; all zero if it is null or empty."""
    out = np.zeros(len(FEATURES))
    if not text:
        return out
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    lower, upper, *kinds = np.bincount(raw, minlength=256) @ _KINDS / len(raw)
    out[:3] = np.log1p(len(raw)), lower + upper + kinds[-1], upper / max(1e-9, lower + upper)
    out[3:11] = kinds
    words = text.split()
    if words:
        counts = Counter(words)
        lines = text.split("\n")
        out[11:] = (
            len(text) / len(words),
            len(counts) / len(words),
            max(counts.values()) / len(words),
            sum(map(eq, words, islice(words, 1, None))) / len(words),
            sum(n for w, n in counts.items() if len(w) == 1) / len(words),
            len(words) / len(lines),
            len(set(lines)) / len(lines),
        )
    return out


@dataclass
class BoostedTrees:
    """Complete binary trees: ``split`` and ``feature`` by inner node, ``leaf`` by leaf."""

    prior: float
    feature: np.ndarray  # trees x inner nodes
    split: np.ndarray  # go right above this value
    leaf: np.ndarray  # trees x leaves

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of each row of ``x``."""
        total, rows = np.full(len(x), self.prior), np.arange(len(x))
        for feature, split, leaf in zip(self.feature, self.split, self.leaf):
            node = np.zeros(len(x), np.int64)
            while len(x) and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > split[node])
            total += leaf[node - len(feature)] if len(x) else 0
        return 1 / (1 + np.exp(-total))


def grow_trees(
    x: np.ndarray, y: np.ndarray, trees: int = TREES, depth: int = DEPTH, rate: float = LEARNING_RATE, l2: float = 1.0
) -> BoostedTrees:
    """Boost ``trees`` of ``depth`` on rows ``x`` with labels ``y`` of 0 and 1."""
    n, n_features = x.shape
    inner = 2**depth - 1
    share = (y.sum() + 0.5) / (n + 1)
    prior = float(np.log(share / (1 - share)))
    feature, split = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    if not n:
        return BoostedTrees(prior, feature, split, leaf)
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS)[1:-1])) for f in range(n_features)]
    binned = np.stack([np.searchsorted(e, x[:, f], side="left") for f, e in enumerate(edges)], axis=1)
    place = binned + np.arange(n_features) * BINS
    score = np.full(n, prior)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            key = (place + ((node - first) * n_features * BINS)[:, None]).ravel()
            shape = (width, n_features, BINS)
            size = width * n_features * BINS
            g = np.bincount(key, np.repeat(slope, n_features), size).reshape(shape).cumsum(axis=2)
            h = np.bincount(key, np.repeat(curve, n_features), size).reshape(shape).cumsum(axis=2)
            g_all, h_all = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + l2) + (g_all - g) ** 2 / (h_all - h + l2) - g_all**2 / (h_all + l2)
            gain[(h < 0.5) | (h_all - h < 0.5)] = 0
            best = gain.reshape(width, -1).argmax(axis=1)
            for k, (f, b) in enumerate(zip(best // BINS, best % BINS)):
                if gain[k, f, b] > 1e-6 and b < len(edges[f]):
                    feature[t, first + k], split[t, first + k] = f, edges[f][b]
            node = 2 * node + 1 + (x[np.arange(n), feature[t, node]] > split[t, node])
        at = node - inner
        leaf[t] = rate * np.bincount(at, slope, inner + 1) / (np.bincount(at, curve, inner + 1) + l2)
        score += leaf[t, at]
    return BoostedTrees(prior, feature, split, leaf)


def _labelled_statistics(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for docs in batches:
        yield pd.DataFrame({"label": docs["label"], "x": [statistics(t) for t in docs["text"]]})


def train(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> BoostedTrees:
    """Fit trees on about ``training_docs`` of the documents that ``labels`` (doc_id, label) covers.

    Without any labels every score is one half.
    """
    sample = labelled_sample(docs, labels, training_docs)
    found = sample.mapInPandas(_labelled_statistics, "label int, x array<double>").toPandas()
    x = np.array(found["x"].tolist()).reshape(-1, len(FEATURES))
    order = np.lexsort(x.T)
    return grow_trees(x[order], found["label"].to_numpy(float)[order])


def score(docs: DataFrame, model: BoostedTrees, text_col: str = "text") -> Column:
    """Column of ``docs`` with the probability (0 to 1) that each whole text is good.

    Null and empty texts are scored from all-zero statistics.
    """

    def predicted(texts: pd.Series) -> pd.Series:
        x = np.array([statistics(t) for t in texts]).reshape(-1, len(FEATURES))
        return pd.Series(model.predict(x), dtype=float)

    return F.pandas_udf(predicted, "double")(docs[text_col])
