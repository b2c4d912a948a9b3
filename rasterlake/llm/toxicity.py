"""Toxicity of texts whose insults may be disguised.

Writers hide words by look-alike characters, repeated letters and spaced-out
letters.  A disguised stretch becomes a lattice in which each character stands for
itself, for a letter that it resembles, or for nothing, each at a price.  The
cheapest path under a character trigram model, found by the Viterbi algorithm,
restores the words.  The trigrams are counted over all documents.

Texts are then scored by the words, and the beginnings of words, that the restored
text holds.  Which of these matter is learnt from labelled documents.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rasterlake.llm.linear_model import train_ftrl
from rasterlake.llm.texts import labelled_sample
from rasterlake.session import store

TRAINING_DOCS = 10_000  # expected size of the sample of labelled documents
LEAST_DOCS = 3  # toxic documents of the sample that must hold a word for it to be learnt
UNTOLD = -2.0  # log-odds of a text without telling words, fixed so that a single one can decide
BEGINNINGS = (4, 5)  # lengths of the beginnings of words that count besides whole words

# Letters that a character may stand for.
LOOK_ALIKE = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l", "¡": "i",
}
# Prices, in nats: a look-alike, one letter of a pair left out, one of a longer run, a separator that is a real border.
SUBSTITUTION, DOUBLE, REPEAT, BREAK = 1.0, 3.0, 0.5, 3.0

SYMBOLS = 32  # a-z, word border, other letters in five groups
BORDER = 26
EDGES = string.punctuation + "¡¿«»„“”‘’…–—"
REPEATED = re.compile(r"([^\W\d_])\1\1")
STRETCHED = re.compile(r"([^\W\d_])\1{3,}")
LETTERS = re.compile(r"[^\W\d_]{2,}")
LONG = 40  # characters of a token beyond which it is likely a list of words
LISTED = re.compile(rf"[\w{re.escape(''.join(LOOK_ALIKE))}]+")
SPACED = re.compile(r"(?<!\w)\w(?:[ .\-_*]\w){3,}(?!\w)")


def _symbol_table() -> np.ndarray:
    table = np.full(0x10000, BORDER, np.uint8)
    for code in range(0x10000):
        if chr(code).isalpha():
            table[code] = 27 + code % 5
    table[97:123] = table[65:91] = np.arange(26)
    return table


_SYMBOL = _symbol_table()


def _symbols(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    return _SYMBOL[np.minimum(codes, 0xFFFF)]


def _trigrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = np.zeros(SYMBOLS**3, np.int64)
    for docs in batches:
        for text in docs["text"]:
            s = np.concatenate([[BORDER, BORDER], _symbols(text), [BORDER]]).astype(np.int32)
            counts += np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=SYMBOLS**3)
    found = np.flatnonzero(counts)
    yield pd.DataFrame({"trigram": found, "n": counts[found]})


def letter_model(docs: DataFrame) -> np.ndarray:
    """Price in nats of each symbol after two others, from the trigrams of all texts."""
    counted = docs.select("text").filter("text is not null").mapInPandas(_trigrams, "trigram int, n bigint")
    found = counted.groupBy("trigram").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(SYMBOLS**3)
    counts[found.trigram] = found.n
    counts = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    pairs = counts.sum(axis=0) + 1.0  # what follows one symbol, to fall back on
    backed = pairs / pairs.sum(axis=1, keepdims=True)
    return -np.log((counts + 2 * backed) / (counts.sum(axis=2, keepdims=True) + 2))


def restore(disguised: str, price: np.ndarray) -> str:
    """The likeliest words behind a lower-case stretch of text."""
    # Price so far and the letters, last one first, as nested pairs: these grow without being copied.
    states: dict[tuple[int, int], tuple[float, tuple]] = {(BORDER, BORDER): (0.0, ())}
    runs = [(c, i, n) for c, group in groupby(disguised) for n in [len(list(group))] for i in range(n)]
    for c, place, run in runs:
        if c.isalpha() or c in LOOK_ALIKE:
            options = [(c, 0.0)] if c.isalpha() else [(letter, SUBSTITUTION) for letter in LOOK_ALIKE[c]]
            if place:
                options.append(("", DOUBLE if run == 2 else REPEAT))
        else:
            options = [("", 0.0), (" ", BREAK)]
        after: dict[tuple[int, int], tuple[float, tuple]] = {}
        for (a, b), (cost, letters) in states.items():
            for letter, extra in options:
                if letter:
                    s = int(_SYMBOL[min(ord(letter), 0xFFFF)])
                    if s == BORDER and b == BORDER:
                        state, total = (a, b), cost + extra
                    else:
                        state, total = (b, s), cost + extra + price[a, b, s]
                else:
                    state, total = (a, b), cost + extra
                if state not in after or total < after[state][0]:
                    after[state] = (total, (letter, letters) if letter else letters)
        states = after
    ends = [(cost + price[a, b, BORDER], letters) for (a, b), (cost, letters) in states.items()]
    least = min(cost for cost, _ in ends)
    return min(_spelled(letters) for cost, letters in ends if cost == least)


def _spelled(letters: tuple) -> str:
    found = []
    while letters:
        letter, letters = letters
        found.append(letter)
    return "".join(reversed(found))


@dataclass
class ToxicityModel:
    """Letter prices, and a weight for each word and beginning of a word that matters."""

    price: np.ndarray
    weights: dict[str, float] = field(default_factory=dict)
    intercept: float = 0.0
    _restored: dict[str, tuple[str, ...]] = field(default_factory=dict, repr=False)

    def _restore(self, stretch: str) -> tuple[str, ...]:
        if len(stretch) > LONG:  # hardly ever met again
            return tuple(restore(stretch, self.price).split())
        if stretch not in self._restored:
            if len(self._restored) > 200_000:
                self._restored.clear()
            self._restored[stretch] = tuple(restore(stretch, self.price).split())
        return self._restored[stretch]

    def words(self, text: str) -> set[str]:
        """Distinct words of the restored text, and what the text has without restoring.

        Long tokens are restored as a whole and also word by word, as lists without spaces.
        Three of a letter stand for any longer run of it.
        """
        text = text.lower()
        repeated = REPEATED.search(text)
        if repeated:
            text = STRETCHED.sub(r"\1\1\1", text)
        tokens = set(text.split())
        tokens.update(*(LISTED.findall(w) for w in tokens if len(w) > LONG))
        words = {w.strip(EDGES) for w in tokens}
        words |= {w.rstrip(EDGES) for w in tokens if w[0] in LOOK_ALIKE}
        hidden = {w for w in words if not w.isalpha() and any(map(str.isalpha, w))}
        if repeated:
            hidden |= {w for w in words if REPEATED.search(w)}
        hidden.update(m.group() for m in SPACED.finditer(text))
        for stretch in hidden:
            words.update(LETTERS.findall(stretch))
            words.update(self._restore(stretch))
        return words

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic."""
        total = self.intercept
        if text:
            words, known = self.words(text), self.weights
            found = {w for w in words if w in known}
            for n in BEGINNINGS:
                found |= {b for w in words if (b := w[:n] + "*") in known}
            total += sum(known[w] for w in found)
        return float(1 / (1 + np.exp(-max(-500.0, min(500.0, total)))))


def marks(words: set[str]) -> set[str]:
    """Words, and beginnings of words with a star."""
    return words.union(*({w[:n] + "*" for w in words} for n in BEGINNINGS)) - {""}


def train(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> ToxicityModel:
    """Letter prices from all of ``docs``, weights from about ``training_docs`` rows of ``labels`` (doc_id, label).

    Marks that toxic documents hold clearly more often than others compete in a sparse
    logistic regression.  Without labels every score is one half.
    """
    model = ToxicityModel(letter_model(docs))

    def marked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [sorted(marks(model.words(t or ""))) for t in batch["text"]]
            yield pd.DataFrame({"label": batch["label"], "marks": found})

    drawn = labelled_sample(docs, labels, training_docs)
    sample = store(drawn.mapInPandas(marked, "label int, marks array<string>"), "marks")
    good, bad = sample.agg(F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)).first()
    model.intercept = float(np.log((bad + 0.5) / (good + 0.5)))
    if not good or not bad:
        return model
    counts = sample.select("label", F.explode("marks").alias("mark")).groupBy("mark").agg(
        F.count_if(F.col("label") == 0).alias("good"), F.count_if(F.col("label") == 1).alias("bad")
    )
    telling = (F.col("bad") >= LEAST_DOCS) & ((F.col("bad") + 0.5) / bad > 4 * (F.col("good") + 0.5) / good)
    chosen = sorted(r["mark"] for r in counts.filter(telling).select("mark").collect())
    place = {m: i for i, m in enumerate(chosen)}

    def indexed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [[place[m] for m in ms if m in place] for ms in batch["marks"]]
            yield pd.DataFrame({"label": batch["label"], "found": found})

    rows = sorted(
        (tuple(sorted(r["found"])), r["label"])
        for r in sample.mapInPandas(indexed, "label int, found array<int>").collect()
    )
    features = [(np.array(found, np.int64), np.ones(len(found))) for found, _ in rows]
    w = train_ftrl(
        features, np.array([label for _, label in rows]), len(chosen), 2,
        alpha=0.5, l1=0.5, l2=0.01, intercept=np.array([0.0, UNTOLD]),
    )
    w = w[:, 1] - w[:, 0]
    model.weights = {m: float(w[i]) for m, i in place.items() if w[i]}
    model.intercept = float(w[-1])
    return model


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> Column:
    """Column of ``docs`` with the probability (0 to 1) that each whole text is toxic.

    Null and empty texts get the score of a text without telling words.
    """
    return F.pandas_udf(lambda texts: pd.Series([model.score(t) for t in texts], dtype=float), "double")(docs[text_col])
