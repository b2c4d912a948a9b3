"""Toxicity: restoring disguised words, held-out accuracy and odd rows.

The disguised insults are made up for the test.
"""

import numpy as np
import pytest

from rasterlake.llm import toxicity
from rasterlake.sources.tables import read_table

INSULTS = ["idiot", "pathetic", "worthless", "stupid", "disgusting"]


@pytest.fixture(scope="module")
def model(spark, data_root):
    root = f"{data_root}/sf0.01"
    labels = read_table(spark, root, "labels").selectExpr("doc_id", "toxic as label").filter("doc_id % 4 > 0")
    return toxicity.train(read_table(spark, root, "documents"), labels)


def test_held_out_accuracy(spark, data_root, model):
    root = f"{data_root}/sf0.01"
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    rest = docs.join(read_table(spark, root, "labels").filter("doc_id % 4 = 0"), "doc_id")
    rows = rest.select("toxic", toxicity.score(rest, model).alias("p")).collect()
    assert np.mean([(r.p >= 0.5) == r.toxic for r in rows]) > 0.95


@pytest.mark.parametrize("disguise", [
    lambda w: w.replace("i", "1").replace("e", "3").replace("o", "0"),
    lambda w: w.replace("s", "$").replace("a", "@"),
    lambda w: " ".join(w),
    lambda w: ".".join(w.upper()),
    lambda w: w[:2] + w[2] * 4 + w[3:],
])
def test_disguised_words_are_restored(model, disguise):
    found = [w in model.words(f"the {disguise(w)} thing") for w in INSULTS]
    assert sum(found) >= 4


@pytest.mark.parametrize("disguise", [
    lambda w: w[:2] + w[2] * 60 + w[3:],
    lambda w: "/".join(["table", "window", "garden", "river", "mountain", w, "winter", "summer", "letter"]),
    lambda w: ",".join(["table", "window", "garden", "river", "mountain", w.replace("i", "1").replace("o", "0"), "winter"]),
])
def test_words_in_long_tokens_are_restored(model, disguise):
    assert all(len(disguise(w)) > 40 for w in INSULTS)
    assert sum(w in model.words(f"the {disguise(w)} thing") for w in INSULTS) >= 4


def test_very_long_tokens_are_read_to_their_end(model):
    for word in ("1diot", "path3tic", "w0rthless", "stup1d"):
        assert model.words(word) <= model.words("q7zp2l/" * 3_000 + word)


def test_restored_path_is_the_cheapest_of_all(model):
    rng = np.random.default_rng(0)
    price = rng.uniform(0.1, 3, (toxicity.SYMBOLS,) * 3)
    price[:, :, toxicity.BORDER] += 50  # so that no word ends early

    def cost(text):
        s = [toxicity.BORDER] * 2 + [ord(c) - 97 for c in text] + [toxicity.BORDER]
        return sum(price[s[i], s[i + 1], s[i + 2]] for i in range(len(s) - 2))

    for first, last in ("ab", "xy", "to", "qe"):
        paths = [f"{first}{a}x{b}e{c}{last}" for a in "il" for b in "il" for c in "il"]
        assert toxicity.restore(f"{first}1x|31{last}", price) == min(paths, key=cost)


def test_odd_rows(spark, model):
    docs = spark.createDataFrame(
        [(1, None, ""), (2, "", ""), (3, "stupid worthless idiot " * 30_000, ""), (None, "§ 1 2 3 !!", "")],
        "doc_id bigint, text string, label string",
    )
    p = [r.p for r in docs.select("doc_id", toxicity.score(docs, model).alias("p")).orderBy("doc_id").collect()]
    assert all(0 <= x <= 1 for x in p) and p[3] > 0.5 > p[1]
    none = toxicity.train(docs, spark.createDataFrame([], "doc_id bigint, label int"))
    assert {r.p for r in docs.select(toxicity.score(docs, none).alias("p")).collect()} == {0.5}
