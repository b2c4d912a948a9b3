"""Language identification: held-out accuracy, calibration and odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rasterlake.llm import language_id
from rasterlake.llm.linear_model import fit_temperature, softmax
from rasterlake.sources.tables import read_table


def test_held_out_accuracy(spark, small):
    docs = read_table(spark, small, "documents").filter("text is not null and lang is not null")
    train, rest = docs.filter("doc_id % 3 > 0"), docs.filter("doc_id % 3 = 0")
    model = language_id.train(train)
    rows = rest.select("lang", language_id.identify(rest, model).alias("found")).collect()
    assert np.mean([r.found.lang == r.lang for r in rows]) > 0.9
    assert all(0 <= r.found.score <= 1 for r in rows)
    assert (model.weights == 0).mean() > 0.3


def test_odd_rows(spark):
    schema = "doc_id bigint, text string, lang string, score string"
    rows = [(1, "the cat sat", "en", ""), (2, "der Hund lief", "de", ""), (3, None, "en", ""), (4, "x", None, ""),
            (1, "the cat sat", "en", ""), (None, "die Katze", "de", "")]
    docs = spark.createDataFrame(rows, schema)
    model = language_id.train(docs)
    assert model.languages == ["de", "en"]
    asked = spark.createDataFrame([(None,), ("",), ("123 !?_",), ("the the",), ("ab " * 100_000,)], "text string")
    found = [r.found for r in asked.select(language_id.identify(asked, model).alias("found")).collect()]
    assert [f.lang for f in found][:4] == ["und", "und", "und", "en"]
    nothing = language_id.train(docs.filter(F.lit(False)))
    assert asked.select(language_id.identify(asked, nothing).alias("f")).filter("f.lang = 'und'").count() == 5


@pytest.mark.parametrize("true", [0.5, 1.0, 3.0])
def test_temperature_is_recovered(true):
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 3, (20_000, 3))
    targets = np.array([rng.choice(3, p=p) for p in softmax(logits / true)])
    assert abs(fit_temperature(logits, targets) / true - 1) < 0.1
