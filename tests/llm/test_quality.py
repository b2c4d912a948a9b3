"""Quality classifier: trees against a plain walk, held-out accuracy and odd rows."""

import numpy as np

from rasterlake.llm import quality
from rasterlake.sources.tables import read_table


def test_flat_traversal_equals_a_walk_down_each_tree():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(800, 5))
    y = ((x[:, 0] > 0.3) ^ (x[:, 2] < 0)).astype(float)
    model = quality.grow_trees(x, y, trees=30, depth=3)
    p = model.predict(x)
    assert ((p > 0.5) == y).mean() > 0.97
    for row, found in zip(x[:50], p):
        total = model.prior
        for feature, split, leaf in zip(model.feature, model.split, model.leaf):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > split[node] else 1)
            total += leaf[node - len(feature)]
        assert abs(found - 1 / (1 + np.exp(-total))) < 1e-12


def test_held_out_accuracy(spark, data_root):
    root = f"{data_root}/sf0.01"
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").selectExpr("doc_id", "quality as label")
    model = quality.train(docs, labels.filter("doc_id % 4 > 0"))
    rest = docs.join(labels.filter("doc_id % 4 = 0"), "doc_id")
    rows = rest.select("label", quality.score(rest, model).alias("p")).collect()
    assert np.mean([(r.p >= 0.5) == r.label for r in rows]) > 0.9


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, None, ""), (2, "", ""), (3, "a " * 150_000, ""), (3, "x", ""), (None, "퟿\n", "")],
        "doc_id bigint, text string, label string",
    )
    none = quality.train(docs, spark.createDataFrame([], "doc_id bigint, label int"))
    assert {r.p for r in docs.select(quality.score(docs, none).alias("p")).collect()} == {0.5}
    one = quality.train(docs, spark.createDataFrame([(1, 1), (2, None), (3, 0)], "doc_id bigint, label int"))
    assert all(0 <= r.p <= 1 for r in docs.select(quality.score(docs, one).alias("p")).collect())
    assert docs.limit(0).select(quality.score(docs, one)).count() == 0
