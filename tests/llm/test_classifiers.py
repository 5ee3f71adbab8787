"""Held-out accuracy of the classifiers, and the trees they share."""

import numpy as np
import pytest

from casaflow.llm.boosting import fit_isotonic, fit_trees
from casaflow.llm.quality import quality_scorer, quality_scores
from casaflow.llm.toxicity import drop_toxic, toxicity_scores
from tests.llm.helpers import documents, folder


def test_trees_learn_an_interaction():
    x = np.random.default_rng(1).random((4000, 3))
    y = ((x[:, 0] > 0.5) != (x[:, 1] > 0.3)).astype(float)
    trees = fit_trees(x[:3000], y[:3000])
    assert ((trees.probability(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95
    assert len(trees.probability(x[:0])) == 0


def test_one_class_and_no_rows_give_a_constant():
    assert fit_trees(np.zeros((5, 2)), np.ones(5)).probability(np.ones((2, 2))).tolist() == pytest.approx([5.5 / 6] * 2)
    assert fit_trees(np.zeros((0, 0)), np.zeros(0)).probability(np.ones((1, 2))).tolist() == [0.5]


def test_isotonic_pools_violators():
    knots, shares = fit_isotonic(np.array([0.1, 0.2, 0.3, 0.4]), np.array([0.0, 1.0, 0.0, 1.0]))
    assert (np.diff(knots) >= 0).all() and (np.diff(shares) >= 0).all()
    assert np.interp(0.25, knots, shares) == pytest.approx(0.5)


@pytest.mark.parametrize(("scores", "label", "accuracy"), [(toxicity_scores, "toxic", 0.95), (quality_scores, "quality", 0.95)])
def test_held_out_accuracy(spark, scores, label, accuracy):
    labels = spark.read.parquet(f"{folder('sf0.1')}/labels.parquet")
    rows = scores(spark, folder("sf0.1")).join(labels, "doc_id").where("held_out").select("predicted", "score", label).toPandas()
    assert len(rows) > 300 and rows["score"].between(0, 1).all()
    assert (rows["predicted"] == rows[label]).mean() >= accuracy


def test_odd_texts_and_missing_labels(spark):
    docs = documents(spark, [(1, None), (2, ""), (None, "a b"), (4, "word " * 50_000)], extra=True)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert drop_toxic(docs, labels).count() == 4
    assert [r.s for r in docs.select(quality_scorer(docs, labels)("text").alias("s")).collect()] == [0.5] * 4
