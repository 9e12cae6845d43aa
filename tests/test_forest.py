"""Deep forests grown in tasks: large nodes split by all tasks together, branches stored as a table."""

import numpy as np
import pytest

from plume.operators import forest, models
from plume.sources import store


@pytest.fixture(scope="module")
def train(spark):
    x = np.random.default_rng(5).integers(0, 20, (3000, 2)) / 20
    rows = [(i, 0, float(a), float(b), float(4 * (a > 0.5) + b * b)) for i, (a, b) in enumerate(x)]
    return spark.createDataFrame(rows, "uid long, pos long, a double, b double, label double").repartition(3)


def fit(train, **settings):
    return models.fit_random_forest(train, trees=12, sample_ratio=1, features=["a", "b"], **settings)


def predictions(model, rows):
    return np.array([[r.prediction, r.label] for r in model.predict(rows).orderBy("uid").collect()]).T


@pytest.mark.parametrize("task_rows", [forest.TASK_ROWS, 200])
def test_deep_trees_fit_whatever_one_task_holds(train, monkeypatch, task_rows):
    monkeypatch.setattr(forest, "TASK_ROWS", task_rows)
    model = fit(train)
    found, label = predictions(model, train)
    assert np.sqrt(np.mean((found - label) ** 2)) < 0.05
    assert found.min() >= label.min() and found.max() <= label.max()
    assert model.spark_model.importance.sum() == pytest.approx(1) and np.argmax(model.spark_model.importance) == 0
    assert (len(model.spark_model.top) > 12) == (task_rows == 200)


def test_shared_and_single_growth_give_the_same_trees(train, monkeypatch):
    whole, _ = predictions(fit(train, depth=6), train)
    monkeypatch.setattr(forest, "TASK_ROWS", 200)
    shared, _ = predictions(fit(train, depth=6), train)
    assert np.allclose(whole, shared, atol=1e-6)


def test_a_stored_forest_scores_as_before(spark, train, scratch):
    model = fit(train, depth=4)
    store.save_model(model, f"{scratch}/model")
    loaded = store.load_model(spark, f"{scratch}/model")
    assert np.array_equal(predictions(loaded, train), predictions(model, train))


def test_equal_labels_give_single_leaves(spark):
    rows = spark.range(50).selectExpr("id AS uid", "0L AS pos", "id * 1D AS a", "id % 3 * 1D AS b", "2.5D AS label")
    found, _ = predictions(fit(rows), rows)
    assert (found == 2.5).all()


def test_forest_importance_is_ranked_and_sums_to_one(spark, train):
    ranked = models.feature_importance(spark, [fit(train, depth=3)]).orderBy("rank").collect()
    assert [r.feature for r in ranked] == ["a", "b"] and sum(r.importance for r in ranked) == pytest.approx(1)
