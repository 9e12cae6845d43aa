"""Linear models, selection and tuning against explicit NumPy refits; trees against a mean predictor."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from plume.operators import boosting, features, models, selection
from plume.plans.context import Stages
from plume.sources import store
from tests.conftest import data_dir

FEATS = features.feature_names()


@pytest.fixture(scope="module")
def stages(spark):
    return Stages(spark, data_dir("sf0.01"))


def arrays(df, feats=FEATS):
    rows = df.select(*feats, "label").collect()
    x = np.array([[r[f] for f in feats] for r in rows], dtype=float)
    y = np.array([r["label"] for r in rows], dtype=float)
    return x, y


def test_ridge_matches_closed_form(stages):
    x, y = arrays(stages.train_rows)
    sc = stages.scaling
    m = stages.ridge
    z = (x - sc.mean) / sc.scale
    zc = z - z.mean(axis=0)
    b = np.linalg.solve(zc.T @ zc + np.eye(len(FEATS)), zc.T @ (y - y.mean()))
    pred = y.mean() + (z - z.mean(axis=0)) @ b
    ours = m.linear.intercept + x @ m.linear.coef
    assert np.allclose(ours, pred, rtol=1e-9, atol=1e-9)
    assert np.allclose(sc.mean, x.mean(axis=0))
    sd = x.std(axis=0)
    assert np.allclose(sc.scale, np.where(sd > 0, sd, 1.0))


def test_least_squares_fitted_values(stages):
    x, y = arrays(stages.train_rows)
    xa = np.column_stack([np.ones(len(x)), x])
    coef = np.linalg.lstsq(xa, y, rcond=None)[0]
    m = stages.linear
    assert np.allclose(m.linear.intercept + x @ m.linear.coef, xa @ coef, rtol=1e-7, atol=1e-7)
    rmse = np.sqrt(np.mean((y - xa @ coef) ** 2))
    assert m.train_metrics["rmse"] == pytest.approx(rmse, rel=1e-6)


def test_subset_scores_equal_explicit_refits(stages):
    data = stages.selection
    names = ["ton", "thrust_lag2", "mfr_lag1", "rolling_mean"]
    s = selection.subset_score(data, names)
    xtr, ytr = arrays(data.train, names)
    xte, yte = arrays(data.test, names)
    idx = [FEATS.index(n) for n in names]
    mean, scale = data.scaling.mean[idx], data.scaling.scale[idx]
    z = (xtr - mean) / scale
    zc = z - z.mean(axis=0)
    b = np.linalg.solve(zc.T @ zc + np.eye(len(names)), zc.T @ (ytr - ytr.mean()))
    pred_te = ytr.mean() + ((xte - mean) / scale - z.mean(axis=0)) @ b
    rmse = np.sqrt(np.mean((yte - pred_te) ** 2))
    assert s.rmse == pytest.approx(rmse, rel=1e-7)
    rss = np.sum((ytr - ytr.mean() - zc @ b) ** 2)
    n, k = len(ytr), len(names) + 1
    assert s.aic == pytest.approx(n * np.log(rss / n) + 2 * k, rel=1e-7)


def test_pca_spectrum_matches_eigenvalues(spark, stages):
    data = stages.selection
    x, _ = arrays(data.train)
    z = (x - data.scaling.mean) / data.scaling.scale
    vals = np.sort(np.linalg.eigvalsh(np.cov(z.T, bias=True)))[::-1]
    got = [r.variance_ratio for r in selection.pca_spectrum(spark, data).orderBy("component").collect()]
    assert np.allclose(got, vals / vals.sum(), atol=1e-9)


def test_elimination_first_step_is_best_single_removal(stages):
    data = stages.selection
    path = selection.elimination_path(data)
    assert len(path) == len(FEATS) - 3 + 1
    removed = path[1][1]
    best = min(FEATS, key=lambda f: (selection.subset_score(data, [c for c in FEATS if c != f]).rmse, FEATS.index(f)))
    assert removed == best


def _mean_rmse(train, test):
    mean = train.agg(F.avg("label")).first()[0]
    return test.agg(F.sqrt(F.avg((F.col("label") - mean) ** 2))).first()[0]


def test_trees_beat_the_mean(stages):
    base = _mean_rmse(stages.train_rows, stages.test_rows)
    from plume.operators.evaluation import regression_metrics
    gbt = models.fit_boosted_trees(stages.train_rows, iterations=20)
    single = models.fit_boosted_trees(stages.train_rows, iterations=1)
    error = lambda model: regression_metrics(model.predict(stages.test_rows)).first().rmse
    assert gbt.spark_model.getNumTrees > 5 and error(gbt) < error(single) < base
    forest = models.fit_random_forest(stages.train_rows, trees=10, depth=6)
    p = forest.predict(stages.test_rows)
    assert regression_metrics(p).first().rmse < base
    lo, hi = stages.train_rows.agg(F.min("label"), F.max("label")).first()
    assert p.where((F.col("prediction") < lo) | (F.col("prediction") > hi)).count() == 0


def test_boosting_stops_after_ten_iterations_without_gain():
    assert models.iterations_kept([5, 4, 3]) == 3
    assert models.iterations_kept([5, 3, *[4] * 10, 1]) == 2
    assert models.iterations_kept([5, 3, *[4] * 9, 1]) == 12


def test_first_trees_equal_a_shorter_fit(spark, scratch):
    rng = np.random.default_rng(3)
    x = rng.random((400, 2))
    rows = [(i, 0, float(a), float(b), float(np.sin(6 * a) + b * b)) for i, (a, b) in enumerate(x)]
    train = spark.createDataFrame(rows, "uid long, pos long, a double, b double, label double")
    long, short = (models.fit_boosted_trees(train, iterations=n, features=["a", "b"], min_leaf=5, early_stopping=False)
                   for n in (7, 3))
    want = [r.prediction for r in short.predict(train).orderBy("uid").collect()]
    long.spark_model = models.first_trees(long.spark_model, 3)
    assert [r.prediction for r in long.predict(train).orderBy("uid").collect()] == want
    store.save_model(long, f"{scratch}/model")
    loaded = store.load_model(spark, f"{scratch}/model")
    assert [r.prediction for r in loaded.predict(train).orderBy("uid").collect()] == want


def test_boosted_trees_fit_the_best_steps(spark):
    rows = [(i, p, float(i % 10), float(i % 7), 4.0 * (i % 10 > 6) - 2.0 * (i % 7 > 2)) for i in range(100) for p in range(7)]
    train = spark.createDataFrame(rows, "uid long, pos long, a double, b double, label double").repartition(5)
    model = models.fit_boosted_trees(train, iterations=1, rate=1.0, depth=2, features=["a", "b"], early_stopping=False)
    tree, = model.spark_model.trees
    assert tree.feature[0] == 0 and model.spark_model.edges[0][tree.cut[0]] == 6.0
    assert all(abs(r.prediction - r.label) < 1e-5 for r in model.predict(train).collect())
    stopped = models.fit_boosted_trees(train, iterations=100, rate=1.0, depth=2, features=["a", "b"])
    assert stopped.spark_model.getNumTrees < 100


def test_boosting_puts_small_batches_together_into_blocks(spark):
    rows = spark.range(0, 5000, 1, 1).select(F.col("id").cast("double").alias("a"), F.col("id").cast("double").alias("label"))
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "1000")
    try:
        blocks = boosting._blocks(rows, ["a"], F.col("a") < 10, [np.array([99.0, 2500.0])], 1.0).collect()
    finally:
        spark.conf.set(key, before)
    (bins, rest, fit), = blocks
    assert fit == 4990 and np.bincount(bins[0]).tolist() == [100, 2401, 2499] and sorted(rest) == list(range(-1, 4999))


def test_small_trees_lead_rows_to_the_same_leaves_as_large_ones(monkeypatch):
    draw = np.random.default_rng(1)
    tree, level = boosting.Tree(), [0]
    for tree.depth in range(1, 6):
        # the last node of a larger level stays a leaf
        inner = level[:-1] if len(level) > 4 else level
        first = [tree.split(node, int(draw.integers(3)), int(draw.integers(20, 235)), (0.0, 0.0)) for node in inner]
        level = [node for child in first for node in (child, child + 1)]
    bins = draw.integers(0, 255, (3, 4000)).astype(np.uint8)
    small = tree.leaves(bins)
    monkeypatch.setattr(boosting, "SMALL_TREE", 0)
    assert small.tolist() == tree.leaves(bins).tolist() and len(set(small.tolist())) > 5
