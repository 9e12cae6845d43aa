"""Thrust models: training scaling, ridge and least squares, forest and boosting.

Ridge and least squares are solved exactly from the distributed moments of
:mod:`plume.operators.moments` (one aggregation over the training rows), with
the penalty on the coefficients of z-scored features and an unpenalised
intercept. Boosted trees come from :mod:`plume.operators.boosting`, forests from
:mod:`plume.operators.forest`.
Every model scores rows with native column expressions or ``transform``.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plume.operators import moments as mo
from plume.operators.boosting import BoostedTrees, boost
from plume.operators.features import complete_rows, feature_names
from plume.operators.forest import fit_forest
from plume.operators.sampling import sample_fraction

PREDICTION_COLUMNS = ["model", "uid", "pos", "label", "prediction"]


@dataclass
class FittedModel:
    """A fitted model with the metadata a comparison needs."""
    name: str
    features: list[str]
    scaling: mo.Scaling
    fit_seconds: float | None
    train_metrics: dict
    linear: mo.LinearFit | None = None
    spark_model: object | None = None

    def predict(self, rows: DataFrame) -> DataFrame:
        """(model, uid, pos, label, prediction) for every row."""
        if self.linear is not None:
            return rows.select(F.lit(self.name).alias("model"), "uid", "pos", "label",
                               self.linear.prediction().alias("prediction"))
        out = self.spark_model.transform(rows)
        return out.select(F.lit(self.name).alias("model"), "uid", "pos", "label",
                          F.col("_pred").alias("prediction"))


def standardize(train: DataFrame, features: list[str] | None = None) -> mo.Scaling:
    """Training mean and population std (1.0 for a constant) of each feature."""
    return mo.fit_scaling(train, features or feature_names())


def scaling_table(spark: SparkSession, scaling: mo.Scaling) -> DataFrame:
    return spark.createDataFrame(scaling.table_rows(),
                                 "ordinal bigint, feature string, mean double, scale double")


def _linear_train_metrics(train: DataFrame, m: mo.Moments, b0, w_u, fit: mo.LinearFit) -> dict:
    sc = mo.scores(m, b0, w_u)
    mae = mo.mean_abs_errors(train, {"m": fit})["m"]
    return {"rmse": sc["rmse"], "mae": mae, "r2": sc["r2"]}


def fit_linear_model(train: DataFrame, alpha: float, name: str, features: list[str] | None = None,
                     scaling: mo.Scaling | None = None) -> FittedModel:
    """Ridge (alpha > 0) or least squares (alpha 0) on z-scored features."""
    features = features or feature_names()
    scaling = scaling or standardize(train, features)
    t0 = time.perf_counter()
    m = mo.group_moments(train.withColumn("_g", F.lit(0)), scaling, "_g")[0]
    b0, b = mo.solve_ridge(m, alpha, scaling.scale)
    fit = mo.to_raw(features, b0, b, scaling.scale, scaling)
    seconds = time.perf_counter() - t0
    w_u = b / scaling.scale
    metrics = _linear_train_metrics(train, m, b0, w_u, fit)
    return FittedModel(name, features, scaling, seconds, metrics, linear=fit)


def coefficient_table(spark: SparkSession, model: FittedModel) -> DataFrame:
    """One row per term (intercept and features) with raw-unit coefficients and train scores."""
    terms = [("intercept", float(model.linear.intercept))]
    terms += [(f, float(w)) for f, w in zip(model.features, model.linear.coef)]
    tm = model.train_metrics
    rows = [(model.name, t, c, tm["rmse"], tm["mae"], tm["r2"]) for t, c in terms]
    return spark.createDataFrame(rows, "model string, term string, coefficient double, "
                                       "train_rmse double, train_mae double, train_r2 double")


def fit_ridge(train: DataFrame, alpha: float = 1.0, **kw) -> FittedModel:
    return fit_linear_model(train, alpha, "ridge", **kw)


def fit_linear(train: DataFrame, **kw) -> FittedModel:
    return fit_linear_model(train, 0.0, "linear", **kw)


def _tree_metrics(model: FittedModel, train: DataFrame) -> dict:
    from plume.operators.evaluation import regression_metrics
    r = regression_metrics(model.predict(train)).first()
    return {"rmse": r["rmse"], "mae": r["mae"], "r2": r["r2"]}


# Forest settings: trees, depth, every feature at each split, seed.
FOREST_TREES = 100
FOREST_DEPTH = 20
FOREST_SAMPLE = 0.2
SEED = 42
MAX_BINS = 255
# Bins per feature in a forest, which average over many trees with their own samples.
FOREST_BINS = 32


def fit_random_forest(train: DataFrame, trees: int = FOREST_TREES, depth: int = FOREST_DEPTH,
                      sample_ratio: float = FOREST_SAMPLE, seed: int = SEED,
                      features: list[str] | None = None, with_train_metrics: bool = False) -> FittedModel:
    """Bagged regression trees on an exact random share of the training rows."""
    features = features or feature_names()
    rows = sample_fraction(train, sample_ratio, seed) if sample_ratio < 1 else train
    t0 = time.perf_counter()
    spark_model = fit_forest(rows, features, trees, depth, FOREST_BINS, seed)
    model = FittedModel("random_forest", features, None, time.perf_counter() - t0, {}, spark_model=spark_model)
    if with_train_metrics:
        model.train_metrics = _tree_metrics(model, train)
    return model


# Boosting defaults: iterations, learning rate, leaf size, early-stopping share.
BOOST_ITERATIONS = 100
BOOST_RATE = 0.1
BOOST_MIN_LEAF = 20
BOOST_VALIDATION = 0.1
# Iterations without a gain on the held-out rows after which boosting stops.
BOOST_PATIENCE = 10
# A depth-unlimited tree with at most 31 leaves is mapped to depth 5 (32 leaves).
UNLIMITED_DEPTH = 5


def boosted_estimator(iterations: int, rate: float, depth: int | None, min_leaf: int,
                      seed: int = SEED) -> GBTRegressor:
    """MLlib gradient boosting with squared error.

    MLlib fits each tree to twice the residual, so the learning rate is halved
    to give the same step as a booster that fits the residual itself.
    """
    return GBTRegressor(featuresCol="_x", labelCol="label", predictionCol="_pred", maxIter=iterations,
                        stepSize=rate / 2.0, maxDepth=UNLIMITED_DEPTH if depth is None else depth,
                        minInstancesPerNode=min_leaf, maxBins=MAX_BINS, seed=seed, lossType="squared")


def iterations_kept(losses: list[float], patience: int = BOOST_PATIENCE) -> int:
    """Iterations up to the best loss before the first ``patience`` ones in a row without a gain."""
    best = 0
    for i, loss in enumerate(losses):
        if loss < losses[best]:
            best = i
        elif i - best >= patience:
            break
    return best + 1


def first_trees(model: BoostedTrees, k: int) -> BoostedTrees:
    """The boosted model after its first ``k`` iterations; nothing is fitted again."""
    return replace(model, trees=model.trees[:k])


def fit_boosted_trees(train: DataFrame, iterations: int = BOOST_ITERATIONS, rate: float = BOOST_RATE,
                      depth: int | None = None, min_leaf: int = BOOST_MIN_LEAF,
                      l2: float = 0.0, seed: int = SEED, features: list[str] | None = None,
                      early_stopping: bool = True, with_train_metrics: bool = False) -> FittedModel:
    """Gradient-boosted regression trees; a tenth of the rows (by seeded hash) validates.

    Fitting ends when the held-out loss has not fallen for BOOST_PATIENCE iterations; trees after the best one are left out.
    """
    if l2 != 0.0:
        raise ValueError("leaf L2 regularisation is not available for boosted trees")
    features = features or feature_names()
    u = F.xxhash64(F.lit(seed), "uid", "pos").bitwiseAND(F.lit(1023))
    held_out = u < F.lit(int(1024 * BOOST_VALIDATION)) if early_stopping else F.lit(False)

    def enough(losses: list[float]) -> bool:
        # without any held-out row all losses are 0
        return any(losses) and len(losses) - iterations_kept(losses) >= BOOST_PATIENCE

    t0 = time.perf_counter()
    spark_model, losses = boost(train, features, held_out, iterations, rate,
                                UNLIMITED_DEPTH if depth is None else depth, min_leaf, enough)
    if any(losses):
        spark_model = first_trees(spark_model, iterations_kept(losses))
    model = FittedModel("hist_gradient_boosting", features, None, time.perf_counter() - t0, {},
                        spark_model=spark_model)
    if with_train_metrics:
        model.train_metrics = _tree_metrics(model, train)
    return model


def predict(models: list[FittedModel], test: DataFrame) -> DataFrame:
    """Long predictions table of every model on the complete test rows."""
    out = None
    for m in models:
        p = m.predict(test)
        out = p if out is None else out.unionByName(p)
    return out


def feature_importance(spark: SparkSession, models: list[FittedModel]) -> DataFrame:
    """Importance per model and feature, ranked: |coefficient| in z-score units for linear
    models, normalised impurity decrease for the forest; boosted trees give none."""
    rows = []
    for m in models:
        if m.linear is not None:
            imp = np.abs(m.linear.coef * m.scaling.scale)
        elif m.name == "random_forest":
            imp = m.spark_model.importance
        else:
            continue
        order = sorted(range(len(imp)), key=lambda i: (-imp[i], i))
        for rank, i in enumerate(order, start=1):
            rows.append((m.name, m.features[i], float(imp[i]), rank))
    return spark.createDataFrame(rows, "model string, feature string, importance double, rank bigint")


def split_rows(matrix: DataFrame, features: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Complete train and test rows of a training matrix."""
    return complete_rows(matrix, "train", features), complete_rows(matrix, "test", features)
