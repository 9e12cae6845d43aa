"""Feature selection for the ridge thrust model.

All ridge scores come from the train and test moments (one aggregation over
the complete rows of both splits); each candidate subset, principal component
basis or elimination step is a small solve on the driver. Mean absolute
errors of all candidates are computed together in one pass over the test rows.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plume.operators import moments as mo
from plume.operators.features import complete_rows, feature_names

RIDGE_ALPHA = 1.0
K_BEST = (15, 10, 5)
MI_K = 10
MI_BINS = 32
PCA_VARIANCE = (0.99, 0.95, 0.90)
MIN_FEATURES = 3


@dataclass
class SelectionData:
    features: list[str]
    train: DataFrame
    test: DataFrame
    scaling: mo.Scaling
    m_train: mo.Moments
    m_test: mo.Moments


def prepare(matrix: DataFrame, features: list[str] | None = None) -> SelectionData:
    """Complete rows of both splits, training scaling and the two groups of moments."""
    features = features or feature_names()
    rows = complete_rows(matrix, None, features)
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    scaling = mo.fit_scaling(train, features)
    m = mo.group_moments(rows, scaling, "split")
    empty = mo.Moments(0.0, np.zeros(len(features)), 0.0, np.zeros((len(features),) * 2),
                       np.zeros(len(features)), 0.0)
    return SelectionData(features, train, test, scaling, m.get("train", empty), m.get("test", empty))


@dataclass
class SubsetScore:
    names: list[str]
    fit: mo.LinearFit
    rmse: float
    r2: float
    aic: float
    bic: float
    seconds: float
    mae: float | None = None
    explained_variance: float | None = None


def _score(data: SelectionData, names: list[str], m_tr: mo.Moments, m_te: mo.Moments,
           scale: np.ndarray, basis: np.ndarray | None, alpha: float = RIDGE_ALPHA) -> SubsetScore:
    t0 = time.perf_counter()
    b0, b = mo.solve_ridge(m_tr, alpha, scale)
    seconds = time.perf_counter() - t0
    w = b / scale
    te = mo.scores(m_te, b0, w)
    tr_rss = mo.rss(m_tr, b0, w)
    aic, bic = mo.information_criteria(tr_rss, m_tr.n, len(names) + 1)
    if basis is None:
        fit = mo.to_raw(names, b0, b, scale, _sub_scaling(data, names))
    else:
        fit = mo.to_raw(data.features, b0, b, scale, data.scaling, basis=basis)
    return SubsetScore(names, fit, te["rmse"], te["r2"], aic, bic, seconds)


def _sub_scaling(data: SelectionData, names: list[str]) -> mo.Scaling:
    idx = [data.features.index(n) for n in names]
    s = data.scaling
    return mo.Scaling(names, s.mean[idx], s.scale[idx], s.label_mean, s.n)


def subset_score(data: SelectionData, names: list[str], scaled: bool = True,
                 alpha: float = RIDGE_ALPHA) -> SubsetScore:
    """Ridge on a feature subset (z-scored unless ``scaled`` is false)."""
    idx = [data.features.index(n) for n in names]
    scale = data.scaling.scale[idx] if scaled else np.ones(len(idx))
    return _score(data, names, data.m_train.subset(idx), data.m_test.subset(idx), scale, None, alpha)


def with_mae(data: SelectionData, scores: dict) -> dict:
    """Fill the test MAE of every scored candidate in one aggregation."""
    maes = mo.mean_abs_errors(data.test, {k: v.fit for k, v in scores.items()})
    for k, v in scores.items():
        v.mae = maes[k]
    return scores


def score_subset(spark: SparkSession, data: SelectionData, names: list[str] | None = None) -> DataFrame:
    """Test RMSE / MAE / R squared and training AIC / BIC of ridge on a subset."""
    names = [f for f in data.features if f in (names or data.features)]
    s = with_mae(data, {"s": subset_score(data, names)})["s"]
    return spark.createDataFrame(
        [(",".join(names), len(names), s.rmse, s.mae, s.r2, s.aic, s.bic)],
        "subset string, n_features bigint, rmse double, mae double, r2 double, aic double, bic double")


def f_score_values(data: SelectionData) -> list[tuple[str, float | None, float | None]]:
    """(feature, r, F) from the training moments; r is null for a constant feature."""
    m = data.m_train
    n = m.n
    out = []
    syy = m.svv - m.sv * m.sv / n if n else 0.0
    for i, f in enumerate(data.features):
        sxx = m.suu[i, i] - m.su[i] ** 2 / n if n else 0.0
        sxy = m.suv[i] - m.su[i] * m.sv / n if n else 0.0
        if sxx <= 1e-12 * max(1.0, abs(m.suu[i, i])) or syy <= 0:
            out.append((f, None, None))
            continue
        r = float(np.clip(sxy / np.sqrt(sxx * syy), -1.0, 1.0))
        fval = None if r * r >= 1 else r * r / (1 - r * r) * (n - 2)
        out.append((f, r, fval))
    return out


def _ranked_f(data: SelectionData):
    vals = f_score_values(data)
    order = sorted(range(len(vals)), key=lambda i: (vals[i][2] is None, -(vals[i][2] or 0.0), i))
    return vals, order


def f_scores(spark: SparkSession, data: SelectionData) -> DataFrame:
    """Univariate F statistic of each feature with the label, ranked."""
    vals, order = _ranked_f(data)
    rank = {i: r + 1 for r, i in enumerate(order)}
    return spark.createDataFrame([(f, r, fv, rank[i]) for i, (f, r, fv) in enumerate(vals)],
                                 "feature string, r double, f_score double, rank bigint")


def k_best_f(data: SelectionData, k: int) -> list[str]:
    _, order = _ranked_f(data)
    keep = set(order[:k])
    return [f for i, f in enumerate(data.features) if i in keep]


def select_k_best_f(spark: SparkSession, data: SelectionData, ks=K_BEST) -> DataFrame:
    """Ridge scores on the k features with the highest F score, for each k."""
    scores = with_mae(data, {k: subset_score(data, k_best_f(data, k)) for k in ks})
    return spark.createDataFrame(
        [(k, s.names, len(s.names), s.rmse, s.mae, s.r2, s.aic, s.bic) for k, s in scores.items()],
        "k bigint, selected_features array<string>, n_features bigint, rmse double, mae double, "
        "r2 double, aic double, bic double")


def mutual_information(data: SelectionData, bins: int = MI_BINS) -> DataFrame:
    """Binned mutual information of each feature with the label over the training rows.

    Features and label are cut into equal-width bins between their training
    extremes; the joint counts are one partially aggregated group-by.
    """
    feats = data.features
    stats = data.train.agg(*[F.min(c).alias(f"_lo{i}") for i, c in enumerate(feats)],
                           *[F.max(c).alias(f"_hi{i}") for i, c in enumerate(feats)],
                           F.min("label").alias("_ylo"), F.max("label").alias("_yhi")).first()

    def binned(col, lo, hi):
        if lo is None or hi is None or hi <= lo:
            return F.lit(0)
        b = F.floor((col - F.lit(lo)) / F.lit((hi - lo) / bins)).cast("int")
        return F.least(F.greatest(b, F.lit(0)), F.lit(bins - 1))

    yb = binned(F.col("label"), stats["_ylo"], stats["_yhi"])
    long = data.train.select(yb.alias("yb"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), binned(F.col(c), stats[f"_lo{i}"], stats[f"_hi{i}"]).alias("xb"))
        for i, c in enumerate(feats)])).alias("_f")).select("_f.feature", "_f.xb", "yb")
    joint = long.groupBy("feature", "xb", "yb").agg(F.count(F.lit(1)).alias("nxy"))
    wf = Window.partitionBy("feature")
    joint = (joint.withColumn("n", F.sum("nxy").over(wf))
             .withColumn("nx", F.sum("nxy").over(wf.partitionBy("feature", "xb")))
             .withColumn("ny", F.sum("nxy").over(wf.partitionBy("feature", "yb"))))
    term = F.col("nxy") / F.col("n") * F.log(F.col("nxy") * F.col("n") / (F.col("nx") * F.col("ny")))
    return joint.groupBy("feature").agg(F.sum(term).alias("mi"))


def k_best_mi(data: SelectionData, k: int = MI_K) -> list[str]:
    mi = {r["feature"]: r["mi"] for r in mutual_information(data).collect()}
    order = sorted(range(len(data.features)), key=lambda i: (-(mi.get(data.features[i]) or 0.0), i))
    keep = set(order[:k])
    return [f for i, f in enumerate(data.features) if i in keep]


def select_k_best_mi(spark: SparkSession, data: SelectionData, k: int = MI_K) -> DataFrame:
    """Ridge on the k features of highest mutual information, fitted on unscaled features."""
    s = with_mae(data, {"mi": subset_score(data, k_best_mi(data, k), scaled=False)})["mi"]
    return spark.createDataFrame(
        [(k, s.names, len(s.names), s.rmse, s.mae, s.r2, s.aic, s.bic)],
        "k bigint, selected_features array<string>, n_features bigint, rmse double, mae double, "
        "r2 double, aic double, bic double")


def pca_basis(data: SelectionData):
    """Eigenvalues (descending) and eigenvectors of the training z-score covariance."""
    m, s = data.m_train, data.scaling.scale
    n = m.n
    cov = (m.suu - np.outer(m.su, m.su) / n) / np.outer(s, s) / n
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals = np.clip(vals[order], 0.0, None)
    vecs = vecs[:, order]
    # Fix the sign of each component: largest loading positive.
    signs = np.sign(vecs[np.argmax(np.abs(vecs), axis=0), range(vecs.shape[1])])
    return vals, vecs * np.where(signs == 0, 1.0, signs)


def pca_spectrum(spark: SparkSession, data: SelectionData) -> DataFrame:
    """Variance share and running total per component, with the counts for 95% and 99%."""
    vals, _ = pca_basis(data)
    ratio = vals / vals.sum()
    cum = np.cumsum(ratio)
    n95 = int(np.searchsorted(cum, 0.95 - 1e-12) + 1)
    n99 = int(np.searchsorted(cum, 0.99 - 1e-12) + 1)
    return spark.createDataFrame(
        [(i + 1, float(r), float(c), n95, n99) for i, (r, c) in enumerate(zip(ratio, cum))],
        "component bigint, variance_ratio double, cumulative double, n_for_95 bigint, n_for_99 bigint")


def pca_score(data: SelectionData, variance: float) -> SubsetScore:
    vals, vecs = pca_basis(data)
    cum = np.cumsum(vals / vals.sum())
    k = int(min(len(vals), np.searchsorted(cum, variance, side="right") + 1))
    basis = vecs[:, :k] / data.scaling.scale[:, None]
    names = [f"pc{i + 1}" for i in range(k)]
    s = _score(data, names, data.m_train.project(basis), data.m_test.project(basis), np.ones(k), basis)
    s.explained_variance = float(cum[k - 1])
    return s


def pca_reduce(spark: SparkSession, data: SelectionData, variances=PCA_VARIANCE) -> DataFrame:
    """Ridge on the fewest principal components that keep each share of variance."""
    scores = with_mae(data, {v: pca_score(data, v) for v in variances})
    return spark.createDataFrame(
        [(float(v), len(s.names), s.rmse, s.mae, s.r2, s.aic, s.bic) for v, s in scores.items()],
        "variance double, n_components bigint, rmse double, mae double, r2 double, aic double, bic double")


def elimination_path(data: SelectionData, min_features: int = MIN_FEATURES):
    """Steps of backward elimination by test RMSE: (step, removed, features, rmse)."""
    current = list(data.features)
    path = [(0, None, list(current), subset_score(data, current).rmse)]
    step = 0
    while len(current) > min_features:
        step += 1
        best = None
        for f in current:
            cand = [c for c in current if c != f]
            r = subset_score(data, cand).rmse
            if best is None or r < best[1]:
                best = (f, r)
        current = [c for c in current if c != best[0]]
        path.append((step, best[0], list(current), best[1]))
    return path


def best_of_path(path):
    best = None
    for i, row in enumerate(path):
        if best is None or row[3] <= path[best][3]:
            best = i
    return best


def backward_elimination(spark: SparkSession, data: SelectionData, min_features: int = MIN_FEATURES) -> DataFrame:
    """The elimination path with the best (lowest RMSE, fewer features on ties) step marked."""
    path = elimination_path(data, min_features)
    b = best_of_path(path)
    return spark.createDataFrame(
        [(s, len(f), r, f, rm, i == b) for i, (s, r, f, rm) in enumerate(path)],
        "step bigint, n_features bigint, removed string, features array<string>, rmse double, best boolean")


STUDY_SCHEMA = ("method string, n_features bigint, rmse double, mae double, r2 double, "
                "training_time double, explained_variance double, aic double, bic double, "
                "selected_features array<string>")


def feature_selection_study(spark: SparkSession, data: SelectionData) -> DataFrame:
    """Nine candidate feature sets for ridge, in a fixed order, with their scores."""
    cands = {f"Baseline (All {len(data.features)})": subset_score(data, data.features)}
    for k in K_BEST:
        cands[f"SelectKBest F (k={k})"] = subset_score(data, k_best_f(data, k))
    cands[f"SelectKBest MI (k={MI_K})"] = subset_score(data, k_best_mi(data, MI_K), scaled=False)
    for v in PCA_VARIANCE:
        cands[f"PCA ({int(round(v * 100))}% var)"] = pca_score(data, v)
    path = elimination_path(data)
    cands["Backward Elim."] = subset_score(data, path[best_of_path(path)][2])
    with_mae(data, cands)
    rows = [(k, len(s.names), s.rmse, s.mae, s.r2, s.seconds, s.explained_variance, s.aic, s.bic, s.names)
            for k, s in cands.items()]
    return spark.createDataFrame(rows, STUDY_SCHEMA)


def best_selection(study: DataFrame) -> DataFrame:
    """Best method by RMSE, AIC and BIC (earlier row wins ties), with its RMSE gain over the baseline."""
    d = study.withColumn("_ord", F.monotonically_increasing_id())
    base = d.where(F.col("method").startswith("Baseline")).select(F.col("rmse").alias("_base"))
    out = None
    for crit in ("rmse", "aic", "bic"):
        best = (d.where(F.col(crit).isNotNull())
                .agg(F.min_by(F.struct("method", F.col(crit).alias("value"), F.col("rmse").alias("_r")),
                              F.struct(crit, "_ord")).alias("b"))
                .select(F.lit(crit).alias("criterion"), "b.method", "b.value", "b._r"))
        out = best if out is None else out.unionByName(best)
    from plume.operators.joins import attach_single_row
    out = attach_single_row(out, base)
    return out.select("criterion", "method", "value",
                      ((F.col("_base") - F.col("_r")) / F.col("_base") * 100.0).alias("rmse_gain_pct"))
