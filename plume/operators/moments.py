"""Second moments of features and label, and the linear models solved from them.

Ridge regression, least squares, F scores, principal components, backward
elimination and ridge cross-validation all depend on the data only through
the count, sums and cross-products of the features and the label. These are
computed by ONE Spark aggregation per group (split or fold), centred on the
training means so that the sums stay well conditioned. The results are
(features + 1)^2 numbers per group; every later fit is a small dense solve on
the driver, and no model needs a second scan except for the mean absolute
error, which is one more aggregation over all candidate predictions at once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class Scaling:
    """Training means and population standard deviations (1.0 where that is 0)."""
    features: list[str]
    mean: np.ndarray
    scale: np.ndarray
    label_mean: float
    n: int

    def table_rows(self):
        return [(i + 1, f, float(m), float(s))
                for i, (f, m, s) in enumerate(zip(self.features, self.mean, self.scale))]


def fit_scaling(train: DataFrame, features: list[str]) -> Scaling:
    """One aggregation over the training rows: mean and population std per feature."""
    row = train.agg(
        F.count(F.lit(1)).alias("_n"), F.avg("label").alias("_ym"),
        *[F.avg(c).alias(f"_m{i}") for i, c in enumerate(features)],
        *[F.stddev_pop(c).alias(f"_s{i}") for i, c in enumerate(features)]).first()
    n = int(row["_n"])
    if n == 0:
        raise ValueError("no complete training rows")
    mean = np.array([row[f"_m{i}"] for i in range(len(features))], dtype=float)
    sd = np.array([row[f"_s{i}"] or 0.0 for i in range(len(features))], dtype=float)
    scale = np.where(sd > 0, sd, 1.0)
    return Scaling(features, mean, scale, float(row["_ym"]), n)


@dataclass
class Moments:
    """Sums over a group of rows of u = x - mean and v = y - label_mean."""
    n: float
    su: np.ndarray
    sv: float
    suu: np.ndarray
    suv: np.ndarray
    svv: float

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(self.n + other.n, self.su + other.su, self.sv + other.sv,
                       self.suu + other.suu, self.suv + other.suv, self.svv + other.svv)

    def project(self, m: np.ndarray) -> "Moments":
        """Moments of the features t = M' u (columns of ``m`` are new features)."""
        return Moments(self.n, m.T @ self.su, self.sv, m.T @ self.suu @ m, m.T @ self.suv, self.svv)

    def subset(self, idx: list[int]) -> "Moments":
        ix = np.array(idx, dtype=int)
        return Moments(self.n, self.su[ix], self.sv, self.suu[np.ix_(ix, ix)], self.suv[ix], self.svv)


def group_moments(rows: DataFrame, scaling: Scaling, group: str) -> dict:
    """One aggregation per value of ``group``: centred sums and cross-products."""
    feats = scaling.features
    p = len(feats)
    u = [F.col(c) - F.lit(float(scaling.mean[i])) for i, c in enumerate(feats)]
    v = F.col("label") - F.lit(scaling.label_mean)
    aggs = [F.count(F.lit(1)).alias("_n"), F.sum(v).alias("_sv"), F.sum(v * v).alias("_svv")]
    aggs += [F.sum(u[i]).alias(f"_su{i}") for i in range(p)]
    aggs += [F.sum(u[i] * v).alias(f"_suv{i}") for i in range(p)]
    aggs += [F.sum(u[i] * u[j]).alias(f"_suu{i}_{j}") for i in range(p) for j in range(i, p)]
    out = {}
    for r in rows.groupBy(group).agg(*aggs).collect():
        suu = np.zeros((p, p))
        for i in range(p):
            for j in range(i, p):
                suu[i, j] = suu[j, i] = r[f"_suu{i}_{j}"]
        out[r[group]] = Moments(float(r["_n"]), np.array([r[f"_su{i}"] for i in range(p)], dtype=float),
                                float(r["_sv"]), suu, np.array([r[f"_suv{i}"] for i in range(p)], dtype=float),
                                float(r["_svv"]))
    return out


@dataclass
class LinearFit:
    """prediction = intercept + coef . x (raw units)."""
    features: list[str]
    coef: np.ndarray
    intercept: float
    # Coefficients in the fitted space (z-scores, components or raw units).
    fitted_coef: np.ndarray = field(default=None)

    def prediction(self):
        expr = F.lit(float(self.intercept))
        for c, w in zip(self.features, self.coef):
            expr = expr + F.lit(float(w)) * F.col(c)
        return expr


def solve_ridge(m: Moments, alpha: float, scale: np.ndarray) -> tuple[float, np.ndarray]:
    """Ridge with an unpenalised intercept on features u / scale.

    Returns the intercept offset b0 (in v units) and the coefficients b for the
    scaled features. ``alpha`` 0 gives the minimum-norm least-squares solution.
    """
    p = len(m.su)
    s = np.asarray(scale, dtype=float)
    a = np.zeros((p + 1, p + 1))
    a[0, 0] = m.n
    a[0, 1:] = a[1:, 0] = m.su / s
    a[1:, 1:] = m.suu / np.outer(s, s) + alpha * np.eye(p)
    rhs = np.concatenate([[m.sv], m.suv / s])
    if alpha > 0:
        sol = np.linalg.solve(a, rhs)
    else:
        sol = np.linalg.lstsq(a, rhs, rcond=None)[0]
    return float(sol[0]), sol[1:]


def to_raw(features, b0, b, scale, scaling: Scaling, basis: np.ndarray | None = None) -> LinearFit:
    """Express a fit on u / scale (or on projected u) as raw-unit coefficients."""
    w = b / np.asarray(scale, dtype=float)
    if basis is not None:
        w = basis @ w
    intercept = scaling.label_mean + b0 - float(w @ scaling.mean)
    return LinearFit(features, w, intercept, fitted_coef=b)


def rss(m: Moments, b0: float, w: np.ndarray) -> float:
    """Residual sum of squares of v - b0 - u.w over a group, from its moments."""
    val = (m.svv - 2 * b0 * m.sv - 2 * float(w @ m.suv) + m.n * b0 * b0
           + 2 * b0 * float(w @ m.su) + float(w @ m.suu @ w))
    return max(val, 0.0)


def tss(m: Moments) -> float:
    return max(m.svv - m.sv * m.sv / m.n, 0.0) if m.n > 0 else 0.0


def r2_from(rss_value: float, tss_value: float) -> float:
    if tss_value <= 0:
        return 1.0 if rss_value <= 0 else 0.0
    return 1.0 - rss_value / tss_value


def scores(m: Moments, b0: float, w_u: np.ndarray) -> dict:
    """RMSE and R squared of a fit over a group; w_u are coefficients on u."""
    r = rss(m, b0, w_u)
    return {"rmse": float(np.sqrt(r / m.n)) if m.n else None, "r2": r2_from(r, tss(m)), "rss": r}


def information_criteria(rss_value: float, n: float, k: int) -> tuple[float, float]:
    """AIC and BIC from a training RSS with k parameters (features + 1)."""
    if rss_value <= 0 or n <= 0:
        return None, None
    ll = n * np.log(rss_value / n)
    return float(ll + 2 * k), float(ll + k * np.log(n))


def mean_abs_errors(rows: DataFrame, fits: dict) -> dict:
    """Mean absolute error of several linear fits over the same rows, in one aggregation."""
    names = list(fits)
    aggs = [F.avg(F.abs(F.col("label") - fits[k].prediction())).alias(f"_mae{i}") for i, k in enumerate(names)]
    r = rows.agg(*aggs).first()
    return {k: (None if r[f"_mae{i}"] is None else float(r[f"_mae{i}"])) for i, k in enumerate(names)}
