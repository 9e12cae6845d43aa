"""Scoring of predictions: overall, per unit, per run, residuals and error quantiles.

Input is a long predictions table (model, uid, pos, label, prediction). All
scores are aggregations grouped by model (and unit or run), so they scale
with the number of scored rows; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plume.functions import sn_label
from plume.operators.explore import ranked_within
from plume.operators.joins import attach
from plume.operators.quantiles import exact_quantiles
from plume.operators.sampling import uniform_hash
from plume.operators.series import carry_neighbours, row_index, with_lags
from plume.session import materialize
from plume.sources.tables import distinct_runs

TEST_UNITS = (13, 24)
ERROR_PERCENTILES = (50, 90, 95, 99)
SCATTER_POINTS = 10_000
AXIS_QUANTILES = (0.001, 0.999)
AXIS_MARGIN = 0.05
TRACE_RUNS = 3
SEED = 42


def scored(preds: DataFrame) -> DataFrame:
    """Rows with both a label and a prediction."""
    return preds.where(F.col("label").isNotNull() & F.col("prediction").isNotNull()
                       & ~F.isnan("label") & ~F.isnan("prediction"))


def _metric_aggs():
    e = F.col("label") - F.col("prediction")
    return [F.sqrt(F.avg(e * e)).alias("rmse"), F.avg(F.abs(e)).alias("mae"),
            F.sum(e * e).alias("_rss"), (F.var_pop("label") * F.count(F.lit(1))).alias("_tss"),
            F.count(F.lit(1)).cast("long").alias("points")]


def _r2():
    return (F.when(F.col("_tss") > 0, 1 - F.col("_rss") / F.col("_tss"))
            .when(F.col("_rss") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))


def regression_metrics(preds: DataFrame, by: tuple = ("model",)) -> DataFrame:
    """RMSE, MAE, R squared and point count per model (or per ``by`` group)."""
    g = scored(preds).groupBy(*by).agg(*_metric_aggs())
    return g.select(*by, "rmse", "mae", _r2().alias("r2"), "points")


def _with_unit(preds: DataFrame, runs: DataFrame, run_bound: int | None) -> DataFrame:
    units = distinct_runs(runs).select("uid", "sn")
    return attach(scored(preds), units, "uid", run_bound=run_bound)


def compare_models_by_unit(preds: DataFrame, runs: DataFrame, run_bound: int | None = None,
                           units=TEST_UNITS) -> DataFrame:
    """Scores per model and test unit (units 13-24 with scored rows)."""
    d = _with_unit(preds, runs, run_bound).where(F.col("sn").between(*units))
    g = regression_metrics(d, by=("model", "sn"))
    return g.select("model", sn_label("sn").alias("unit"), "sn", "rmse", "mae", "r2", "points")


def metrics_by_unit(preds: DataFrame, runs: DataFrame, model: str = "ridge",
                    run_bound: int | None = None) -> DataFrame:
    """Scores of one model per test unit."""
    return compare_models_by_unit(preds.where(F.col("model") == model), runs, run_bound)


def compare_models(preds: DataFrame, fit_seconds: DataFrame) -> DataFrame:
    """Scores and fit time per model, ranked by RMSE (ties by name).

    ``fit_seconds`` has columns (model, training_time).
    """
    m = regression_metrics(preds).join(F.broadcast(fit_seconds), "model", "left")
    # One row per model: a tiny table ranked in one partition.
    from pyspark.sql import Window
    w = Window.orderBy(F.col("rmse").asc_nulls_last(), "model")
    return m.select("model", "rmse", "mae", "r2", "points", "training_time",
                    F.row_number().over(w).cast("long").alias("rank"))


def residual_summary(preds: DataFrame) -> DataFrame:
    """Mean, population std and unadjusted skewness of label - prediction per model."""
    r = F.col("label") - F.col("prediction")
    g = scored(preds).groupBy("model").agg(
        F.avg(r).alias("mean"), F.stddev_pop(r).alias("std"), F.var_pop(r).alias("_m2"),
        F.skewness(r).alias("_g1"), F.count(F.lit(1)).cast("long").alias("points"))
    return g.select("model", "mean", "std", F.when(F.col("_m2") > 0, F.col("_g1")).alias("skewness"), "points")


def error_percentiles(preds: DataFrame, percents=ERROR_PERCENTILES) -> DataFrame:
    """Exact (linearly interpolated) percentiles of |label - prediction| over all rows of each model."""
    err = scored(preds).select("model", F.abs(F.col("label") - F.col("prediction")).alias("e"))
    names = [f"_p{p}" for p in percents]
    q = exact_quantiles(err, ["model"], "e", [p / 100.0 for p in percents], names)
    return q.select("model", F.explode(F.array(*[
        F.struct(F.lit(p).cast("long").alias("p"), F.col(n).alias("value")) for p, n in zip(percents, names)
    ])).alias("z")).select("model", "z.p", "z.value")


def error_percentiles_exact(preds: DataFrame, percents=ERROR_PERCENTILES) -> DataFrame:
    """:func:`error_percentiles` with the number of scored rows behind each value."""
    points = scored(preds).groupBy("model").agg(F.count(F.lit(1)).alias("points"))
    return error_percentiles(preds, percents).join(points, "model").select("model", "p", "value", "points")


RESAMPLES = 1_000
INTERVAL = (0.025, 0.975)


def metric_intervals(preds: DataFrame, resamples: int = RESAMPLES, seed: int = SEED) -> DataFrame:
    """Each model's scores with 95% bootstrap intervals over runs.

    Rows of one run depend on each other, so whole runs are drawn with replacement, as many
    as there are. Every run is first reduced to the sums behind the scores; a resample then adds
    up the sums of the runs it drew. Models scored on the same runs share their draws.
    """
    overall = regression_metrics(preds)
    e = F.col("label") - F.col("prediction")
    centre = scored(preds).groupBy("model").agg(F.avg("label").alias("centre"))
    sums = scored(preds).groupBy("model", "uid").agg(
        F.count(F.lit(1)).alias("n"), F.sum(e * e).alias("squares"), F.sum(F.abs(e)).alias("sizes"),
        F.avg("label").alias("mean"), F.var_pop("label").alias("var"))
    off = F.col("mean") - F.col("centre")
    sums = sums.join(centre, "model").withColumns(
        {"off": F.col("n") * off, "spread": F.col("n") * (F.col("var") + off * off)})
    # Stored, since the draws and the sums they pick must agree on the numbers of the runs.
    runs = materialize(row_index(sums, ["model"], "uid", name="i", total="runs"))

    draw = F.pmod(F.xxhash64(F.lit(seed), "b", "i"), F.col("runs"))
    drawn = (runs.select("model", "i", "runs", F.explode(F.sequence(F.lit(1), F.lit(resamples))).alias("b"))
             .groupBy("model", "b", draw.alias("i")).agg(F.count(F.lit(1)).alias("times")))
    parts = ("n", "squares", "sizes", "off", "spread")
    total = drawn.join(runs, ["model", "i"]).groupBy("model", "b").agg(
        F.first("centre").alias("centre"), *[F.sum(F.col("times") * F.col(c)).alias(c) for c in parts])
    around_mean = F.col("spread") - F.col("off") * F.col("off") / F.col("n")
    # Equal labels leave a spread of rounding errors only.
    varied = around_mean > 1e-15 * F.col("n") * F.col("centre") * F.col("centre")
    r2 = F.when(varied, 1 - F.col("squares") / around_mean).otherwise(F.when(F.col("squares") == 0, 1.0).otherwise(0.0))
    scores = {"rmse": F.sqrt(F.col("squares") / F.col("n")), "mae": F.col("sizes") / F.col("n"), "r2": r2}
    bounds = total.groupBy("model").agg(*[
        F.percentile(score, F.array(*[F.lit(q) for q in INTERVAL])).alias(f"_{m}") for m, score in scores.items()])
    counts = runs.groupBy("model").agg(F.count(F.lit(1)).alias("runs"))
    rows = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"), F.col(f"_{m}").alias("bounds"))
                               for m in scores]))
    out = overall.join(bounds, "model").join(counts, "model").select("model", "runs", rows.alias("m")).select("model", "runs", "m.*")
    single = F.col("runs") == 1
    return out.select("model", "metric", "value", *[
        F.when(single, F.col("value")).otherwise(F.col("bounds")[k]).alias(name) for k, name in enumerate(("lower", "upper"))], "runs")


# Samples after a switch of the valve that are told apart: half a second.
PHASE_SAMPLES = 50


def error_by_valve_phase(preds: DataFrame, read: DataFrame, model: str = "ridge", phase: int = PHASE_SAMPLES) -> DataFrame:
    """A model's test error by valve command and samples since the valve last switched.

    Samples without a command are not counted; a run's first one counts as a switch.
    ``elapsed`` of ``phase`` + 1 stands for everything later.
    """
    d = with_lags(read.where(F.col("ton").isNotNull()).select("uid", "pos", "ton"), ["uid"], "pos", {"ton": [1]},
                  index="i", total=None)
    switched = F.col("ton_lag1").isNull() | (F.col("ton_lag1") != F.col("ton"))
    d = carry_neighbours(d.withColumn("at", F.when(switched, F.col("i"))), ["uid"], ["at"])
    elapsed = F.least(F.col("i") - F.coalesce("at", "_at_prev"), F.lit(phase + 1)).alias("elapsed")
    rows = scored(preds.where(F.col("model") == model)).join(d.select("uid", "pos", "ton", elapsed), ["uid", "pos"])
    e = F.col("label") - F.col("prediction")
    return rows.groupBy("model", "ton", "elapsed").agg(
        F.sqrt(F.avg(e * e)).alias("rmse"), F.avg(F.abs(e)).alias("mae"), F.avg(e).alias("bias"),
        F.count(F.lit(1)).alias("points"))


def _sample_per_model(d: DataFrame, n: int, seed: int) -> DataFrame:
    """Up to n rows per model, uniformly without replacement, by seeded hash rank."""
    d = d.withColumn("_u", uniform_hash(seed, "uid", "pos"))
    counts = d.groupBy("model").agg(F.count(F.lit(1)).alias("_n"))
    p = F.lit(float(n)) / F.col("_n")
    cut = F.least(F.lit(1.0), p + 10 * F.sqrt(p * (1 - p) / F.col("_n")) + 1 / F.col("_n"))
    cand = d.join(F.broadcast(counts.select("model", cut.alias("_cut"))), "model").where(F.col("_u") <= F.col("_cut"))
    return ranked_within(cand, ["model"], ["_u", "uid", "pos"], "_rank").where(F.col("_rank") <= n).drop("_u", "_cut", "_rank")


def prediction_scatter(preds: DataFrame, n: int = SCATTER_POINTS, seed: int = SEED) -> DataFrame:
    """Sampled points with absolute error and a common robust axis range per model."""
    d = scored(preds)
    pooled = d.select("model", F.explode(F.array("label", "prediction")).alias("v"))
    lo_q, hi_q = AXIS_QUANTILES
    axis = exact_quantiles(pooled, ["model"], "v", [lo_q, hi_q], ["_lo", "_hi"])
    margin = AXIS_MARGIN * (F.col("_hi") - F.col("_lo"))
    axis = axis.select("model", F.greatest(F.lit(0.0), F.col("_lo") - margin).alias("axis_min"),
                       (F.col("_hi") + margin).alias("axis_max"))
    pts = _sample_per_model(d, n, seed)
    return pts.join(F.broadcast(axis), "model").select(
        "model", "uid", "pos", "label", "prediction",
        F.abs(F.col("label") - F.col("prediction")).alias("abs_error"), "axis_min", "axis_max")


def example_traces(preds: DataFrame, timed: DataFrame, k: int = TRACE_RUNS, seed: int = SEED) -> DataFrame:
    """Actual and predicted thrust over time for k sampled test runs, with per-run scores."""
    d = scored(preds)
    runs = d.select("uid").distinct().withColumn("_u", uniform_hash(seed, "uid"))
    from plume.sources.tables import ordinal
    chosen = ordinal(runs, ["_u", "uid"], "_r").where(F.col("_r") <= k).select("uid")
    rows = d.join(F.broadcast(chosen), "uid")
    per_run = regression_metrics(rows, by=("model", "uid")).select(
        "model", "uid", F.col("rmse").alias("run_rmse"), F.col("mae").alias("run_mae"),
        F.col("r2").alias("run_r2"))
    t = timed.join(F.broadcast(chosen), "uid").select("uid", "pos", "timestamp", "ton")
    return (rows.join(t, ["uid", "pos"], "left").join(per_run, ["model", "uid"])
            .select("model", "uid", "pos", "timestamp", "ton", "label", "prediction",
                    "run_rmse", "run_mae", "run_r2")
            .orderBy("model", "uid", "pos"))
