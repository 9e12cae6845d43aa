"""Features: one-step-ahead lag rows per sample and run-level engineered columns.

The training matrix predicts thrust at line t of a run from its observed
history: the command at t, thrust 2..lag lines earlier (not t-1, which equals
ten times the rolling mean minus the other lags), two earlier commands, the
previous flow, the mean and population spread of the previous ``window``
thrust values, and the run's pressure and ageing. All look-backs count lines,
never cross runs, and are computed per (run, position block) with the block
tails carried forward, so a long run never lands in one task.
"""

from __future__ import annotations

from itertools import chain, count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plume.operators.joins import attach
from plume.operators.series import with_lags
from plume.sources.tables import MAX_FIELDS, distinct_runs

DEFAULT_LAG = 10
DEFAULT_WINDOW = 10

# Earlier commands used as features, and the flow look-back.
TON_LAGS = (3, 5)
MFR_LAGS = (1,)

CONTEXT_COLUMNS = ["pressure", "on_time", "pulses"]


def feature_names(lag: int = DEFAULT_LAG) -> list[str]:
    """The feature columns of the training matrix, in order."""
    return (["ton"] + [f"thrust_lag{j}" for j in range(2, lag + 1)]
            + [f"ton_lag{j}" for j in TON_LAGS] + [f"mfr_lag{j}" for j in MFR_LAGS]
            + ["rolling_mean", "rolling_std"] + CONTEXT_COLUMNS)


def _check_lag(lag: int):
    if lag < max(TON_LAGS):
        raise ValueError(f"lag must be at least {max(TON_LAGS)}")


def _lagged(samples: DataFrame, lag: int, window: int) -> DataFrame:
    depth = max(lag, window)
    return with_lags(samples, ["uid"], "pos",
                     {"thrust": list(range(1, depth + 1)), "ton": list(TON_LAGS), "mfr": list(MFR_LAGS)},
                     index="row_idx", total=None)


def _with_rolling(d: DataFrame, window: int, full_only: bool) -> DataFrame:
    """Add mean and population std of thrust over the previous ``window`` lines.

    Null when the frame is empty or holds a null. With ``full_only`` the frame
    must hold all ``window`` lines. The std reads the mean as a column, which keeps the
    generated code small enough to be compiled.
    """
    size = F.lit(float(window)) if full_only else F.least(F.col("row_idx"), F.lit(window)).cast("double")

    def over_frame(value):
        # a null within the frame makes the sum null
        terms = [value(F.col(f"thrust_lag{i}")) for i in range(1, window + 1)]
        if full_only:
            return sum(terms, F.lit(0.0)) / size
        inside = [F.when(F.col("row_idx") >= i, x).otherwise(F.lit(0.0)) for i, x in enumerate(terms, start=1)]
        return F.when(size > 0, sum(inside, F.lit(0.0)) / size)

    mean = F.col("rolling_mean")
    return (d.withColumn("rolling_mean", over_frame(lambda x: x))
            .withColumn("rolling_std", F.sqrt(over_frame(lambda x: (x - mean) * (x - mean)))))


def attach_run_context(timed: DataFrame, runs: DataFrame, run_bound: int | None = None) -> DataFrame:
    """Repeat each run's pressure, cumulated on-time and cumulated pulses on its samples."""
    ctx = distinct_runs(runs).select(
        "uid", F.col("test_pressure").alias("pressure"),
        F.col("cumulated_on_time").alias("on_time"), F.col("cumulated_pulses").alias("pulses"))
    return attach(timed, ctx, "uid", run_bound=run_bound).select(
        "uid", "pos", "split", "timestamp", "ton", "thrust", "mfr", *CONTEXT_COLUMNS)


def lag_features(read: DataFrame, lag: int = DEFAULT_LAG) -> DataFrame:
    """Command, thrust 2..lag lines earlier, two earlier commands and the previous flow."""
    _check_lag(lag)
    d = _lagged(read, lag, lag)
    return d.select(
        "uid", "pos", F.col("ton").cast("double").alias("ton"),
        *[F.col(f"thrust_lag{j}").cast("double") for j in range(2, lag + 1)],
        *[F.col(f"ton_lag{j}").cast("double") for j in TON_LAGS],
        *[F.col(f"mfr_lag{j}").cast("double") for j in MFR_LAGS])


def rolling_features(read: DataFrame, window: int = DEFAULT_WINDOW) -> DataFrame:
    """Mean and population std of the up to ``window`` thrust values before each line."""
    d = with_lags(read, ["uid"], "pos", {"thrust": list(range(1, window + 1))}, index="row_idx", total=None)
    return _with_rolling(d, window, full_only=False).select("uid", "pos", "rolling_mean", "rolling_std")


def malformed_runs(samples: DataFrame) -> DataFrame:
    """uids of runs with a bad line of more than six comma-separated fields."""
    return (samples.where(F.size(F.split(F.col("bad_line"), ",")) > MAX_FIELDS)
            .select("uid").distinct())


def training_matrix(read: DataFrame, runs: DataFrame, samples: DataFrame | None = None,
                    lag: int = DEFAULT_LAG, window: int = DEFAULT_WINDOW,
                    run_bound: int | None = None) -> DataFrame:
    """One-step-ahead rows: features of :func:`feature_names` and the label (thrust).

    The first ``lag`` lines of a run give no row. Runs with a malformed line
    (seen in ``samples``) give none. Nulls propagate; fitting drops them.
    """
    _check_lag(lag)
    if samples is not None:
        # only registered runs count, so these are no more than the register's
        malformed = attach(malformed_runs(samples), distinct_runs(runs).select("uid"), "uid", "left_semi", run_bound=run_bound)
        read = attach(read, malformed, "uid", "left_anti", run_bound=run_bound)
    ctx = distinct_runs(runs).select(
        "uid", F.col("test_pressure").cast("double").alias("pressure"),
        F.col("cumulated_on_time").cast("double").alias("on_time"),
        F.col("cumulated_pulses").cast("double").alias("pulses"))
    d = _lagged(read, lag, window).where(F.col("row_idx") >= lag)
    d = _with_rolling(attach(d, ctx, "uid", run_bound=run_bound), window, full_only=True)
    return d.select(
        "uid", "pos", "split", F.col("ton").cast("double").alias("ton"),
        *[F.col(f"thrust_lag{j}").cast("double") for j in range(2, lag + 1)],
        *[F.col(f"ton_lag{j}").cast("double") for j in TON_LAGS],
        *[F.col(f"mfr_lag{j}").cast("double") for j in MFR_LAGS],
        "rolling_mean", "rolling_std", *CONTEXT_COLUMNS, F.col("thrust").cast("double").alias("label"))


def complete_rows(matrix: DataFrame, split: str | None = None, features: list[str] | None = None) -> DataFrame:
    """Rows with no null feature or label (those a model is fitted or scored on)."""
    cols = (features or feature_names()) + ["label"]
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    d = matrix.where(cond)
    return d.where(F.col("split") == split) if split else d


# ------------------------------------------------------------ run level

# Acceptance tests are the first twelve protocol numbers of a unit.
ACCEPTANCE_TESTS = (1, 12)


def acceptance_baseline(table: DataFrame, test_ids=ACCEPTANCE_TESTS) -> DataFrame:
    """Level, sample spread and test_id trend of thrust_mean and mfr_mean over each
    test unit's acceptance runs, repeated on all the unit's runs (null for train units)."""
    lo, hi = test_ids
    acc = table.where((F.col("split") == "test") & F.col("test_id").between(lo, hi))
    aggs = []
    for src, name in (("thrust_mean", "thrust"), ("mfr_mean", "mfr")):
        aggs += [F.avg(src).alias(f"acceptance_{name}_mean"),
                 F.stddev_samp(src).alias(f"acceptance_{name}_std"),
                 F.coalesce(F.regr_slope(F.col(src), F.col("test_id").cast("double")),
                            F.lit(0.0)).alias(f"acceptance_{name}_trend")]
    per_unit = acc.groupBy("sn").agg(*aggs)
    cols = [f"acceptance_{n}_{s}" for n in ("thrust", "mfr") for s in ("mean", "std", "trend")]
    return (table.select("uid", "sn").join(per_unit, "sn", "left")
            .select("uid", "sn", *cols))


def interaction_features(table: DataFrame) -> DataFrame:
    """Pressure x throughput, pressure x duty cycle, cumulated pulses x mean pulse duration."""
    return table.select(
        "uid",
        (F.col("test_pressure") * F.col("cumulated_throughput")).alias("pressure_throughput_interaction"),
        (F.col("test_pressure") * F.col("duty_cycle")).alias("pressure_duty_interaction"),
        (F.col("cumulated_pulses") * F.col("avg_pulse_duration")).alias("pulses_duration_interaction"))


# Added to the on-time so that a unit without firing history divides safely.
HOURS_EPSILON = 1e-6


def ageing_ratios(table: DataFrame) -> DataFrame:
    """Cumulated throughput and pulses per firing hour of the unit's history."""
    hours = F.col("cumulated_on_time") + F.lit(HOURS_EPSILON)
    return table.select(
        "uid",
        (F.col("cumulated_throughput") / hours).alias("throughput_per_hour"),
        (F.col("cumulated_pulses") / hours).alias("pulses_per_hour"))


def one_hot_mode(table: DataFrame, modes: list[str]) -> DataFrame:
    """One boolean ``mode_<value>`` column per firing mode in ``modes``; drops test_mode.

    ``modes`` is the sorted list of observed values (see :func:`observed_modes`). Column names
    ignore case, so a value whose name is taken gets the first free number: ``mode_<value>_2``.
    """
    taken = {c.lower() for c in table.columns}
    names = []
    for mode in modes:
        free = chain([f"mode_{mode}"], (f"mode_{mode}_{n}" for n in count(2)))
        names.append(next(name for name in free if name.lower() not in taken))
        taken.add(names[-1].lower())
    return table.select(
        *[c for c in table.columns if c != "test_mode"],
        *[F.col("test_mode").eqNullSafe(F.lit(m)).alias(name) for m, name in zip(modes, names)])


# Firing modes that may become columns of their own.
MOST_MODES = 1_000


def observed_modes(table: DataFrame) -> list[str]:
    """Sorted distinct firing modes; fails if there are more than MOST_MODES."""
    modes = table.select("test_mode").where("test_mode is not null").distinct().limit(MOST_MODES + 1).collect()
    if len(modes) > MOST_MODES:
        raise ValueError(f"more than {MOST_MODES} firing modes: test_mode does not hold categories")
    return sorted(r.test_mode for r in modes)


# Columns left out of the run-level modelling view.
NON_MODEL_COLUMNS = ["uid", "filename", "anomaly_code", "anomalous", "vl1", "vl2", "vl3", "anomaly_duration"]


def modeling_view(table: DataFrame, exclude_test_acceptance: bool = False,
                  test_ids=ACCEPTANCE_TESTS) -> DataFrame:
    """Run table without identifiers and anomaly labels; optionally without the
    test units' acceptance runs."""
    d = table
    if exclude_test_acceptance:
        lo, hi = test_ids
        d = d.where(~((F.col("split") == "test") & F.col("test_id").between(lo, hi)))
    return d.drop(*NON_MODEL_COLUMNS)


def engineer_run_features(table: DataFrame) -> DataFrame:
    """Run table with one-hot modes, acceptance baselines, interactions and ageing ratios."""
    modes = observed_modes(table)
    base = one_hot_mode(table, modes)
    acc = acceptance_baseline(table).drop("sn")
    return (base.join(acc, "uid").join(interaction_features(table), "uid")
            .join(ageing_ratios(table), "uid"))
