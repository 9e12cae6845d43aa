"""Cleaning of the run register and of the sample series.

Register: codes to numbers, declared types, missing cells filled by column
type, exact copies removed, split added. Samples: times in seconds, codes as
numbers, gaps interpolated by line position, remaining gaps filled with the
run's median, repeated lines removed. Outliers are measured, never removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plume.functions import code_value, seconds_between, split_of, text_flag, time_text_micros
from plume.operators.joins import attach, attach_single_row, join_single_rows
from plume.operators.quantiles import exact_quantiles
from plume.operators.series import carry_neighbours
from plume.session import materialize
from plume.sources.tables import REGISTER_COLUMNS, SAMPLE_COLUMNS, usable_runs

# Physically possible ranges, inclusive: thrust in newtons, mass flow in mg/s.
THRUST_LIMITS = (-0.1, 15.0)
MFR_LIMITS = (-10.0, 3000.0)

# Interquartile fence multiplier.
IQR_FACTOR = 1.5

FLAG_COLUMNS = ["vl1", "vl2", "vl3", "anomalous"]
MEDIAN_COLUMNS = ["test_pressure", "cumulated_throughput", "cumulated_on_time", "cumulated_pulses"]

CLEAN_SAMPLE_COLUMNS = ["uid", "pos", "timestamp", "ton", "thrust", "mfr", "vl", "anomaly_code"]


# ---------------------------------------------------------------- samples

def normalize_time(samples: DataFrame, run_bound: int | None = None) -> DataFrame:
    """Add ``timestamp``: numeric times as they are, text times as signed seconds
    since the text time of the run's first line (lowest pos)."""
    first = samples.groupBy("uid").agg(F.min_by("time_text", "pos").alias("_t0_text"))
    d = attach(samples, first, "uid", run_bound=run_bound)
    since_first = seconds_between(time_text_micros("_t0_text"), time_text_micros("time_text"))
    ts = F.when(F.col("time_s").isNotNull(), F.col("time_s")).otherwise(since_first)
    return d.withColumn("timestamp", ts).drop("_t0_text")


def coerce_codes(samples: DataFrame) -> DataFrame:
    """anomaly_code text as a number (junk and blanks 0.0); a null vl as 0."""
    return (samples.withColumn("anomaly_code", code_value("anomaly_code"))
            .withColumn("vl", F.coalesce(F.col("vl").cast("long"), F.lit(0).cast("long"))))


def interpolate_gaps(samples: DataFrame, columns=("thrust", "mfr")) -> DataFrame:
    """Fill nulls of each column linearly by line position within a run.

    A gap between known values at pos a and b takes the straight line between
    them; leading gaps take the first known value, trailing gaps the last; a
    run without any value keeps nulls. The search for neighbours is exact at
    any distance and never crosses runs.
    """
    d = carry_neighbours(samples, ["uid"], list(columns), idx="pos")
    for c in columns:
        a, va = F.col(f"_{c}_prev_pos"), F.col(f"_{c}_prev")
        b, vb = F.col(f"_{c}_next_pos"), F.col(f"_{c}_next")
        line = va + (vb - va) * (F.col("pos") - a).cast("double") / (b - a).cast("double")
        filled = (F.when(F.col(c).isNotNull(), F.col(c))
                  .when(va.isNotNull() & vb.isNotNull(), line)
                  .otherwise(F.coalesce(va, vb)))
        d = d.withColumn(c, filled).drop(f"_{c}_prev_pos", f"_{c}_prev", f"_{c}_next_pos", f"_{c}_next")
    return d


def drop_duplicate_rows(samples: DataFrame, columns=tuple(SAMPLE_COLUMNS), counts=()) -> DataFrame:
    """Keep one line per run and set of equal values: the one with the lowest pos.

    Grouping on the run key together with every value spreads a long run over
    many tasks, and the partial aggregation drops most copies before the shuffle.
    ``counts`` are further aggregates over the equal lines, returned as columns.
    """
    cols = list(columns)
    kept = samples.groupBy("uid", *cols).agg(F.min("pos").alias("pos"), *counts)
    return kept.select("uid", "pos", *cols, *kept.columns[len(cols) + 2:])


def filter_physical_range(samples: DataFrame, thrust_limits=THRUST_LIMITS,
                          mfr_limits=MFR_LIMITS) -> DataFrame:
    """Lines whose thrust and mfr are both present and within the limits (inclusive)."""
    return samples.where(F.col("thrust").between(*thrust_limits) & F.col("mfr").between(*mfr_limits))


def iqr_outliers(clean: DataFrame, channels=("thrust", "mfr"), factor: float = IQR_FACTOR,
                 run_bound: int | None = None) -> DataFrame:
    """Per run and channel: quartile fences and the values strictly outside them."""
    long = clean.select("uid", F.explode(F.array(*[
        F.struct(F.lit(c).alias("channel"), F.col(c).cast("double").alias("value")) for c in channels
    ])).alias("_c")).select("uid", "_c.channel", "_c.value")
    bound = None if run_bound is None else 2 * run_bound
    fences = (exact_quantiles(long, ["uid", "channel"], "value", [0.25, 0.75], ["q1", "q3"], group_bound=bound)
              .withColumn("lower", F.col("q1") - factor * (F.col("q3") - F.col("q1")))
              .withColumn("upper", F.col("q3") + factor * (F.col("q3") - F.col("q1"))))
    d = attach(long, fences, ["uid", "channel"], run_bound=bound)
    outside = (F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))
    counted = d.groupBy("uid", "channel").agg(
        F.count_if(outside).alias("n_outliers"),
        F.min(F.when(outside, F.col("value"))).alias("min_outlier"),
        F.max(F.when(outside, F.col("value"))).alias("max_outlier"))
    return (fences.join(counted, ["uid", "channel"])
            .select("uid", "channel", "q1", "q3", "lower", "upper",
                    F.col("n_outliers").cast("long").alias("n_outliers"), "min_outlier", "max_outlier"))


def fill_run_medians(samples: DataFrame, run_bound: int | None = None) -> DataFrame:
    """Null timestamp / ton take the run's exact median (ton rounded down); a
    column without any value in the run takes 0.0. Medians are computed only
    for runs that have a null to fill."""
    gaps = samples.groupBy("uid").agg(
        F.count_if(F.col("timestamp").isNull()).alias("_ts_null"),
        F.count_if(F.col("ton").isNull()).alias("_ton_null"))
    needy = gaps.where((F.col("_ts_null") > 0) | (F.col("_ton_null") > 0)).select("uid")
    long = attach(samples, needy, "uid", "left_semi", run_bound=run_bound).select("uid", F.explode(F.array(
        F.struct(F.lit("ts").alias("c"), F.col("timestamp").cast("double").alias("v")),
        F.struct(F.lit("ton").alias("c"), F.col("ton").cast("double").alias("v")))).alias("_c")
    ).select("uid", "_c.c", "_c.v")
    q = exact_quantiles(long, ["uid", "c"], "v", [0.5], ["m"], group_bound=None if run_bound is None else 2 * run_bound)
    medians = q.groupBy("uid").agg(F.max(F.when(F.col("c") == "ts", F.col("m"))).alias("_ts_med"),
                                   F.max(F.when(F.col("c") == "ton", F.col("m"))).alias("_ton_med"))
    d = attach(samples, medians, "uid", "left", run_bound=run_bound)
    ts = F.coalesce(F.col("timestamp"), F.col("_ts_med"), F.lit(0.0))
    ton = F.coalesce(F.col("ton"), F.floor(F.col("_ton_med")).cast("long"), F.lit(0).cast("long"))
    return d.withColumn("timestamp", ts).withColumn("ton", ton).drop("_ts_med", "_ton_med")


# The work done on the lines behind each kept one: copies removed, and cells filled in any of them.
WORK_COLUMNS = ["n_copies", "n_filled"]


def _work(missing_before, missing_after=None) -> list:
    """Aggregates for WORK_COLUMNS over equal lines."""
    filled = missing_before if missing_after is None else missing_before - missing_after
    return [(F.count(F.lit(1)) - 1).alias("n_copies"), F.sum(filled).cast("long").alias("n_filled")]


def _missing(columns):
    """Number of null cells of a row among the columns."""
    return sum(F.col(c).isNull().cast("int") for c in columns)


def work_done(counted: DataFrame, by: tuple = ()) -> DataFrame:
    """Copies removed and cells filled, in total or per group, of tables cleaned with counts."""
    return counted.groupBy(*by).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in WORK_COLUMNS])


def clean_samples(read: DataFrame, audit: DataFrame, run_bound: int | None = None) -> DataFrame:
    """Cleaned sample lines of every run that passed the audit.

    In order: times in seconds, codes as numbers, thrust / mfr gaps
    interpolated, remaining timestamp / ton gaps filled with run medians, then
    repeated lines removed keeping the lowest pos (pos is never renumbered).
    """
    return clean_samples_counted(read, audit, run_bound).select(*CLEAN_SAMPLE_COLUMNS)


def clean_samples_counted(read: DataFrame, audit: DataFrame, run_bound: int | None = None) -> DataFrame:
    """:func:`clean_samples` with WORK_COLUMNS, counted while the lines are cleaned.

    A filled cell is a null time, command, thrust or flow that got a value.
    """
    ok = attach(read, usable_runs(audit), "uid", "left_semi", run_bound=run_bound)
    d = normalize_time(ok, run_bound=run_bound)
    d = coerce_codes(d).select(*CLEAN_SAMPLE_COLUMNS)
    # The median fill reads the interpolated rows three times (null counts,
    # medians, the fill itself): store them once instead of recomputing.
    gaps = ("timestamp", "ton", "thrust", "mfr")
    d = materialize(interpolate_gaps(d.withColumn("_missing", _missing(gaps))))
    d = fill_run_medians(d, run_bound=run_bound)
    return drop_duplicate_rows(d, ("timestamp", "ton", "thrust", "mfr", "vl", "anomaly_code"),
                               _work(F.col("_missing"), _missing(gaps))).select(*CLEAN_SAMPLE_COLUMNS, *WORK_COLUMNS)


# ---------------------------------------------------------------- register

def cast_schema(runs: DataFrame) -> DataFrame:
    """Declared register types: text flags to booleans (anything but true/false is
    null), the anomaly code to a number; other columns unchanged."""
    exprs = []
    for c in REGISTER_COLUMNS:
        if c in FLAG_COLUMNS:
            exprs.append(text_flag(c).alias(c))
        elif c == "anomaly_code":
            exprs.append(code_value(c).alias(c))
        elif c in ("uid", "test_id", "sn"):
            exprs.append(F.col(c).cast("long").alias(c))
        elif c in ("filename", "test_mode"):
            exprs.append(F.col(c).cast("string").alias(c))
        else:
            exprs.append(F.col(c).cast("double").alias(c))
    return runs.select(*exprs)


def impute_by_type(typed: DataFrame) -> DataFrame:
    """Fill nulls by type: medians for numbers (test_id rounded down, 0.0 when a
    column has no value), false for flags, 'unknown' for text, 0 for the code. Further columns stay as they are."""
    cols = [*MEDIAN_COLUMNS, "test_id"]
    long = typed.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("c"), F.col(c).cast("double").alias("v")) for c in cols])).alias("_c")
    ).select("_c.c", "_c.v")
    q = exact_quantiles(long, ["c"], "v", [0.5], ["m"])
    med = q.agg(*[F.max(F.when(F.col("c") == c, F.col("m"))).alias(f"_m_{c}") for c in cols])
    d = attach_single_row(typed, med)
    exprs = []
    for c in REGISTER_COLUMNS:
        if c in MEDIAN_COLUMNS:
            exprs.append(F.coalesce(F.col(c), F.col(f"_m_{c}"), F.lit(0.0)).alias(c))
        elif c == "test_id":
            exprs.append(F.coalesce(F.col(c), F.floor(F.col("_m_test_id")).cast("long"),
                                    F.lit(0).cast("long")).alias(c))
        elif c in FLAG_COLUMNS:
            exprs.append(F.coalesce(F.col(c), F.lit(False)).alias(c))
        elif c == "anomaly_code":
            exprs.append(F.coalesce(F.col(c), F.lit(0.0)).alias(c))
        elif c in ("filename", "test_mode"):
            exprs.append(F.coalesce(F.col(c), F.lit("unknown")).alias(c))
        else:
            exprs.append(F.col(c))
    return d.select(*exprs, *[c for c in typed.columns if c not in REGISTER_COLUMNS])


def clean_runs(runs: DataFrame) -> DataFrame:
    """The cleaned register: typed, filled, copies removed, split added; one row per uid."""
    return clean_runs_counted(runs).select(*REGISTER_COLUMNS, "split")


def clean_runs_counted(runs: DataFrame) -> DataFrame:
    """:func:`clean_runs` with WORK_COLUMNS, counted while the lines are cleaned.

    A filled cell is one without a value after typing, except in ``uid`` and ``sn``, which are never filled.
    """
    typed = cast_schema(runs)
    typed = typed.withColumn("_missing", _missing(c for c in REGISTER_COLUMNS if c not in ("uid", "sn")))
    lines = impute_by_type(typed).groupBy(*REGISTER_COLUMNS)
    return lines.agg(*_work(F.col("_missing"))).select(*REGISTER_COLUMNS, split_of("sn").alias("split"), *WORK_COLUMNS)


# ---------------------------------------------------------------- report

def cleaning_report(runs: DataFrame, read: DataFrame, audit: DataFrame, clean: DataFrame,
                    outliers: DataFrame, out_of_range_rows: int | None = None,
                    run_bound: int | None = None) -> DataFrame:
    """Totals of the cleaning work: copies removed, missing cells, type
    corrections, outlier cells and out-of-range rows (0 unless that filter ran)."""
    typed = cast_schema(runs)
    reg = typed.agg(
        F.count(F.lit(1)).alias("lines"),
        sum(F.count_if(F.col(c).isNull()) for c in REGISTER_COLUMNS).alias("reg_nulls"))
    n_clean_runs = clean_runs(runs).agg(F.count(F.lit(1)).alias("clean_lines"))
    ok_rows = coerce_codes(normalize_time(attach(read, usable_runs(audit), "uid", "left_semi", run_bound=run_bound),
                                          run_bound=run_bound))
    per_run = ok_rows.groupBy("uid").agg(
        F.count(F.lit(1)).alias("rows"),
        sum(F.count_if(F.col(c).isNull()) for c in ["timestamp", "ton", "thrust", "mfr"]).alias("nulls"),
        F.max(F.col("time_text").isNotNull()).alias("text_times"))
    samples = per_run.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum("nulls"), F.lit(0)).alias("sample_nulls"),
        F.count_if("text_times").alias("text_runs"))
    # a usable run without a good line still had its code text converted
    usable = usable_runs(audit).agg(F.count(F.lit(1)).alias("runs"))
    kept = clean.agg(F.count(F.lit(1)).alias("kept"))
    out_n = outliers.agg(F.coalesce(F.sum("n_outliers"), F.lit(0)).alias("outliers"))
    one = join_single_rows(reg, n_clean_runs, samples, usable, kept, out_n)
    metrics = F.array(
        F.struct(F.lit("duplicate_rows").alias("metric"),
                 (F.col("lines") - F.col("clean_lines") + F.col("rows") - F.col("kept")).alias("value")),
        F.struct(F.lit("missing_values").alias("metric"),
                 (F.col("reg_nulls") + F.col("sample_nulls")).alias("value")),
        F.struct(F.lit("type_corrections").alias("metric"),
                 (F.lit(5) + F.col("runs") + F.col("text_runs")).alias("value")),
        F.struct(F.lit("outliers").alias("metric"), F.col("outliers").alias("value")),
        F.struct(F.lit("out_of_range_rows").alias("metric"), F.lit(out_of_range_rows or 0).alias("value")),
    )
    return one.select(F.explode(metrics).alias("m")).select(
        "m.metric", F.col("m.value").cast("long").alias("value"))
