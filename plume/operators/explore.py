"""Exploratory statistics of the run table, and the tables behind its figures.

The run table has one row per run. Statistics are computed by reshaping it
to long form (group, feature, value) and aggregating with partial
aggregation, so wide tables and many runs stay distributed. Ranks over values
use the distributed :func:`ordinal` rather than a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plume.functions import adjusted_skewness, normal_quantile
from plume.operators.joins import attach_single_row
from plume.operators.quantiles import exact_quantiles
from plume.operators.summary import SUMMARY_COLUMNS
from plume.sources.tables import ordinal

NUMERIC_COLUMNS = ["test_id", "sn", "test_pressure", "anomaly_code", "cumulated_throughput",
                   "cumulated_on_time", "cumulated_pulses", *SUMMARY_COLUMNS]
TARGETS = ["thrust_mean", "mfr_mean"]
AGEING = ["cumulated_throughput", "cumulated_on_time", "cumulated_pulses"]

HIST_BINS = 50
GROUP_HIST_BINS = 30
WHISKER = 1.5


def unpivot(table: DataFrame, columns: list[str], keep: list[str] | None = None,
            name: str = "feature", value: str = "value", drop_nulls: bool = True) -> DataFrame:
    """Long form: one row per input row and column, with the value as double."""
    keep = keep or []
    long = table.select(*keep, F.explode(F.array(*[
        F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in columns
    ])).alias("_kv")).select(*keep, f"_kv.{name}", f"_kv.{value}")
    return long.where(F.col(value).isNotNull()) if drop_nulls else long


def ranked_within(df: DataFrame, groups: list[str], order: list[str], name: str) -> DataFrame:
    """1-based rank of each row within ``groups`` in ``order``, via one distributed sort."""
    g = ordinal(df, [*groups, *order], "_g")
    first = g.groupBy(*groups).agg(F.min("_g").alias("_g0"))
    return (g.join(F.broadcast(first), groups)
            .withColumn(name, F.col("_g") - F.col("_g0") + 1).drop("_g", "_g0"))


def _dist_aggs(value: str = "value"):
    v = F.col(value)
    return [F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
            F.min(v).alias("min"), F.max(v).alias("max"),
            F.var_pop(v).alias("_m2"), F.skewness(v).alias("_g1")]


def _with_quartiles(stats: DataFrame, long: DataFrame, groups: list[str], value: str = "value") -> DataFrame:
    """Add exact q1, median and q3 per group (null for a group without values)."""
    q = exact_quantiles(long, groups, value, [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    return stats.join(q, groups, "left")


def _skew_col():
    m2 = F.col("_m2")
    g1 = F.when(m2 > 0, F.col("_g1")).otherwise(F.lit(0.0))
    n = F.col("count")
    return F.when(n >= 3, F.sqrt(n * (n - 1)) / (n - 2) * g1)


def summary_stats(table: DataFrame, columns: list[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Distribution of every numeric column for the train runs, the test runs and all runs."""
    long = unpivot(table.withColumn("_splits", F.array("split", F.lit("all"))),
                   columns, keep=["_splits"], drop_nulls=False)
    long = long.select(F.explode("_splits").alias("split"), "feature", "value")
    out = _with_quartiles(long.groupBy("split", "feature").agg(*_dist_aggs()), long, ["split", "feature"])
    return out.select(
        "split", "feature", "mean", "median", "std", "min", "max", "q1", "q3",
        (F.col("q3") - F.col("q1")).alias("iqr"), _skew_col().alias("skewness"),
        F.col("count").cast("long").alias("count"))


def _pair_moments(table: DataFrame, pairs: list[tuple[str, str]], a: str = "a", b: str = "b") -> DataFrame:
    """Pairwise-complete co-moments of column pairs: n, sxx, syy, sxy, means."""
    long = table.select(F.explode(F.array(*[
        F.struct(F.lit(x).alias(a), F.lit(y).alias(b), F.col(x).cast("double").alias("x"),
                 F.col(y).cast("double").alias("y")) for x, y in pairs])).alias("_p")
    ).select(f"_p.{a}", f"_p.{b}", "_p.x", "_p.y")
    return long.groupBy(a, b).agg(
        F.regr_count("y", "x").alias("n"), F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"), F.regr_sxy("y", "x").alias("sxy"),
        F.regr_avgx("y", "x").alias("avgx"), F.regr_avgy("y", "x").alias("avgy"))


def _r():
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    r = F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))
    return F.when(ok, F.greatest(F.least(r, F.lit(1.0)), F.lit(-1.0)))


def correlation_matrix(table: DataFrame, columns: list[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Pearson r of every ordered pair of numeric columns over runs where both are present."""
    pairs = [(x, y) for i, x in enumerate(columns) for y in columns[i:]]
    m = _pair_moments(table, pairs).select("a", "b", _r().alias("r"), F.col("n").cast("long").alias("n"))
    mirrored = m.where(F.col("a") != F.col("b")).select(
        F.col("b").alias("a"), F.col("a").alias("b"), "r", "n")
    return m.unionByName(mirrored)


def target_correlations(table: DataFrame, columns: list[str] = NUMERIC_COLUMNS) -> DataFrame:
    """r of each other numeric column with thrust_mean and mfr_mean, ranked by |r_thrust|."""
    feats = [c for c in columns if c not in TARGETS]
    pairs = [(f, t) for f in feats for t in TARGETS]
    m = _pair_moments(table, pairs, "feature", "target").select("feature", "target", _r().alias("r"))
    wide = m.groupBy("feature").agg(
        F.max(F.when(F.col("target") == "thrust_mean", F.col("r"))).alias("r_thrust"),
        F.max(F.when(F.col("target") == "mfr_mean", F.col("r"))).alias("r_mfr"))
    # One row per feature: a bounded table, ranked in one partition.
    w = Window.orderBy(F.abs("r_thrust").desc_nulls_last(), "feature")
    return wide.select("feature", "r_thrust", "r_mfr", F.row_number().over(w).cast("long").alias("rank"))


def data_quality(table: DataFrame) -> DataFrame:
    """Row count, nulls per column, repeated rows and negative target counts."""
    cols = table.columns
    one = table.agg(
        F.count(F.lit(1)).alias("total_records"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in cols],
        F.count_if(F.col("thrust_mean") < 0).alias("negative_thrust_count"),
        F.count_if(F.col("mfr_mean") < 0).alias("negative_mfr_count"))
    distinct = table.distinct().agg(F.count(F.lit(1)).alias("_distinct"))
    from plume.operators.joins import attach_single_row
    one = attach_single_row(one, distinct)
    null_str = F.lit(None).cast("string")
    rows = [F.struct(F.lit("total_records").alias("metric"), null_str.alias("column"),
                     F.col("total_records").alias("value"))]
    rows += [F.struct(F.lit("missing_values").alias("metric"), F.lit(c).alias("column"),
                      F.col(f"_null_{c}").alias("value")) for c in cols]
    rows += [F.struct(F.lit("duplicate_rows").alias("metric"), null_str.alias("column"),
                      (F.col("total_records") - F.col("_distinct")).alias("value")),
             F.struct(F.lit("negative_thrust_count").alias("metric"), null_str.alias("column"),
                      F.col("negative_thrust_count").alias("value")),
             F.struct(F.lit("negative_mfr_count").alias("metric"), null_str.alias("column"),
                      F.col("negative_mfr_count").alias("value"))]
    return one.select(F.explode(F.array(*rows)).alias("m")).select(
        "m.metric", "m.column", F.col("m.value").cast("long").alias("value"))


def split_counts(table: DataFrame) -> DataFrame:
    """Runs in total ('all') and per split."""
    per = table.groupBy("split").agg(F.count(F.lit(1)).alias("runs"))
    total = table.agg(F.count(F.lit(1)).alias("runs")).select(F.lit("all").alias("split"), "runs")
    return per.unionByName(total).select("split", F.col("runs").cast("long").alias("runs"))


def _edges(least: Column, most: Column, bins: int) -> tuple[Column, Column]:
    """Lower edge of the first bin and bin width; equal values span half a unit to either side."""
    low = F.when(least == most, least - 0.5).otherwise(least)
    high = F.when(least == most, most + 0.5).otherwise(most)
    return low, (high - low) / F.lit(bins)


def _bin_of(value: Column, low: Column, width: Column, bins: int) -> Column:
    """Number of the equal-width bin that holds a value; the last bin is closed."""
    raw = F.floor((value - low) / width).cast("long")
    raw = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))
    return (F.when((value < low + raw * width) & (raw > 0), raw - 1)
            .when((value >= low + (raw + 1) * width) & (raw < bins - 1), raw + 1).otherwise(raw))


def _bins(long: DataFrame, groups: list[str], bins: int) -> DataFrame:
    """Equal-width bins of ``value`` per group between the group's own min and max.

    The last bin is closed; a constant group spans value - 0.5 to value + 0.5.
    Empty bins are included.
    """
    stats = long.groupBy(*groups).agg(F.min("value").alias("_lo0"), F.max("value").alias("_hi0"))
    low, width = _edges(F.col("_lo0"), F.col("_hi0"), bins)
    stats = stats.select(*groups, low.alias("_lo"), width.alias("_w"))
    # One row per group: a small table.
    d = long.join(F.broadcast(stats), groups)
    number = _bin_of(F.col("value"), F.col("_lo"), F.col("_w"), bins)
    counts = d.withColumn("bin", number).groupBy(*groups, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select(*groups, "_lo", "_w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    grid = grid.withColumn("bin", F.col("bin").cast("long"))
    return (grid.join(counts, [*groups, "bin"], "left")
            .select(*groups, "bin",
                    (F.col("_lo") + F.col("bin") * F.col("_w")).alias("lower"),
                    (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def histogram(table: DataFrame, bins: int = HIST_BINS, targets=tuple(TARGETS)) -> DataFrame:
    """50 equal-width bins of each target with its mean, median, std and adjusted skewness."""
    long = unpivot(table, list(targets), name="target")
    hist = _bins(long, ["target"], bins)
    stats = _with_quartiles(long.groupBy("target").agg(*_dist_aggs()), long, ["target"]).select(
        "target", "mean", "median", "std", _skew_col().alias("skewness"))
    return hist.join(F.broadcast(stats), "target").select(
        "target", "bin", "lower", "upper", "count", "mean", "median", "std", "skewness")


GROUPED_SERIES = ["thrust_mean", "mfr_mean", "test_pressure", "cumulated_throughput"]


def grouped_histogram(table: DataFrame, bins: int = GROUP_HIST_BINS) -> DataFrame:
    """30-bin histograms per group on the group's own edges: four series by split and
    thrust_mean by anomaly flag, with each group's mean."""
    by_split = unpivot(table, GROUPED_SERIES, keep=["split"], name="variable").select(
        "variable", F.lit("split").alias("group_by"), F.col("split").alias("group"), "value")
    by_flag = unpivot(table, ["thrust_mean"], keep=["anomalous"], name="variable").select(
        "variable", F.lit("anomalous").alias("group_by"),
        F.lower(F.col("anomalous").cast("string")).alias("group"), "value")
    long = by_split.unionByName(by_flag).where(F.col("group").isNotNull())
    keys = ["variable", "group_by", "group"]
    hist = _bins(long, keys, bins)
    means = long.groupBy(*keys).agg(F.avg("value").alias("group_mean"))
    return hist.join(F.broadcast(means), keys).select(*keys, "bin", "lower", "upper", "count", "group_mean")


def pair_histogram(table: DataFrame, bins: int = HIST_BINS, variables=tuple(GROUPED_SERIES)) -> DataFrame:
    """How many runs of each split fall into each pair of bins, for every two variables and each one with itself.

    A variable's bins are the same in all pairs and for both splits. Only bins that hold runs with both values are listed.
    """
    ends = table.agg(*[f(v).alias(f"_{name}_{v}") for v in variables for f, name in ((F.min, "least"), (F.max, "most"))])
    placed = []
    for v in variables:
        low, width = _edges(F.col(f"_least_{v}"), F.col(f"_most_{v}"), bins)
        number = F.when(F.col(v).isNotNull(), _bin_of(F.col(v), low, width, bins))
        placed.append(F.struct(F.lit(v).alias("variable"), number.alias("bin"), (low + number * width).alias("lower")))
    rows = attach_single_row(table.select("split", *variables), ends).select("split", F.array(*placed).alias("placed"))
    pairs = [F.struct(F.get("placed", F.lit(i)).alias("x"), F.get("placed", F.lit(j)).alias("y"))
             for i in range(len(variables)) for j in range(i, len(variables))]
    # explode() would also test the size of the array, and work out all bins for it again
    rows = rows.select("split", F.explode_outer(F.array(*pairs)).alias("pair"))
    return (rows.where("pair.x.bin is not null and pair.y.bin is not null")
            .groupBy(F.col("pair.x.variable").alias("x_variable"), F.col("pair.y.variable").alias("y_variable"), "split",
                     F.col("pair.x.bin").alias("x_bin"), F.col("pair.y.bin").alias("y_bin"))
            .agg(F.first("pair.x.lower").alias("x_lower"), F.first("pair.y.lower").alias("y_lower"), F.count(F.lit(1)).alias("count")))


BOX_BY_SPLIT = ["thrust_mean", "mfr_mean", *AGEING, "test_pressure"]


def box_stats(table: DataFrame, factor: float = WHISKER) -> DataFrame:
    """Box-plot numbers of six variables by split and of the targets by pressure and by mode."""
    parts = [unpivot(table, BOX_BY_SPLIT, keep=["split"], name="variable").select(
        "variable", F.lit("split").alias("group_by"), F.col("split").alias("group"), "value")]
    parts.append(unpivot(table, TARGETS, keep=["test_pressure"], name="variable").select(
        "variable", F.lit("test_pressure").alias("group_by"),
        F.col("test_pressure").cast("string").alias("group"), "value"))
    parts.append(unpivot(table, TARGETS, keep=["test_mode"], name="variable").select(
        "variable", F.lit("test_mode").alias("group_by"), F.col("test_mode").alias("group"), "value"))
    long = parts[0].unionByName(parts[1]).unionByName(parts[2]).where(F.col("group").isNotNull())
    keys = ["variable", "group_by", "group"]
    q = long.groupBy(*keys).agg(F.count("value").alias("count"), F.avg("value").alias("mean"))
    q = _with_quartiles(q, long, keys).select(*keys, "count", "mean", "q1", "median", "q3")
    lo = F.col("q1") - factor * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + factor * (F.col("q3") - F.col("q1"))
    q = q.withColumn("_lo", lo).withColumn("_hi", hi)
    d = long.join(q.select(*keys, "_lo", "_hi"), keys)
    inside = (F.col("value") >= F.col("_lo")) & (F.col("value") <= F.col("_hi"))
    w = d.groupBy(*keys).agg(F.min(F.when(inside, F.col("value"))).alias("whisker_low"),
                             F.max(F.when(inside, F.col("value"))).alias("whisker_high"),
                             F.count_if(~inside).alias("n_fliers"))
    return q.join(w, keys).select(*keys, F.col("count").cast("long").alias("count"), "q1", "median",
                                  "q3", "mean", "whisker_low", "whisker_high",
                                  F.col("n_fliers").cast("long").alias("n_fliers"))


def aging_trends(table: DataFrame) -> DataFrame:
    """Least-squares line of each target on each ageing factor, with r squared."""
    pairs = [(f, t) for f in AGEING for t in TARGETS]
    m = _pair_moments(table, pairs, "factor", "target")
    fit = (F.col("n") >= 2) & (F.col("sxx") > 0)
    slope = F.when(fit, F.col("sxy") / F.col("sxx"))
    r = _r()
    return m.select("factor", "target", F.col("n").cast("long").alias("n"), slope.alias("slope"),
                    F.when(fit, F.col("avgy") - slope * F.col("avgx")).alias("intercept"),
                    (r * r).alias("r2"))


# Filliben's order statistic medians for the normal probability plot.
FILLIBEN_OFFSET = 0.3175
FILLIBEN_SCALE = 0.365


def qq_points(table: DataFrame, targets=tuple(TARGETS)) -> DataFrame:
    """Ordered target values against normal quantiles of Filliben's order medians."""
    long = unpivot(table, list(targets), name="target", value="ordered")
    ranked = ranked_within(long, ["target"], ["ordered"], "i")
    n = ranked.groupBy("target").agg(F.count(F.lit(1)).alias("_n"))
    d = ranked.join(F.broadcast(n), "target")
    nn = F.col("_n").cast("double")
    mn = F.pow(F.lit(0.5), 1.0 / nn)
    m = (F.when(F.col("i") == F.col("_n"), mn).when(F.col("i") == 1, 1.0 - mn)
         .otherwise((F.col("i") - FILLIBEN_OFFSET) / (nn + FILLIBEN_SCALE)))
    d = d.withColumn("theoretical", normal_quantile(m))
    fit = d.groupBy("target").agg(
        F.regr_slope("ordered", "theoretical").alias("slope"),
        F.regr_intercept("ordered", "theoretical").alias("intercept"),
        F.regr_sxx("ordered", "theoretical").alias("_sxx"), F.regr_syy("ordered", "theoretical").alias("_syy"),
        F.regr_sxy("ordered", "theoretical").alias("_sxy"))
    r = F.when((F.col("_sxx") > 0) & (F.col("_syy") > 0), F.col("_sxy") / F.sqrt(F.col("_sxx") * F.col("_syy")))
    fit = fit.select("target", "slope", "intercept", r.alias("r"))
    return d.join(F.broadcast(fit), "target").select(
        "target", F.col("i").cast("long").alias("i"), "theoretical", "ordered", "slope", "intercept", "r")


SCATTER_X = ["test_pressure", *AGEING]


def scatter_points(table: DataFrame) -> DataFrame:
    """Each run's targets against pressure and ageing measures, tagged by split and throughput."""
    xs = unpivot(table, SCATTER_X, keep=["uid", "split", "cumulated_throughput", *TARGETS],
                 name="x_variable", value="x")
    out = unpivot(xs, TARGETS, keep=["uid", "x_variable", "x", "split", "cumulated_throughput"],
                  name="target", value="y")
    return out.select("uid", "x_variable", "target", "x", "y", "split",
                      F.col("cumulated_throughput").alias("throughput"))


def degradation_curves(table: DataFrame, units_per_split: int = 3) -> DataFrame:
    """Runs of the three lowest units of each split, stepped by cumulated throughput."""
    units = table.select("split", "sn").distinct()
    # One row per (split, unit): a small table.
    w = Window.partitionBy("split").orderBy("sn")
    first = units.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= units_per_split).select("split", "sn")
    runs = table.join(F.broadcast(first), ["split", "sn"]).withColumn(
        "_nul", F.col("cumulated_throughput").isNull())
    ranked = ranked_within(runs, ["sn"], ["_nul", "cumulated_throughput", "uid"], "step")
    return ranked.select("split", "sn", F.col("step").cast("long").alias("step"), "uid",
                         "cumulated_throughput", "thrust_mean", "mfr_mean")


def anomaly_crosstab(table: DataFrame) -> DataFrame:
    """Runs per split and anomaly flag, both flags present for every split."""
    splits = table.select("split").distinct()
    flags = splits.select("split", F.explode(F.array(F.lit(False), F.lit(True))).alias("anomalous"))
    counts = table.groupBy("split", "anomalous").agg(F.count(F.lit(1)).alias("runs"))
    return flags.join(counts, ["split", "anomalous"], "left").select(
        "split", "anomalous", F.coalesce("runs", F.lit(0)).cast("long").alias("runs"))


def anomalies_by_unit(table: DataFrame) -> DataFrame:
    """Anomalous runs and all runs per unit."""
    return table.groupBy("sn").agg(F.count_if(F.col("anomalous")).cast("long").alias("anomalous_runs"),
                                   F.count(F.lit(1)).cast("long").alias("runs"))


def top_anomaly_codes(table: DataFrame, k: int = 10) -> DataFrame:
    """The k anomaly codes with most runs (lower code wins ties), ranked."""
    counts = (table.where(F.col("anomaly_code") > 0)
              .groupBy(F.col("anomaly_code").cast("double").alias("anomaly_code"))
              .agg(F.count(F.lit(1)).cast("long").alias("runs")))
    order = [F.desc("runs"), F.asc("anomaly_code")]
    # Every task keeps its own top k, so the ranking sees k rows.
    return counts.orderBy(*order).limit(k).withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))
