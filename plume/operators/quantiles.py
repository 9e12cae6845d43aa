"""Exact quantiles per group without holding a group's values in one buffer.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, so a run holding a large share of all samples would have
to fit in one task. Here the quantile at p of a group with n values is the
linear interpolation between the order statistics of rank floor((n-1)p) and
ceil((n-1)p), found by passes with partial aggregation:

1. per group: the count and a streaming quantile sketch (``percentile_approx``)
   that gives two values a <= b around the wanted rank;
2. only for groups so large that more than LIST_VALUES values may lie between a
   and b: a sketch of those values alone gives a narrower bracket, as often as needed;
3. per group and p: how many values lie below a and how many equal a or b, the
   values strictly between them (LIST_VALUES at most), and the nearest
   value on either side, since the wanted ranks may lie one beyond the bracket.

The wanted order statistics are then picked from those counts and the short
sorted list. If a bracket ever missed its rank the job fails rather than
return an inexact value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plume.operators.joins import BROADCAST_MAX_RUNS
from plume.session import materialize

# The sketch misses a rank by at most n / ACCURACY; a bracket reaches BRACKET times as far
# to either side, so it holds about 2 n BRACKET / ACCURACY values.
ACCURACY = 10_000
BRACKET = 3.0
# Parts in which the values of a group meet its brackets, so that no task needs the whole group.
PARTS = 8
# Values of one group that a single row may list.
LIST_VALUES = 100_000
# Equal steps into which narrowing cuts the values of a bracket.
STEPS = 1_000


def _with_brackets(v: DataFrame, brackets: DataFrame, groups: list[str], group_bound: int | None) -> DataFrame:
    """Values with the brackets of their group.

    The brackets are broadcast when ``group_bound`` proves them few, so that the values stay where they are. Else,
    joined on group and part, rows are not yet gathered by group: an aggregation
    after it combines them in every task first and shuffles the results only.
    """
    if group_bound is not None and group_bound <= BROADCAST_MAX_RUNS:
        return v.join(F.broadcast(brackets), groups)
    parts = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))
    return v.withColumn("_part", F.spark_partition_id() % PARTS).join(
        brackets.withColumn("_part", parts), [*groups, "_part"])


def _narrowed(v: DataFrame, brackets: DataFrame, groups: list[str], probs: list[float],
              group_bound: int | None) -> DataFrame:
    """The brackets cut down to a few of the STEPS equal parts of the values that lie inside them."""
    x = F.col("_v")
    grid = F.lit([j / STEPS for j in range(STEPS + 1)])
    aggs = [F.first("_n").alias("_n")]
    for i in range(len(probs)):
        a, b = F.col("_a")[i], F.col("_b")[i]
        inside = (x > a) & (x < b)
        aggs += [F.first(a).alias(f"_a{i}"), F.first(b).alias(f"_b{i}"), F.count_if(x <= a).alias(f"_upto{i}"),
                 F.count_if(inside).alias(f"_inside{i}"),
                 F.percentile_approx(F.when(inside, x), grid, ACCURACY).alias(f"_grid{i}")]
    found = _with_brackets(v, brackets, groups, group_bound).groupBy(*groups).agg(*aggs)
    lows, highs = [], []
    for i, p in enumerate(probs):
        rank = (F.col("_n") - 1) * F.lit(p) - F.col(f"_upto{i}")
        # a rank and a step more on either side than the sketch can be wrong
        low = F.floor(F.try_divide(rank - 1, F.col(f"_inside{i}")) * STEPS).cast("int") - 1
        high = F.ceil(F.try_divide(rank + 2, F.col(f"_inside{i}")) * STEPS).cast("int") + 1
        grid_i = F.col(f"_grid{i}")
        lows.append(F.coalesce(F.when(low.between(0, STEPS), F.get(grid_i, low)), f"_a{i}"))
        highs.append(F.coalesce(F.when(high.between(0, STEPS), F.get(grid_i, high)), f"_b{i}"))
    # a bracket spans 4 steps, the ranks added on either side, and the error of the sketch
    most = F.greatest(F.lit(0), *[F.col(f"_inside{i}") for i in range(len(probs))])
    return found.select(*groups, "_n", F.array(*lows).alias("_a"), F.array(*highs).alias("_b"),
                        F.ceil(most * (5 / STEPS) + 4).alias("_between"))


def _brackets(v: DataFrame, groups: list[str], probs: list[float], list_values: int,
              group_bound: int | None = None) -> DataFrame:
    """Per group its size and, for each of ``probs``, two values around the wanted rank.

    At most ``list_values`` values lie between the two, as long as that is above 10.
    """
    margin = BRACKET / ACCURACY
    lows = F.lit([max(0.0, p - margin) for p in probs])
    highs = F.lit([min(1.0, p + margin) for p in probs])
    found = materialize(v.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("_n"), F.percentile_approx("_v", lows, ACCURACY).alias("_a"),
        F.percentile_approx("_v", highs, ACCURACY).alias("_b"))
        .withColumn("_between", F.ceil(F.col("_n") * (2 * (BRACKET + 1) / ACCURACY))))
    while not (wide := found.where(F.col("_between") > list_values)).isEmpty():
        found = found.where(F.col("_between") <= list_values).unionByName(
            materialize(_narrowed(v, wide, groups, probs, group_bound)))
    return found.drop("_between")


def exact_quantiles(df: DataFrame, groups: list[str], value, probs: list[float], names: list[str],
                    list_values: int | None = None, group_bound: int | None = None) -> DataFrame:
    """One row per group with a non-null value: the linear-interpolated quantiles ``names``.

    No row lists more than ``list_values`` values of its group (LIST_VALUES by default).
    ``group_bound`` is an upper bound on the number of groups, if one is known.
    """
    if not groups:
        keyed = df.withColumn("_all_rows", F.lit(0))
        return exact_quantiles(keyed, ["_all_rows"], value, probs, names, list_values).drop("_all_rows")
    v = df.select(*groups, (F.col(value) if isinstance(value, str) else value).cast("double").alias("_v"))
    v = v.where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    d = _with_brackets(v, _brackets(v, groups, probs, list_values or LIST_VALUES, group_bound), groups, group_bound)
    aggs = [F.first("_n").alias("_n")]
    x = F.col("_v")
    for i in range(len(probs)):
        a, b = F.col("_a")[i], F.col("_b")[i]
        aggs += [F.first(a).alias(f"_a{i}"), F.first(b).alias(f"_b{i}"),
                 F.count_if(x < a).alias(f"_below{i}"), F.count_if(x == a).alias(f"_eqa{i}"),
                 F.count_if((x == b) & (a < b)).alias(f"_eqb{i}"),
                 F.max(F.when(x < a, x)).alias(f"_before{i}"), F.min(F.when(x > b, x)).alias(f"_after{i}"),
                 F.collect_list(F.when((x > a) & (x < b), x)).alias(f"_mid{i}")]
    found = d.groupBy(*groups).agg(*aggs)
    found = found.withColumns({f"_mid{i}": F.array_sort(f"_mid{i}") for i in range(len(probs))})
    out = [F.col(g) for g in groups]
    n = F.col("_n")
    for i, (p, name) in enumerate(zip(probs, names)):
        below, eqa, eqb, mid = (F.col(f"_{part}{i}") for part in ("below", "eqa", "eqb", "mid"))

        def at(k, i=i, below=below, eqa=eqa, eqb=eqb, mid=mid):
            j = k - below
            inside = j - eqa
            beyond = inside - F.size(mid) - eqb
            return (F.when(j == -1, F.col(f"_before{i}"))
                    .when((j >= 0) & (inside < 0), F.col(f"_a{i}"))
                    .when((inside >= 0) & (inside < F.size(mid)), F.try_element_at(mid, (inside + 1).cast("int")))
                    .when((inside >= F.size(mid)) & (beyond < 0), F.col(f"_b{i}"))
                    .when(beyond == 0, F.col(f"_after{i}"))
                    .otherwise(F.raise_error(F.lit("quantile bracket missed its rank"))))
        h = (n - 1).cast("double") * F.lit(p)
        lo, hi = F.floor(h).cast("long"), F.ceil(h).cast("long")
        v_lo, v_hi = at(lo), at(hi)
        out.append((v_lo + (h - lo) * (v_hi - v_lo)).alias(name))
    return found.select(*out)
