"""Thrust that commands and pressure call for, and anomalies told by deviation from it.

The model sees the valve commands of the last samples and the inlet pressure only. No
earlier thrust or flow enters it, so a fault in a run cannot hide in its own prediction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plume.functions import code_value
from plume.operators import cleaning, models
from plume.operators.features import complete_rows, malformed_runs
from plume.operators.joins import attach, attach_single_row, join_single_rows
from plume.operators.series import with_lags
from plume.session import materialize
from plume.sources.tables import distinct_runs, ordinal

# Earlier commands that the model sees, besides the sample's own.
COMMANDS_BACK = 10
COMMANDS = [f"ton_lag{j}" for j in range(COMMANDS_BACK + 1)]
INPUTS = [*COMMANDS, "pressure", *[f"{c}_pressure" for c in COMMANDS]]

# Tolerated shares of normal samples that raise an alarm, in thousandths.
FALSE_ALARMS = (1, 10, 50, 100)


def command_inputs(read: DataFrame, runs: DataFrame, samples: DataFrame, run_bound: int | None = None) -> DataFrame:
    """Samples with the model's INPUTS, where none of them is missing; runs with an overlong line are left out."""
    read = read.join(malformed_runs(samples), "uid", "left_anti")
    pressure = distinct_runs(runs).select("uid", F.col("test_pressure").cast("double").alias("pressure"))
    d = with_lags(read, ["uid"], "pos", {"ton": list(range(1, COMMANDS_BACK + 1))}, index=None, total=None)
    d = attach(d.withColumn("ton_lag0", F.col("ton")), pressure, "uid", run_bound=run_bound)
    d = d.select("uid", "pos", "split", "thrust", "mfr", "anomaly_code", "pressure",
                 *[F.col(c).cast("double").alias(c) for c in COMMANDS])
    d = d.withColumns({f"{c}_pressure": F.col(c) * F.col("pressure") for c in COMMANDS})
    return complete_rows(d.withColumn("label", F.lit(0.0)), features=INPUTS).drop("label")


def expected_thrust(read: DataFrame, runs: DataFrame, samples: DataFrame, run_bound: int | None = None) -> DataFrame:
    """Every sample with complete inputs: uid, pos, split, thrust, mfr, anomaly_code and ``expected``.

    A ridge model is fitted on the training samples whose thrust and flow are physically possible.
    """
    rows = materialize(command_inputs(read, runs, samples, run_bound))
    train = cleaning.filter_physical_range(rows.where("split = 'train'")).withColumn("label", F.col("thrust"))
    model = models.fit_ridge(train, features=INPUTS)
    return rows.select("uid", "pos", "split", "thrust", "mfr", "anomaly_code",
                       model.linear.prediction().alias("expected"))


def anomaly_detection(expected: DataFrame, false_alarms=FALSE_ALARMS) -> DataFrame:
    """How well deviation from the expected thrust tells anomalous test samples from normal ones.

    One row per tolerated false-alarm rate: the lowest threshold that keeps to it, recall and
    precision of the alarms above it, and the area under the ROC curve (the same in every row).
    A ratio without a divisor is null; without normal samples all figures are.
    """
    test = cleaning.filter_physical_range(expected.where("split = 'test'"))
    rows = materialize(test.select("uid", "pos", F.abs(F.col("thrust") - F.col("expected")).alias("score"),
                                   (code_value("anomaly_code") != 0).alias("anomalous")))
    order = ["score", "uid", "pos"]  # the keys part equal scores between tasks
    by_score = ordinal(rows, order, "rank").groupBy("score").agg(
        F.avg("rank").alias("rank"), F.count_if("anomalous").alias("n"))
    sizes = join_single_rows(
        rows.agg(F.count_if(~F.col("anomalous")).alias("normal"), F.count_if("anomalous").alias("faulty")),
        by_score.agg(F.sum(F.col("rank") * F.col("n")).alias("ranks")))
    above = F.col("ranks") - F.col("faulty") * (F.col("faulty") + 1) / 2
    levels = materialize(sizes.select(
        "normal", "faulty", F.try_divide(above, F.col("normal").cast("double") * F.col("faulty")).alias("auc"),
        F.explode(F.lit(list(false_alarms))).alias("level"))
        .withColumn("rank", F.expr("normal - normal * level div 1000")))
    limits = materialize(ordinal(rows.where(~F.col("anomalous")), order, "rank").join(F.broadcast(levels), "rank")
                         .select("level", F.col("score").alias("threshold")))
    # a handful of thresholds, so each sample carries them all
    every = limits.agg(F.collect_list(F.struct("level", "threshold")).alias("limits"))
    alarms = (attach_single_row(rows, every)
              .select("anomalous", F.explode(F.filter("limits", lambda x: x["threshold"] < F.col("score"))).alias("x"))
              .groupBy("x.level").agg(F.count(F.lit(1)).alias("alarms"), F.count_if("anomalous").alias("found")))
    found = F.when(F.col("threshold").isNotNull(), F.coalesce("found", F.lit(0)))
    return levels.join(limits, "level", "left").join(alarms, "level", "left").select(
        (F.col("level") / 1000).alias("false_alarm_rate"), "threshold", F.try_divide(found, F.col("faulty")).alias("recall"),
        F.try_divide(found, F.col("alarms")).alias("precision"), "auc")
