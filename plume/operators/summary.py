"""Per-run summary features and the run table.

Every usable run is reduced to eighteen numbers: thrust and flow statistics
over the samples where the valve is commanded open, valve pulse count and
durations, duty cycle, duration and anomaly duration. All are aggregations on
``uid`` with partial (map-side) aggregation; the pulse features need one
ordered pass, done per (run, position block) so that no task holds a whole run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plume.functions import SAMPLE_RATE_HZ
from plume.operators.quantiles import exact_quantiles
from plume.operators.series import UNBOUNDED, block_size, carry_neighbours, row_index

CHANNELS = ("thrust", "mfr")
ACTIVE_COLUMNS = [f"{c}_{s}" for c in CHANNELS for s in ("mean", "std", "min", "max", "median")]
PULSE_COLUMNS = ["on_time_test", "pulses_count", "avg_pulse_duration", "max_pulse_duration",
                 "min_pulse_duration", "duty_cycle"]
TIMING_COLUMNS = ["duration", "anomaly_duration"]
SUMMARY_COLUMNS = [*ACTIVE_COLUMNS, *PULSE_COLUMNS, *TIMING_COLUMNS]


def _active_aggs():
    on = F.col("ton") == 1
    out = []
    for c in CHANNELS:
        v = F.when(on, F.col(c))
        out += [F.avg(v).alias(f"{c}_mean"), F.stddev_samp(v).alias(f"{c}_std"),
                F.min(v).alias(f"{c}_min"), F.max(v).alias(f"{c}_max")]
    return out


def active_medians(clean: DataFrame, run_bound: int | None = None) -> DataFrame:
    """Exact median of thrust and mfr over each run's ON rows (see :mod:`quantiles`)."""
    long = clean.where(F.col("ton") == 1).select("uid", F.explode(F.array(*[
        F.struct(F.lit(c).alias("channel"), F.col(c).cast("double").alias("v")) for c in CHANNELS
    ])).alias("_c")).select("uid", "_c.channel", "_c.v")
    bound = None if run_bound is None else len(CHANNELS) * run_bound
    q = exact_quantiles(long, ["uid", "channel"], "v", [0.5], ["median"], group_bound=bound)
    return q.groupBy("uid").agg(*[
        F.max(F.when(F.col("channel") == c, F.col("median"))).alias(f"{c}_median") for c in CHANNELS])


def _with_medians(stats: DataFrame, clean: DataFrame, run_bound: int | None = None) -> DataFrame:
    return stats.join(active_medians(clean, run_bound), "uid", "left")


def _timing_aggs(hz: float):
    return [(F.max("timestamp") - F.min("timestamp")).alias("duration"),
            (F.count_if(F.col("anomaly_code") > 0) / F.lit(hz)).alias("anomaly_duration")]


def _pulse_aggs(hz: float):
    on_rows = F.count_if(F.col("ton") == 1)
    dur = F.when(F.col("_start") & (F.col("_dur") > 0), F.col("_dur") / F.lit(hz))
    return [(on_rows / F.lit(hz)).alias("on_time_test"),
            F.count_if(F.col("_step")).cast("long").alias("pulses_count"),
            F.avg(dur).alias("avg_pulse_duration"), F.max(dur).alias("max_pulse_duration"),
            F.min(dur).alias("min_pulse_duration"),
            (on_rows / F.count(F.lit(1))).alias("duty_cycle")]


def pulse_rows(clean: DataFrame, block: int | None = None) -> DataFrame:
    """Mark pulse starts, 0-to-1 steps and each start's duration in positions.

    A pulse starts at a 0-to-1 step or at an ON first row and ends at the next
    OFF row, or at the run's last row if still ON. Rows of one run are
    windowed per block of positions; what a block needs from its neighbours
    (the previous row's command, the next OFF row) comes from a table with
    one row per (run, block).
    """
    d = clean.withColumn("_blk", F.floor(F.col("pos") / F.lit(block_size(block))).cast("long"))
    w = Window.partitionBy("uid", "_blk").orderBy("pos")
    off_pos = F.when(F.col("ton") != 1, F.col("pos"))
    next_off = F.expr("lead(_off) IGNORE NULLS OVER (PARTITION BY uid, _blk ORDER BY pos)")
    d = (d.withColumn("_off", off_pos)
         .withColumn("_prev_in", F.lag("ton", 1).over(w))
         .withColumn("_next_off_in", next_off))
    blocks = d.groupBy("uid", "_blk").agg(
        F.max_by("ton", "pos").alias("_last_ton"), F.min("_off").alias("_first_off"),
        F.max("pos").alias("_last_pos"))
    by_run = Window.partitionBy("uid").orderBy("_blk")
    blocks = blocks.select(
        "uid", "_blk",
        F.lag("_last_ton", 1).over(by_run).alias("_prev_blk_ton"),
        F.last("_first_off", ignorenulls=True).over(
            Window.partitionBy("uid").orderBy(F.col("_blk").desc()).rowsBetween(UNBOUNDED, -1)
        ).alias("_next_off_blk"),
        F.max("_last_pos").over(Window.partitionBy("uid")).alias("_run_last_pos"))
    d = d.join(blocks, ["uid", "_blk"])
    prev = F.coalesce(F.col("_prev_in"), F.col("_prev_blk_ton"))
    on = F.col("ton") == 1
    end = F.coalesce(F.col("_next_off_in"), F.col("_next_off_blk"), F.col("_run_last_pos"))
    return (d.withColumn("_prev", prev)
            .withColumn("_start", on & (F.col("_prev").isNull() | (F.col("_prev") != 1)))
            .withColumn("_step", on & (F.col("_prev") == 0))
            .withColumn("_dur", F.when(F.col("_start"), end - F.col("pos")))
            .drop("_blk", "_off", "_prev_in", "_next_off_in", "_prev_blk_ton", "_next_off_blk",
                  "_run_last_pos", "_prev"))


def pulse_table(clean: DataFrame, hz: float = SAMPLE_RATE_HZ) -> DataFrame:
    """Every valve pulse of every run, numbered from 1, with its length, impulse, propellant and peak thrust.

    Thrust follows the valve late, so a pulse owns all rows up to the next start. Pulses
    without length (the valve opens on a run's last row) are left out.
    """
    marked = pulse_rows(clean).withColumn("start_at", F.when(F.col("_start"), F.col("pos")))
    owned = carry_neighbours(marked, ["uid"], ["start_at"]).withColumn("owner", F.coalesce("start_at", "_start_at_prev"))
    pulses = owned.where(F.col("owner").isNotNull()).groupBy("uid", "owner").agg(
        F.max(F.when(F.col("_start"), F.col("timestamp"))).alias("start"),
        (F.max("_dur") / F.lit(hz)).alias("duration"),
        (F.sum("thrust") / F.lit(hz)).alias("impulse"), (F.sum("mfr") / F.lit(hz)).alias("propellant"),
        F.max("thrust").alias("peak_thrust"))
    numbered = row_index(pulses.where(F.col("duration") > 0), ["uid"], "owner", name="before")
    return numbered.select("uid", (F.col("before") + 1).cast("long").alias("pulse"),
                           "start", "duration", "impulse", "propellant", "peak_thrust")


def active_stats(clean: DataFrame) -> DataFrame:
    """Thrust and mfr mean, sample std, min, max and exact median over ON rows, per run."""
    return _with_medians(clean.groupBy("uid").agg(*_active_aggs()), clean).select("uid", *ACTIVE_COLUMNS)


def pulse_stats(clean: DataFrame, hz: float = SAMPLE_RATE_HZ) -> DataFrame:
    """On time, duty cycle, pulse count and pulse durations per run."""
    return pulse_rows(clean).groupBy("uid").agg(*_pulse_aggs(hz)).select("uid", *PULSE_COLUMNS)


def run_timing(clean: DataFrame, hz: float = SAMPLE_RATE_HZ) -> DataFrame:
    """Run duration (timestamp range) and anomaly duration (coded rows / hz) per run."""
    return clean.groupBy("uid").agg(*_timing_aggs(hz)).select("uid", *TIMING_COLUMNS)


def run_summary(clean: DataFrame, usable: DataFrame | None = None,
                hz: float = SAMPLE_RATE_HZ, run_bound: int | None = None) -> DataFrame:
    """The eighteen summary features of every usable run in one aggregation.

    ``usable`` (uids) adds a row for a usable run without any clean row, with
    null statistics, zero pulses and zero on / anomaly time.
    """
    out = _with_medians(pulse_rows(clean).groupBy("uid")
                        .agg(*_active_aggs(), *_pulse_aggs(hz), *_timing_aggs(hz)), clean, run_bound)
    out = out.select("uid", *SUMMARY_COLUMNS)
    if usable is not None:
        out = usable.select("uid").join(out, "uid", "left").select(
            "uid", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) if c in ("on_time_test", "anomaly_duration")
                     else F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) if c == "pulses_count"
                     else F.col(c) for c in SUMMARY_COLUMNS])
    return out


def require_unique_uid(df: DataFrame, what: str) -> DataFrame:
    """Pass rows through, failing the job if some uid appears twice."""
    repeated = F.count(F.lit(1)).over(Window.partitionBy("uid")) > 1
    guard = F.when(repeated, F.raise_error(F.lit(f"{what}: a uid appears more than once")))
    return df.withColumn("_guard", guard).where(F.col("_guard").isNull()).drop("_guard")


def run_table(clean_register: DataFrame, summary: DataFrame) -> DataFrame:
    """The cleaned register joined with the run summaries: one row per uid on both sides."""
    left = require_unique_uid(clean_register, "cleaned register")
    right = require_unique_uid(summary, "run summaries")
    return left.join(right, "uid").select(*clean_register.columns, *SUMMARY_COLUMNS)


def thrust_by_pressure(table: DataFrame) -> DataFrame:
    """Mean thrust, flow, pulses, duty cycle and pulse duration per split and pressure."""
    return table.groupBy("split", "test_pressure").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("thrust_mean").alias("mean_thrust"), F.avg("mfr_mean").alias("mean_mfr"),
        F.avg("pulses_count").alias("mean_pulses"), F.avg("duty_cycle").alias("mean_duty_cycle"),
        F.avg("avg_pulse_duration").alias("mean_pulse_duration"))
