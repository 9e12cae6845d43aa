"""The life of each thruster unit: what it used before every run, and how much it wore."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plume.functions import SAMPLE_RATE_HZ
from plume.sources.tables import distinct_runs

UNITS = (1, 24)
TARGETS = ("thrust_mean", "mfr_mean")
MG_PER_KG = 1e6
SECONDS_PER_HOUR = 3600.0
# Pressure and throughput count as dependent when this share of their joint spread is left or less.
DEPENDENT = 1e-10


def unit_usage_history(runs: DataFrame, clean: DataFrame, pulses: DataFrame, hz: float = SAMPLE_RATE_HZ) -> DataFrame:
    """Propellant (kg), firing time (h) and pulses of each unit before every registered run.

    ``pulses`` holds on_time_test and pulses_count per run. Measured values add up the unit's
    earlier runs by uid; runs without clean rows add nothing and are counted in runs_missing.
    The register's own history stands beside them as it was stored.
    """
    flow = clean.groupBy("uid").agg((F.coalesce(F.sum("mfr"), F.lit(0.0)) / F.lit(hz)).alias("propellant"))
    own = flow.join(pulses.select("uid", "on_time_test", "pulses_count"), "uid")
    registered = distinct_runs(runs).where(F.col("sn").between(*UNITS)).join(own, "uid", "left")
    # One row per run: a unit's window is as long as its list of runs.
    earlier = Window.partitionBy("sn").orderBy("uid").rowsBetween(Window.unboundedPreceding, -1)

    def before(value, kind: str):
        return F.coalesce(F.sum(value).over(earlier), F.lit(0)).cast(kind)
    return registered.select(
        "uid", F.col("sn").cast("long").alias("sn"),
        (before("propellant", "double") / MG_PER_KG).alias("measured_throughput"),
        (before("on_time_test", "double") / SECONDS_PER_HOUR).alias("measured_on_time"),
        before("pulses_count", "long").alias("measured_pulses"),
        before(F.col("propellant").isNull().cast("long"), "long").alias("runs_missing"),
        *[F.col(f"cumulated_{c}").cast("double").alias(f"register_{c}") for c in ("throughput", "on_time", "pulses")])


def unit_degradation(table: DataFrame) -> DataFrame:
    """Thrust and flow lost over each unit's life, with the effect of inlet pressure taken out.

    Fits target = intercept + pressure_slope x test_pressure + wear_slope x cumulated_throughput
    by least squares on the unit's runs. decline compares the fit at the greatest and the least
    throughput, both at mean pressure. Fits that the runs do not determine are null.
    """
    targets = F.explode(F.array(*[F.struct(F.lit(t).alias("target"), F.col(t).alias("y")) for t in TARGETS]))
    rows = (table.where(F.col("sn").between(*UNITS)).select("sn", "test_pressure", "cumulated_throughput", targets.alias("t"))
            .select("sn", "t.*", *[F.when(F.col("t.y").isNotNull(), F.col(c)).alias(x)
                                   for x, c in (("p", "test_pressure"), ("w", "cumulated_throughput"))]))
    m = rows.groupBy("sn", "target").agg(
        F.count("y").alias("n"), F.avg("y").alias("y0"), F.avg("p").alias("p0"), F.avg("w").alias("w0"),
        F.min("w").alias("w_min"), F.max("w").alias("w_max"),
        F.var_pop("p").alias("pp"), F.var_pop("w").alias("ww"), F.covar_pop("p", "w").alias("pw"),
        F.covar_pop("p", "y").alias("py"), F.covar_pop("w", "y").alias("wy"))
    left = F.col("pp") * F.col("ww") - F.col("pw") * F.col("pw")
    fitted = (F.col("n") >= 3) & (left > DEPENDENT * F.col("pp") * F.col("ww"))
    m = m.withColumns({
        "pressure_slope": F.when(fitted, (F.col("py") * F.col("ww") - F.col("wy") * F.col("pw")) / left),
        "wear_slope": F.when(fitted, (F.col("wy") * F.col("pp") - F.col("py") * F.col("pw")) / left)})

    def level(throughput: str):
        return F.col("y0") + F.col("wear_slope") * (F.col(throughput) - F.col("w0"))
    return m.select(
        F.col("sn").cast("long").alias("sn"), "target", "n",
        (F.col("y0") - F.col("pressure_slope") * F.col("p0") - F.col("wear_slope") * F.col("w0")).alias("intercept"),
        "pressure_slope", "wear_slope",
        F.when(level("w_min") != 0, 1 - level("w_max") / level("w_min")).alias("decline"))
