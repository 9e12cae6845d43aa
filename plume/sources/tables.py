"""Input tables: the run register, the sample lines and the series file listing.

The three tables are stored as Parquet files named after the table in one
folder. Readers here give them their declared meaning: metadata order for the
register, explicit run key / line position / split for the samples, and the
audit that decides which runs are usable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plume.functions import nan_to_null, split_of
from plume.operators.joins import attach
from plume.session import materialize

RUNS_TABLE = "firing_runs"
SAMPLES_TABLE = "sensor_samples"
FILES_TABLE = "series_files"

# The fourteen register columns, in register order.
REGISTER_COLUMNS = [
    "uid", "filename", "test_id", "sn", "test_pressure", "test_mode", "vl1", "vl2", "vl3",
    "anomalous", "anomaly_code", "cumulated_throughput", "cumulated_on_time", "cumulated_pulses",
]

# Columns of a sample line after its run key and position.
SAMPLE_COLUMNS = ["time_s", "time_text", "ton", "thrust", "mfr", "vl", "anomaly_code"]


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def load_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The register, the sample lines and the file listing of a data folder."""
    return (load_table(spark, data_dir, RUNS_TABLE), load_table(spark, data_dir, SAMPLES_TABLE),
            load_table(spark, data_dir, FILES_TABLE))


def ordinal(df: DataFrame, order_cols: list[str], name: str = "ordinal") -> DataFrame:
    """1-based rank of every row in a global order, computed without a single-partition window.

    The frame is range-partitioned, sorted and stored with each row's partition and
    place in it; a table of one row per partition turns counts into offsets. Counts and rows
    come from the same stored table, since a second sort may cut the partitions elsewhere.
    """
    sorted_df = materialize(df.orderBy(*order_cols)
                            .withColumn("_pid", F.spark_partition_id())
                            .withColumn("_mid", F.monotonically_increasing_id()))
    per_part = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_part.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    # One row per partition: a bounded broadcast.
    return (sorted_df.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_off") + local + 1)
            .drop("_pid", "_mid", "_off"))


def distinct_runs(runs: DataFrame) -> DataFrame:
    """The register with exact copies counted once (copies share their uid)."""
    return runs.dropDuplicates(["uid"])


def read_runs(runs: DataFrame) -> DataFrame:
    """Every register line, unchanged, plus ``run_ord``: the dense rank of uid from 1.

    Exact copies share their rank, so ordering by ``run_ord`` is metadata order.
    """
    ranks = ordinal(runs.select("uid").distinct(), ["uid"], "run_ord")
    return runs.select(*REGISTER_COLUMNS).join(ranks, "uid").select(*REGISTER_COLUMNS, "run_ord")


def registered_units(runs: DataFrame) -> DataFrame:
    """One row per registered run: uid, sn and split."""
    return distinct_runs(runs).select("uid", "sn", split_of("sn").alias("split"))


def assign_split(runs: DataFrame) -> DataFrame:
    """uid, sn and split ('train' for units 1-12, else 'test') per distinct run."""
    return registered_units(runs)


def read_samples(samples: DataFrame, runs: DataFrame, run_bound: int | None = None) -> DataFrame:
    """Sample lines of registered runs, bad lines left out, NaN read as null, with split."""
    good = samples.where(F.col("bad_line").isNull()).select("uid", "pos", *SAMPLE_COLUMNS)
    units = registered_units(runs).select("uid", "split")
    out = attach(good, units, "uid", run_bound=run_bound)
    return out.select(
        "uid", "pos", "split", "time_s", "time_text", "ton",
        nan_to_null("thrust").alias("thrust"), nan_to_null("mfr").alias("mfr"),
        "vl", "anomaly_code")


def list_run_files(files: DataFrame) -> DataFrame:
    """Series files of the split folders (names ending exactly in '.csv'), sorted by path."""
    csv = files.where(F.col("path").endswith(".csv")).select(
        "path",
        F.substring_index("path", "/", 1).alias("folder"),
        F.expr("substr(path, instr(path, '/') + 1)").alias("name"),
        "size_bytes")
    return ordinal(csv, ["path"]).select("ordinal", "path", "folder", "name", "size_bytes")


# Number of comma-separated fields above which a bad line fails its run.
MAX_FIELDS = 6
AUDIT_STATUSES = ["ok", "missing", "empty", "malformed"]


def expected_files(runs: DataFrame) -> DataFrame:
    """uid, filename, split and expected_path of every registered run's series file."""
    reg = distinct_runs(runs).select("uid", "filename", split_of("sn").alias("split"))
    return reg.withColumn("expected_path", F.concat_ws("/", "split", "filename"))


def ingest_audit(runs: DataFrame, files: DataFrame, samples: DataFrame) -> DataFrame:
    """Classify every registered run's series file as ok, missing, empty or malformed."""
    reg = expected_files(runs)
    listed = files.select(F.col("path").alias("expected_path")).distinct().withColumn("_listed", F.lit(True))
    line_stats = samples.groupBy("uid").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count("bad_line").alias("n_bad_lines"),
        F.max(F.size(F.split(F.coalesce("bad_line", F.lit("")), ",")) > MAX_FIELDS).alias("_long"))
    # The listing may hold many more files than runs, so the planner chooses the join.
    out = reg.join(listed, "expected_path", "left").join(line_stats, "uid", "left")
    n_lines = F.coalesce("n_lines", F.lit(0)).cast("long")
    status = (F.when(F.col("_listed").isNull(), "missing")
              .when(n_lines == 0, "empty")
              .when(F.coalesce("_long", F.lit(False)), "malformed")
              .otherwise("ok"))
    return out.select("uid", "filename", "split", "expected_path", n_lines.alias("n_lines"),
                      F.coalesce("n_bad_lines", F.lit(0)).cast("long").alias("n_bad_lines"),
                      status.alias("status"))


def audit_counts(audit: DataFrame) -> DataFrame:
    """Number of runs per audit status, 0 for a status that no run has."""
    counts = [F.struct(F.lit(s).alias("status"), F.count_if(F.col("status") == s).alias("runs")) for s in AUDIT_STATUSES]
    return audit.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def usable_runs(audit: DataFrame) -> DataFrame:
    """uids of the runs that passed the audit."""
    return audit.where(F.col("status") == "ok").select("uid")
