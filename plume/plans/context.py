"""Shared stages of the jobs over one data folder.

A :class:`Stages` object reads the three input tables once and builds each
stage (read, audit, clean, summarise, ...) lazily the first time a job asks
for it, so a job that needs only the register never touches the samples.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from plume.operators import cleaning, features, models, response, selection, summary
from plume.operators import quantiles, series
from plume.operators.joins import run_bound_of
from plume.session import materialize
from plume.sources import tables


def input_signature(spark: SparkSession, data_dir: str) -> tuple:
    """Length and modification time of every input table file (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    sig = []
    for name in (tables.RUNS_TABLE, tables.SAMPLES_TABLE, tables.FILES_TABLE):
        path = jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(conf)
        summary_ = fs.getContentSummary(path)
        status = fs.getFileStatus(path)
        sig.append((name, summary_.getLength(), summary_.getFileCount(), status.getModificationTime()))
    return tuple(sig)


_SHARED: dict = {}


def shared_stages(spark: SparkSession, data_dir: str) -> "Stages":
    """The stages of a data folder, shared by the jobs of one session.

    Reused only while the input files are unchanged (same lengths and
    modification times) and the block size is the same, so a job never sees
    stages of older inputs.
    """
    key = (id(spark), data_dir.rstrip("/"), input_signature(spark, data_dir), series.block_size(),
           quantiles.ACCURACY)
    st = _SHARED.get(key)
    if st is None:
        st = _SHARED[key] = Stages(spark, data_dir)
    return st


def forget_stages() -> None:
    """Let the next job of this session build its stages anew."""
    _SHARED.clear()


class Stages:
    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.runs, self.samples, self.files = tables.load_inputs(spark, data_dir)

    @cached_property
    def run_bound(self) -> int:
        """Register line count: bounds every per-run table (one cheap action)."""
        return run_bound_of(self.runs)

    @cached_property
    def read(self) -> DataFrame:
        return tables.read_samples(self.samples, self.runs, run_bound=self.run_bound)

    @cached_property
    def audit(self) -> DataFrame:
        # One row per registered run, used by several stages: stored once.
        return materialize(tables.ingest_audit(self.runs, self.files, self.samples))

    @cached_property
    def usable(self) -> DataFrame:
        return tables.usable_runs(self.audit)

    @cached_property
    def counted_register(self) -> DataFrame:
        """The cleaned register with the copies removed and cells filled behind each run."""
        return materialize(cleaning.clean_runs_counted(self.runs))

    @cached_property
    def clean_register(self) -> DataFrame:
        return self.counted_register.drop(*cleaning.WORK_COLUMNS)

    @cached_property
    def counted_samples(self) -> DataFrame:
        """The cleaned samples with the copies removed and cells filled behind each line."""
        return materialize(cleaning.clean_samples_counted(self.read, self.audit, run_bound=self.run_bound))

    @cached_property
    def clean(self) -> DataFrame:
        return self.counted_samples.drop(*cleaning.WORK_COLUMNS)

    @cached_property
    def summary(self) -> DataFrame:
        return materialize(summary.run_summary(self.clean, usable=self.usable, run_bound=self.run_bound))

    @cached_property
    def run_table(self) -> DataFrame:
        return summary.run_table(self.clean_register, self.summary)

    @cached_property
    def timed(self) -> DataFrame:
        """Uncleaned sample lines with their normalised timestamp (the modelling path)."""
        return cleaning.normalize_time(self.read, run_bound=self.run_bound)

    # ------------------------------------------------------------ modelling

    @cached_property
    def expected(self) -> DataFrame:
        """Samples with the thrust that commands and pressure call for."""
        return response.expected_thrust(self.read, self.runs, self.samples, run_bound=self.run_bound)

    @cached_property
    def matrix(self) -> DataFrame:
        """Training matrix of both splits (lag 10, window 10), computed once per job."""
        return materialize(features.training_matrix(self.read, self.runs, self.samples,
                                                     run_bound=self.run_bound))

    def matrix_for(self, lag: int, window: int) -> DataFrame:
        """Training matrix for other look-back settings (the default one is stored once)."""
        if (lag, window) == (features.DEFAULT_LAG, features.DEFAULT_WINDOW):
            return self.matrix
        return features.training_matrix(self.read, self.runs, self.samples, lag=lag, window=window,
                                        run_bound=self.run_bound)

    @cached_property
    def train_rows(self) -> DataFrame:
        return features.complete_rows(self.matrix, "train")

    @cached_property
    def test_rows(self) -> DataFrame:
        return features.complete_rows(self.matrix, "test")

    @cached_property
    def scaling(self):
        return models.standardize(self.train_rows)

    @cached_property
    def selection(self):
        return selection.prepare(self.matrix)

    @cached_property
    def ridge(self):
        return models.fit_ridge(self.train_rows, 1.0, scaling=self.scaling)

    @cached_property
    def linear(self):
        return models.fit_linear(self.train_rows, scaling=self.scaling)

    @cached_property
    def forest(self):
        return models.fit_random_forest(self.train_rows)

    @cached_property
    def boosted(self):
        return models.fit_boosted_trees(self.train_rows)

    @cached_property
    def predictions(self) -> DataFrame:
        """Test predictions of the default models (ridge and boosted trees)."""
        return materialize(models.predict([self.ridge, self.boosted], self.test_rows))
