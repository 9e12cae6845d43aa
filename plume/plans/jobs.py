"""Jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame.

A data folder holds ``firing_runs.parquet`` (the run register),
``sensor_samples.parquet`` (sample lines of all series files) and
``series_files.parquet`` (the listing of the train/ and test/ folders).
"""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plume.operators import (cleaning, evaluation, explore, features, models, response, sampling, selection,
                             summary, tuning, units)
from plume.plans import pipelines
from plume.plans.context import shared_stages
from plume.session import materialize, work_path
from plume.sources import csv_folder, series_text, store, tables
from plume.streaming import run_summaries

logger = logging.getLogger(__name__)
# Files with an unusable header that a log names; series_text.unusable_files lists all.
LOGGED_FILES = 100
# Bytes of the micro-batches in which a stream works off the lines that are already there.
BACKLOG_BATCH = 4 << 30


# ------------------------------------------------------------ sources

def read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every register line with its metadata order ``run_ord``."""
    return tables.read_runs(shared_stages(spark, data_dir).runs)


def read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample lines of registered runs with run key, position and split."""
    return shared_stages(spark, data_dir).read


def list_run_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted listing of the series files, stray files left out."""
    return tables.list_run_files(shared_stages(spark, data_dir).files)


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable / missing / empty / malformed status of every registered run."""
    return shared_stages(spark, data_dir).audit


def ingest_audit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of registered runs per audit status."""
    return tables.audit_counts(shared_stages(spark, data_dir).audit)


def _log_unusable(lines: DataFrame) -> None:
    for row in series_text.unusable_files(lines).orderBy("path").limit(LOGGED_FILES).collect():
        logger.warning("%s is not read, since its header is %r", row.path, row.header)


def read_series_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample rows of series files that were delivered as text; files with an unusable header are logged."""
    lines = tables.load_table(spark, data_dir, "series_lines")
    _log_unusable(lines)
    return series_text.read_series_files(lines)


def load_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Sample rows with run settings from a folder of ``metadata.csv`` and one subfolder of series files per split.

    Files with an unusable header are logged and give no rows; missing metadata stops the job.
    """
    metadata = csv_folder.read_metadata(spark, folder)
    lines = csv_folder.read_lines(spark, folder)
    _log_unusable(lines)
    return csv_folder.with_run_settings(series_text.read_series_files(lines), metadata)


def ingest_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newly delivered series files: status, line counts and run summary of each; failures are logged by status."""
    report = materialize(pipelines.ingest_delivery(tables.load_table(spark, data_dir, "series_lines")))
    for row in report.where("status != 'ok'").groupBy("status").count().collect():
        logger.warning("%d delivered files are not used: %s", row["count"], row.status)
    return report


def assign_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train or test label of every registered run."""
    return tables.assign_split(shared_stages(spark, data_dir).runs)


# ------------------------------------------------------------ cleaning

def normalize_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample times in seconds (text times relative to the run's first line)."""
    return shared_stages(spark, data_dir).timed.select("uid", "pos", "timestamp")


def coerce_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample anomaly codes and vapour-lock flags as numbers."""
    return cleaning.coerce_codes(shared_stages(spark, data_dir).read).select("uid", "pos", "anomaly_code", "vl")


def cast_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The register with its declared column types."""
    return cleaning.cast_schema(shared_stages(spark, data_dir).runs)


def impute_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed register with missing cells filled by column type."""
    return cleaning.impute_by_type(cleaning.cast_schema(shared_stages(spark, data_dir).runs))


def interpolate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample thrust and mfr with gaps filled by linear interpolation."""
    return cleaning.interpolate_gaps(shared_stages(spark, data_dir).read).select("uid", "pos", "thrust", "mfr")


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample lines with repeated lines of a run removed."""
    return cleaning.drop_duplicate_rows(shared_stages(spark, data_dir).read)


def filter_physical_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample lines within the physical thrust and flow limits."""
    return cleaning.filter_physical_range(shared_stages(spark, data_dir).read).select("uid", "pos", "thrust", "mfr")


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interquartile fences and outlier counts per run and channel."""
    st = shared_stages(spark, data_dir)
    return cleaning.iqr_outliers(st.clean, run_bound=st.run_bound)


def _log_work(name: str, counted: DataFrame) -> None:
    work = cleaning.work_done(counted).first()
    logger.info("%s: %d copies removed, %d cells filled", name, work.n_copies, work.n_filled)


def clean_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned register, one row per run; copies removed and cells filled are logged."""
    st = shared_stages(spark, data_dir)
    _log_work("register", st.counted_register)
    return st.clean_register


def clean_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned sample lines of every usable run; copies removed and cells filled are logged."""
    st = shared_stages(spark, data_dir)
    _log_work("samples", st.counted_samples)
    return st.clean


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of the cleaning work on the register and the usable runs."""
    st = shared_stages(spark, data_dir)
    outliers = cleaning.iqr_outliers(st.clean, run_bound=st.run_bound)
    return cleaning.cleaning_report(st.runs, st.read, st.audit, st.clean, outliers, run_bound=st.run_bound)


# ------------------------------------------------------------ summaries

def active_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thrust and flow statistics over the ON samples of each run."""
    return summary.active_stats(shared_stages(spark, data_dir).clean)


def pulse_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valve pulse count, durations and duty cycle of each run."""
    return summary.pulse_stats(shared_stages(spark, data_dir).clean)


def run_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration and anomaly duration of each run."""
    return summary.run_timing(shared_stages(spark, data_dir).clean)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eighteen summary features of every usable run."""
    return shared_stages(spark, data_dir).summary


def run_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned register joined with the run summaries."""
    return shared_stages(spark, data_dir).run_table


def thrust_by_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean thrust, flow and pulse behaviour by split and inlet pressure."""
    return summary.thrust_by_pressure(shared_stages(spark, data_dir).run_table)


def pulse_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valve pulse with its length, impulse, propellant use and peak thrust."""
    return summary.pulse_table(shared_stages(spark, data_dir).clean)


def unit_usage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measured propellant use, firing time and pulses of each unit before every run."""
    st = shared_stages(spark, data_dir)
    return units.unit_usage_history(st.runs, st.clean, summary.pulse_stats(st.clean))


def unit_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thrust and flow lost over each unit's life at equal pressure."""
    return units.unit_degradation(shared_stages(spark, data_dir).run_table)


# ------------------------------------------------------------ features

def attach_run_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples with their run's pressure and ageing history."""
    st = shared_stages(spark, data_dir)
    return features.attach_run_context(st.timed, st.runs, run_bound=st.run_bound)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier thrust, command and flow values of every sample."""
    return features.lag_features(shared_stages(spark, data_dir).read)


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and spread of the ten thrust values before every sample."""
    return features.rolling_features(shared_stages(spark, data_dir).read)


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-step-ahead thrust prediction rows of both splits."""
    return shared_stages(spark, data_dir).matrix


def acceptance_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acceptance-test baselines of the test units on every run."""
    return features.acceptance_baseline(shared_stages(spark, data_dir).run_table)


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products of pressure and ageing with duty and pulse behaviour."""
    return features.interaction_features(shared_stages(spark, data_dir).run_table)


def ageing_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propellant use and pulses per firing hour."""
    return features.ageing_ratios(shared_stages(spark, data_dir).run_table)


def engineer_run_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run table with one-hot modes, acceptance baselines, interactions and ageing ratios."""
    return features.engineer_run_features(shared_stages(spark, data_dir).run_table)


def first_n_runs(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first n registered runs of each split."""
    return sampling.first_n_runs(shared_stages(spark, data_dir).runs, n)


def sample_rows(spark: SparkSession, data_dir: str, n: int = 500_000, seed: int = 42) -> DataFrame:
    """A repeatable uniform sample of n training feature rows."""
    st = shared_stages(spark, data_dir)
    return sampling.sample_rows(st.matrix.where(F.col("split") == "train"), n, seed)


def sample_fraction(spark: SparkSession, data_dir: str, ratio: float = 0.2, seed: int = 42) -> DataFrame:
    """An exact random share of the training feature rows, in key order."""
    st = shared_stages(spark, data_dir)
    return sampling.sample_fraction(st.matrix.where(F.col("split") == "train"), ratio, seed)


# ------------------------------------------------------------ exploration

def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of every numeric run-table column by split and overall."""
    return explore.summary_stats(shared_stages(spark, data_dir).run_table)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric run-table columns."""
    return explore.correlation_matrix(shared_stages(spark, data_dir).run_table)


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns ranked by their correlation with mean thrust."""
    return explore.target_correlations(shared_stages(spark, data_dir).run_table)


def data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, missing cells, repeated rows and negative targets of the run table."""
    return explore.data_quality(shared_stages(spark, data_dir).run_table)


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs in total and per split."""
    return explore.split_counts(shared_stages(spark, data_dir).run_table)


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histograms of mean thrust and mean flow."""
    return explore.histogram(shared_stages(spark, data_dir).run_table)


def pair_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joint histograms of thrust, flow, pressure and propellant use by split."""
    return explore.pair_histogram(shared_stages(spark, data_dir).run_table)


def grouped_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histograms per split and per anomaly flag."""
    return explore.grouped_histogram(shared_stages(spark, data_dir).run_table)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers by split, pressure and firing mode."""
    return explore.box_stats(shared_stages(spark, data_dir).run_table)


def aging_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear trends of the targets against the ageing measures."""
    return explore.aging_trends(shared_stages(spark, data_dir).run_table)


def qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal probability plot points of the targets."""
    return explore.qq_points(shared_stages(spark, data_dir).run_table)


def scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Targets against pressure and ageing measures per run."""
    return explore.scatter_points(shared_stages(spark, data_dir).run_table)


def degradation_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Targets against accumulated throughput for the first units of each split."""
    return explore.degradation_curves(shared_stages(spark, data_dir).run_table)


def anomaly_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal and anomalous runs per split."""
    return explore.anomaly_crosstab(shared_stages(spark, data_dir).run_table)


def anomalies_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomalous runs per unit."""
    return explore.anomalies_by_unit(shared_stages(spark, data_dir).run_table)


def top_anomaly_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent anomaly codes."""
    return explore.top_anomaly_codes(shared_stages(spark, data_dir).run_table)


# ------------------------------------------------------------ models

def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training mean and scale of every feature."""
    return models.scaling_table(spark, shared_stages(spark, data_dir).scaling)


def fit_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge coefficients in raw units with training scores."""
    return models.coefficient_table(spark, shared_stages(spark, data_dir).ridge)


def fit_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares coefficients in raw units with training scores."""
    return models.coefficient_table(spark, shared_stages(spark, data_dir).linear)


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest predictions on the complete test rows."""
    st = shared_stages(spark, data_dir)
    return st.forest.predict(st.test_rows)


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-tree predictions on the complete test rows."""
    st = shared_stages(spark, data_dir)
    return st.boosted.predict(st.test_rows)


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test predictions of ridge and boosted trees in one long table."""
    return shared_stages(spark, data_dir).predictions


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature ranking of the ridge, least-squares and forest models."""
    st = shared_stages(spark, data_dir)
    return models.feature_importance(spark, [st.ridge, st.linear, st.forest])


# ------------------------------------------------------------ evaluation

def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE, MAE and R squared per model."""
    return evaluation.regression_metrics(shared_stages(spark, data_dir).predictions)


def metrics_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge test scores per test unit."""
    st = shared_stages(spark, data_dir)
    return evaluation.metrics_by_unit(st.predictions, st.runs, "ridge", run_bound=st.run_bound)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models side by side by test error and fit time."""
    st = shared_stages(spark, data_dir)
    times = spark.createDataFrame([(m.name, m.fit_seconds) for m in (st.ridge, st.boosted)],
                                  "model string, training_time double")
    return evaluation.compare_models(st.predictions, times)


def compare_models_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model on every test unit."""
    st = shared_stages(spark, data_dir)
    return evaluation.compare_models_by_unit(st.predictions, st.runs, run_bound=st.run_bound)


def residual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of test residuals per model."""
    return evaluation.residual_summary(shared_stages(spark, data_dir).predictions)


def error_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and upper percentiles of the absolute test error per model."""
    return evaluation.error_percentiles(shared_stages(spark, data_dir).predictions)


def error_percentiles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact percentiles of the absolute test error with the number of rows behind them."""
    return evaluation.error_percentiles_exact(shared_stages(spark, data_dir).predictions)


def metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test scores of each model with bootstrap intervals over runs."""
    return evaluation.metric_intervals(shared_stages(spark, data_dir).predictions)


def error_by_valve_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of the ridge model by time since the valve last switched."""
    st = shared_stages(spark, data_dir)
    return evaluation.error_by_valve_phase(st.predictions, st.read)


def expected_thrust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measured thrust of every sample beside the thrust that commands and pressure call for."""
    return shared_stages(spark, data_dir).expected.select("uid", "pos", "split", "thrust", "expected")


def anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alarm thresholds on the deviation from expected thrust, and how many anomalies they reveal."""
    return response.anomaly_detection(shared_stages(spark, data_dir).expected)


def prediction_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled actual-versus-predicted points with a robust axis range."""
    return evaluation.prediction_scatter(shared_stages(spark, data_dir).predictions)


def example_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and predicted thrust over time for three test runs."""
    st = shared_stages(spark, data_dir)
    return evaluation.example_traces(st.predictions, st.timed)


# ------------------------------------------------------------ selection and tuning

def score_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge scores and information criteria with all features."""
    return selection.score_subset(spark, shared_stages(spark, data_dir).selection)


def f_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Univariate F statistic of every feature."""
    return selection.f_scores(spark, shared_stages(spark, data_dir).selection)


def select_k_best_f(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge on the 15, 10 and 5 features of highest F score."""
    return selection.select_k_best_f(spark, shared_stages(spark, data_dir).selection)


def select_k_best_mi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge on the ten features of highest mutual information."""
    return selection.select_k_best_mi(spark, shared_stages(spark, data_dir).selection)


def pca_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge on principal components keeping 99, 95 and 90% of variance."""
    return selection.pca_reduce(spark, shared_stages(spark, data_dir).selection)


def pca_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance share of each principal component."""
    return selection.pca_spectrum(spark, shared_stages(spark, data_dir).selection)


def backward_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Path of backward feature elimination by test RMSE."""
    return selection.backward_elimination(spark, shared_stages(spark, data_dir).selection)


def feature_selection_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine feature subsets compared for the ridge model."""
    return selection.feature_selection_study(spark, shared_stages(spark, data_dir).selection)


def best_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winning selection method by RMSE, AIC and BIC."""
    return selection.best_selection(feature_selection_study(spark, data_dir))


def tune_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge penalty chosen by three-fold cross-validation over units."""
    st = shared_stages(spark, data_dir)
    return tuning.tune_ridge(spark, st.matrix, st.runs, run_bound=st.run_bound)


def tune_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-tree settings chosen by three-fold cross-validation over units."""
    st = shared_stages(spark, data_dir)
    return tuning.tune_boosted_trees(spark, st.matrix, st.runs, run_bound=st.run_bound).drop("tuning_time")


# ------------------------------------------------------------ stores and flows
#
# These jobs write below a fresh folder of the session's shared checkpoint
# directory (``spark.checkpoint.dir``) and return what they stored, read back.

def _root(spark: SparkSession, name: str) -> str:
    return work_path(spark, "jobs", name, fresh=True)


def write_clean_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned samples stored one folder per run, read back."""
    return store.write_clean_samples(shared_stages(spark, data_dir).clean, _root(spark, "clean_samples"))


def save_run_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned register and run table stored; the run table read back."""
    st = shared_stages(spark, data_dir)
    return store.save_run_table(st.clean_register, st.run_table, _root(spark, "run_table"))


def write_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiling, selection, tuning and evaluation results written as CSV folders."""
    st = shared_stages(spark, data_dir)
    table = st.run_table
    outliers = cleaning.iqr_outliers(st.clean, run_bound=st.run_bound)
    study = selection.feature_selection_study(spark, st.selection)
    started = time.perf_counter()
    ridge_tuning = tuning.tune_ridge(spark, st.matrix, st.runs, run_bound=st.run_bound)
    tuning_seconds = time.perf_counter() - started
    results = {
        "summary_stats": explore.summary_stats(table),
        "correlation_matrix": explore.correlation_matrix(table),
        "target_correlations": explore.target_correlations(table),
        "data_quality": explore.data_quality(table),
        "cleaning_report": cleaning.cleaning_report(st.runs, st.read, st.audit, st.clean, outliers,
                                                    run_bound=st.run_bound),
        "feature_selection_study": study,
        "tuning_study": tuning.tuning_study(spark, ridge_tuning, tuning_seconds, None),
        "metrics_by_unit": evaluation.compare_models_by_unit(st.predictions, st.runs, run_bound=st.run_bound),
        "compare_models": compare_models(spark, data_dir),
    }
    return store.write_results(results, _root(spark, "results"))


def feature_cache(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    """A split's feature rows: computed and stored on first use, read from the store afterwards."""
    st = shared_stages(spark, data_dir)
    root = _root(spark, "feature_cache")

    def compute(s, lag, window):
        return st.matrix_for(lag, window).where(F.col("split") == s)

    store.feature_cache(spark, compute, split, root)
    return store.feature_cache(spark, compute, split, root)


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test predictions of a ridge model saved with its scaler and loaded back."""
    st = shared_stages(spark, data_dir)
    path = _root(spark, "model")
    store.save_model(st.ridge, path)
    loaded = store.load_model(spark, path)
    return loaded.predict(st.test_rows).select("uid", "pos", "label", "prediction")


def profile_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full profile: audit, clean, summarise, store and write every result."""
    return pipelines.profile_dataset(spark, data_dir, _root(spark, "profile"))


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features, ridge and boosted-tree models, test scores and written evaluation tables."""
    return pipelines.train_and_evaluate(spark, data_dir, _root(spark, "train"))


def feature_selection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine-way feature selection study, written with its best-method summary."""
    return pipelines.selection_report(spark, data_dir, _root(spark, "selection"))


def tuning_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuned ridge and boosted trees with cross-validated and test scores."""
    return pipelines.tuning_report(spark, data_dir, _root(spark, "tuning"))


def resume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics rerun from a stored run table (stored here by a full profile first)."""
    root = _root(spark, "profile")
    pipelines.profile_dataset(spark, data_dir, root)
    return pipelines.resume_profile(spark, root)


def rebuild_figure_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figure tables rewritten from a stored run table (stored here first)."""
    root = _root(spark, "figures")
    st = shared_stages(spark, data_dir)
    store.save_run_table(st.clean_register, st.run_table, root)
    return pipelines.rebuild_figure_tables(spark, root)


def refresh_run_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental run table: a first refresh builds it, a second finds nothing to redo."""
    root = _root(spark, "refresh")
    pipelines.refresh_run_table(spark, data_dir, root)
    return pipelines.refresh_run_table(spark, data_dir, root)


def merge_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run table with the delivered runs brought in."""
    st = shared_stages(spark, data_dir)
    return pipelines.merge_delivery(st.run_table, st.clean_register, ingest_delivery(spark, data_dir),
                                    _root(spark, "merged"))


def run_summary_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run summaries maintained over the sample lines read as a stream."""
    st = shared_stages(spark, data_dir)
    return run_summaries.run_summary_stream(spark, data_dir, st.runs, st.files, _root(spark, "stream"),
                                            glob=f"{tables.SAMPLES_TABLE}.parquet", batch_bytes=BACKLOG_BATCH)


def modeling_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run table without identifiers and anomaly labels, test acceptance runs left out."""
    return features.modeling_view(shared_stages(spark, data_dir).run_table, exclude_test_acceptance=True)
