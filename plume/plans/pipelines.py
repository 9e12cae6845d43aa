"""End-to-end flows: profiling, training and evaluation, selection and tuning reports,
restart from stored tables and incremental refresh of the run table.

Every flow takes a data folder and a store root (a shared folder on a
cluster). Stages that later stages restart from are written as tables with a
completion marker; a rerun replaces them.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plume.functions import split_of
from plume.operators import cleaning, evaluation, explore, features, models, selection, summary, tuning
from plume.plans.context import Stages, shared_stages
from plume.session import materialize
from plume.sources import series_text, store, tables


def figure_tables(table: DataFrame) -> dict[str, DataFrame]:
    """The tables behind the figures of a profile."""
    return {
        "histogram": explore.histogram(table),
        "grouped_histogram": explore.grouped_histogram(table),
        "box_stats": explore.box_stats(table),
        "aging_trends": explore.aging_trends(table),
        "qq_points": explore.qq_points(table),
        "scatter_points": explore.scatter_points(table),
        "degradation_curves": explore.degradation_curves(table),
        "anomaly_crosstab": explore.anomaly_crosstab(table),
        "anomalies_by_unit": explore.anomalies_by_unit(table),
        "top_anomaly_codes": explore.top_anomaly_codes(table),
    }


def profile_results(st: Stages, table: DataFrame) -> dict[str, DataFrame]:
    """Every profiling result computed from one run table."""
    outliers = cleaning.iqr_outliers(st.clean, run_bound=st.run_bound)
    return {
        "summary_stats": explore.summary_stats(table),
        "correlation_matrix": explore.correlation_matrix(table),
        "target_correlations": explore.target_correlations(table),
        "data_quality": explore.data_quality(table),
        "split_counts": explore.split_counts(table),
        **figure_tables(table),
        "cleaning_report": cleaning.cleaning_report(st.runs, st.read, st.audit, st.clean, outliers,
                                                    run_bound=st.run_bound),
        "cleaning_counts": cleaning.work_done(st.counted_samples, ("uid",)),
        "ingest_audit_counts": tables.audit_counts(st.audit),
    }


def profile_dataset(spark: SparkSession, data_dir: str, root: str, write_samples: bool = False) -> DataFrame:
    """Raw register and series to the stored run table and every written profiling result.

    Runs that fail the file audit are counted and skipped. Returns the stored run table.
    """
    st = shared_stages(spark, data_dir)
    if write_samples:
        store.write_clean_samples(st.clean, f"{root}/clean_samples")
    table = store.save_run_table(st.clean_register, st.run_table, root)
    store.write_results(profile_results(st, table), f"{root}/results")
    return table


def resume_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rerun the statistics stage from the stored run table alone (no raw input read).

    Fails when no completed run table is stored. Rewrites the statistics
    results and returns the summary statistics.
    """
    table = store.load_run_table(spark, root)
    results = {
        "summary_stats": explore.summary_stats(table),
        "correlation_matrix": explore.correlation_matrix(table),
        "target_correlations": explore.target_correlations(table),
        "data_quality": explore.data_quality(table),
        "split_counts": explore.split_counts(table),
    }
    store.write_results(results, f"{root}/results")
    return results["summary_stats"]


def rebuild_figure_tables(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the figure tables from the stored run table alone; name and rows of each.

    Fails, and writes nothing, when no completed run table is stored.
    """
    return store.write_results(figure_tables(store.load_run_table(spark, root)), f"{root}/results")


# ------------------------------------------------------------ deliveries

def ingest_delivery(lines: DataFrame, clean_path: str | None = None) -> DataFrame:
    """Check, clean and summarise newly delivered series files; one row per file.

    ``lines`` holds the files' text. Each file is cleaned on its own as a run, registered or
    not. Files that fail the check are reported by their status and do not affect the others.
    With ``clean_path`` the cleaned samples are stored there, one folder per ``path``.
    """
    rows = materialize(series_text.read_series_files(lines))
    files = tables.ordinal(series_text.check_files(lines, rows), ["path"], "file")
    named = files.select("path", F.col("file").alias("uid"))
    read = rows.where(F.col("bad_line").isNull()).drop("uid", "bad_line").join(named, "path").drop("path")
    clean = cleaning.clean_samples(read, files.select(F.col("file").alias("uid"), "status"))
    clean = materialize(clean)
    if clean_path:
        clean.join(named, "uid").drop("uid").write.mode("overwrite").partitionBy("path").parquet(clean_path)
    features_ = summary.run_summary(clean).withColumnRenamed("uid", "file")
    return files.join(features_, "file", "left").select(
        "path", "uid", "split", "status", "n_lines", "n_bad_lines", *summary.SUMMARY_COLUMNS)


# Fields of a series file's name: run, protocol number, unit, inlet pressure and firing mode.
FILE_NAME = r"^(\d+)_(\d+)_SN(\d+)_(\d+(?:\.\d+)?)bars_(.*)\.csv$"


def register_from_names(delivered: DataFrame) -> DataFrame:
    """Register lines of delivered files, as far as their names tell; ``readable`` is false for other names."""
    name = F.substring_index("path", "/", -1)

    def part(k: int):
        return F.regexp_extract(name, FILE_NAME, k)

    told = {"filename": name, "test_id": part(2).try_cast("bigint"), "sn": part(3).try_cast("bigint"),
            "test_pressure": part(4).try_cast("double"), "test_mode": part(5)}
    d = delivered.withColumns(told).withColumn("split", split_of("sn"))
    unknown = {c: F.lit(None).cast("boolean" if c in cleaning.FLAG_COLUMNS else "double")
               for c in tables.REGISTER_COLUMNS if c not in ("uid", *told)}
    return d.withColumns({**unknown, "readable": name.rlike(FILE_NAME) & F.col("test_id").isNotNull() & F.col("sn").isNotNull()})


def merge_delivery(table: DataFrame, register: DataFrame, delivery: DataFrame, root: str) -> DataFrame:
    """Bring the usable files of a delivery into the run table; the merged table is written and returned.

    ``delivery`` comes from :func:`ingest_delivery`, ``register`` is the cleaned register. Runs that the register
    lacks get the line that their file name tells. Files whose name tells none are written to
    ``set_aside``. Of several files for one run the first path counts. A delivered run replaces the
    stored one, so merging a delivery again changes nothing.
    """
    known = register.columns
    ok = register_from_names(delivery.where("status = 'ok'").drop("split"))
    listed = ok.join(register.select("uid").withColumn("listed", F.lit(True)), "uid", "left")
    listed = materialize(listed.withColumn("listed", F.coalesce("listed", F.lit(False))))
    usable = F.col("uid").isNotNull() & (F.col("listed") | F.col("readable"))
    store.save_table(listed.where(~usable).select("path", "uid"), f"{root}/set_aside")
    first = listed.where(usable).groupBy("uid").agg(F.min_by(F.struct(*listed.columns), "path").alias("r")).select("r.*")
    summaries = first.where("listed").select("uid", *summary.SUMMARY_COLUMNS)
    columns = [*known, *summary.SUMMARY_COLUMNS]
    fresh = materialize(register.join(summaries, "uid").select(*columns)
                        .unionByName(first.where("not listed").select(*columns)))
    kept = table.select(*columns).join(fresh.select("uid"), "uid", "left_anti")
    return store.save_table(kept.unionByName(fresh), f"{root}/run_table")


# ------------------------------------------------------------ training

DEFAULT_MODELS = ("ridge", "hist_gradient_boosting")


def _fit(name: str, train: DataFrame, scaling) -> models.FittedModel:
    if name == "ridge":
        return models.fit_ridge(train, 1.0, scaling=scaling)
    if name == "linear":
        return models.fit_linear(train, scaling=scaling)
    if name == "random_forest":
        return models.fit_random_forest(train, with_train_metrics=True)
    if name == "hist_gradient_boosting":
        return models.fit_boosted_trees(train, with_train_metrics=True)
    raise ValueError(f"unknown model {name!r}")


def train_and_evaluate(spark: SparkSession, data_dir: str, root: str, model_names=DEFAULT_MODELS,
                       reuse: bool = True) -> DataFrame:
    """Feature rows (cached per split), fitted or loaded models, test predictions and scores.

    Writes the predictions, per-model and per-unit metrics, residual,
    percentile and importance tables below ``root``. Returns one row per model.
    """
    st = shared_stages(spark, data_dir)

    def compute(split, lag, window):
        return st.matrix_for(lag, window).where(F.col("split") == split)

    train_all = store.feature_cache(spark, compute, "train", f"{root}/cache", reuse=reuse)
    test_all = store.feature_cache(spark, compute, "test", f"{root}/cache", reuse=reuse)
    train = features.complete_rows(train_all)
    test = features.complete_rows(test_all)
    scaling = models.standardize(train)
    fitted = []
    for name in model_names:
        path = f"{root}/models/{name}"
        if reuse and store.model_stored(spark, path):
            m = store.load_model(spark, path)
            m.fit_seconds = None
        else:
            m = _fit(name, train, scaling)
            store.save_model(m, path)
        fitted.append(m)
    preds = store.save_table(models.predict(fitted, test), f"{root}/predictions")
    times = spark.createDataFrame([(m.name, m.fit_seconds) for m in fitted], "model string, training_time double")
    overview = evaluation.compare_models(preds, times)
    store.write_results({
        "compare_models": overview,
        "metrics_by_unit": evaluation.compare_models_by_unit(preds, st.runs, run_bound=st.run_bound),
        "residual_summary": evaluation.residual_summary(preds),
        "error_percentiles": evaluation.error_percentiles(preds),
        "feature_importance": models.feature_importance(spark, fitted),
    }, f"{root}/results")
    train_scores = spark.createDataFrame(
        [(m.name, m.train_metrics.get("rmse"), m.train_metrics.get("mae"), m.train_metrics.get("r2"))
         for m in fitted], "model string, train_rmse double, train_mae double, train_r2 double")
    return overview.join(train_scores, "model").select(
        "model", "rmse", "mae", "r2", "points", "training_time", "train_rmse", "train_mae", "train_r2")


def selection_report(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """The nine-way feature selection study, written with its best-method summary."""
    st = shared_stages(spark, data_dir)
    study = selection.feature_selection_study(spark, st.selection)
    store.write_results({"feature_selection_study": study,
                         "best_selection": selection.best_selection(study)}, f"{root}/results")
    return study


def tuning_report(spark: SparkSession, data_dir: str, root: str, boost_draws: int = tuning.BOOST_DRAWS) -> DataFrame:
    """Tuned ridge and boosted trees side by side, written; trained models are untouched."""
    st = shared_stages(spark, data_dir)
    t0 = time.perf_counter()
    ridge = tuning.tune_ridge(spark, st.matrix, st.runs, run_bound=st.run_bound)
    ridge.cache().count()
    ridge_seconds = time.perf_counter() - t0
    boosted = tuning.tune_boosted_trees(spark, st.matrix, st.runs, draws=boost_draws, run_bound=st.run_bound)
    study = tuning.tuning_study(spark, ridge, ridge_seconds, boosted)
    store.write_results({"tuning_study": study}, f"{root}/results")
    return study


# ------------------------------------------------------------ incremental refresh

def _file_state(st: Stages) -> DataFrame:
    """(uid, path, size_bytes, modified_at) of every registered run's file; the last two are null if it is not listed."""
    files = st.files.select("path", "size_bytes", "modified_at")
    expected = tables.expected_files(st.runs).select("uid", F.col("expected_path").alias("path"))
    return expected.join(files, "path", "left").select("uid", "path", "size_bytes", "modified_at")


def _latest_version(spark: SparkSession, root: str) -> int | None:
    k = 0
    latest = None
    while store.path_exists(spark, f"{root}/v{k}/run_table"):
        latest = k
        k += 1
    return latest


def refresh_run_table(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Bring the stored run table up to date, reprocessing only new or changed runs.

    The register part is recleaned in full (its medians span all lines; the
    register is small). Files are audited and runs summarised only where the
    file state (path, size, modification time) is new or changed; audit status and summary
    are kept otherwise, so a refresh without changes reads no samples. Each refresh writes a
    new complete version; an interrupted
    refresh leaves no completed version behind, so a restart redoes it.
    """
    st = shared_stages(spark, data_dir)
    state = _file_state(st)
    prev = _latest_version(spark, root)
    known = summaries = None
    if prev is not None:
        old = spark.read.parquet(f"{root}/v{prev}/file_state")
        now = state.alias("now")
        known = now.join(old.alias("old"), [F.col(f"now.{c}").eqNullSafe(F.col(f"old.{c}")) for c in state.columns]
                         ).select("now.*", "status")
        summaries = spark.read.parquet(f"{root}/v{prev}/summary").join(
            known.where("status = 'ok'").select("uid"), "uid", "left_semi")
        state = state.join(known.select("uid"), "uid", "left_anti")
    changed = materialize(state)
    if known is None or not changed.isEmpty():
        uids = changed.select("uid")
        runs, samples = (d.join(uids, "uid", "left_semi") for d in (st.runs, st.samples))
        audit = materialize(tables.ingest_audit(runs, st.files, samples))
        read = tables.read_samples(samples, runs, run_bound=st.run_bound)
        fresh = summary.run_summary(cleaning.clean_samples(read, audit, run_bound=st.run_bound),
                                    usable=tables.usable_runs(audit))
        checked = changed.join(audit.select("uid", "status"), "uid")
        summaries = fresh if summaries is None else summaries.unionByName(fresh)
        known = checked if known is None else known.unionByName(checked)
    out = f"{root}/v{0 if prev is None else prev + 1}"
    summaries = store.save_table(summaries, f"{out}/summary")
    store.save_table(known, f"{out}/file_state")
    table = summary.run_table(st.clean_register, summaries)
    return store.save_table(table, f"{out}/run_table")
