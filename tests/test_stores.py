"""Round trips of the stores, restart from stored tables, incremental refresh and the stream."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from plume.operators import features
from plume.plans import jobs, pipelines
from plume.plans.context import Stages
from plume.sources import store, tables
from tests.conftest import data_dir
from tests.helpers import assert_same_rows

SRC = data_dir("odd")


def same(a, b):
    cols = a.columns
    assert_same_rows(a.collect(), cols, [tuple(r[c] for c in cols) for r in b.collect()])


def test_clean_samples_round_trip(spark, scratch):
    st = Stages(spark, SRC)
    path = f"{scratch}/clean"
    back = store.write_clean_samples(st.clean, path, block=500)
    same(back, st.clean)
    assert any(name.startswith("uid=") for name in os.listdir(path))
    again = store.write_clean_samples(st.clean, path, block=500)
    assert again.count() == st.clean.count()


def test_run_table_store_and_resume(spark, scratch):
    with pytest.raises(FileNotFoundError):
        pipelines.resume_profile(spark, f"{scratch}/nothing")
    st = Stages(spark, SRC)
    stored = store.save_run_table(st.clean_register, st.run_table, scratch)
    same(stored, st.run_table)
    same(spark.read.parquet(f"{scratch}/clean_runs"), st.clean_register)
    from plume.operators import explore
    same(pipelines.resume_profile(spark, scratch), explore.summary_stats(st.run_table))


def test_feature_cache_reuse_and_keys(spark, scratch):
    st = Stages(spark, SRC)
    calls = []

    def compute(split, lag, window):
        calls.append((split, lag, window))
        m = features.training_matrix(st.read, st.runs, st.samples, lag=lag, window=window)
        return m.where(F.col("split") == split)

    first = store.feature_cache(spark, compute, "test", scratch)
    second = store.feature_cache(spark, compute, "test", scratch)
    assert calls == [("test", 10, 10)]
    same(first, second)
    store.feature_cache(spark, compute, "test", scratch, lag=6)
    assert calls[-1] == ("test", 6, 10)


def test_model_round_trip(spark, scratch):
    st = Stages(spark, SRC)
    store.save_model(st.ridge, f"{scratch}/m")
    loaded = store.load_model(spark, f"{scratch}/m")
    assert loaded.train_metrics == st.ridge.train_metrics
    a = {(r.uid, r.pos): r.prediction for r in st.ridge.predict(st.test_rows).collect()}
    b = {(r.uid, r.pos): r.prediction for r in loaded.predict(st.test_rows).collect()}
    assert a.keys() == b.keys()
    assert all(abs(a[k] - b[k]) <= 1e-9 * max(1.0, abs(a[k])) for k in a)


def _copy_tables(target):
    os.makedirs(target, exist_ok=True)
    for t in (tables.RUNS_TABLE, tables.SAMPLES_TABLE, tables.FILES_TABLE):
        shutil.copy(f"{SRC}/{t}.parquet", f"{target}/{t}.parquet")


def test_refresh_reprocesses_changed_runs(spark, scratch, monkeypatch):
    data = f"{scratch}/data"
    _copy_tables(data)
    root = f"{scratch}/store"
    first = pipelines.refresh_run_table(spark, data, root)
    same(first, Stages(spark, data).run_table)
    # Rewrite one usable run's file: new modification time and doubled thrust.
    uid = first.orderBy("uid").first().uid
    files = spark.read.parquet(f"{data}/series_files.parquet")
    samples = spark.read.parquet(f"{data}/sensor_samples.parquet")
    reg = spark.read.parquet(f"{data}/firing_runs.parquet").where(F.col("uid") == uid).first()
    changed_files = files.withColumn("modified_at", F.when(
        F.col("path").endswith(reg.filename), F.col("modified_at") + F.expr("INTERVAL 30 DAYS"))
        .otherwise(F.col("modified_at")))
    changed_samples = samples.withColumn("thrust", F.when(F.col("uid") == uid, F.col("thrust") * 2)
                                         .otherwise(F.col("thrust")))
    changed = f"{scratch}/data2"
    changed_files.write.parquet(f"{changed}/series_files.parquet")
    changed_samples.write.parquet(f"{changed}/sensor_samples.parquet")
    shutil.copy(f"{data}/firing_runs.parquet", f"{changed}/firing_runs.parquet")
    second = pipelines.refresh_run_table(spark, changed, root)
    same(second, Stages(spark, changed).run_table)

    def unread(*_):
        raise AssertionError("samples are read although no file changed")

    monkeypatch.setattr(tables, "ingest_audit", unread)
    monkeypatch.setattr(tables, "read_samples", unread)
    same(pipelines.refresh_run_table(spark, changed, root), second)


def test_stream_reads_a_table_stored_as_a_folder(spark, scratch):
    data = f"{scratch}/data"
    _copy_tables(f"{scratch}/single")
    for t in (tables.RUNS_TABLE, tables.FILES_TABLE, tables.SAMPLES_TABLE):
        spark.read.parquet(f"{scratch}/single/{t}.parquet").repartition(3).write.parquet(f"{data}/{t}.parquet")
    same(jobs.run_summary_stream(spark, data), jobs.run_summary(spark, data))
