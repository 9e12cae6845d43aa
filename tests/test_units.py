"""Pulses, unit histories, wear, score intervals and deliveries, on small hand-made rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from plume.operators import evaluation, series, summary, units
from plume.plans import pipelines

CLEAN = "uid bigint, pos bigint, timestamp double, ton bigint, thrust double, mfr double, vl bigint, anomaly_code double"


def clean_rows(spark, runs):
    return spark.createDataFrame([(uid, i, i / 100, t, float(v), 10.0, 0, 0.0) for uid, (ton, thrust) in runs.items()
                                  for i, (t, v) in enumerate(zip(ton, thrust))], CLEAN)


@pytest.mark.parametrize("block", [1, 4, 1 << 20])
def test_pulses_own_the_rows_up_to_the_next_start(spark, monkeypatch, block):
    monkeypatch.setattr(series, "BLOCK_SIZE", block)
    clean = clean_rows(spark, {1: ([1, 1, 0, 0, 1, 1], [0, 1, 1, 0, 0, 1]), 2: ([0, 1, 0, 1], [5, 1, 2, 9]), 3: ([0], [1])})
    got = sorted(tuple(r) for r in summary.pulse_table(clean).collect())
    want = [(1, 1, 0.0, 0.02, 0.02, 0.4, 1.0), (1, 2, 0.04, 0.01, 0.01, 0.2, 1.0), (2, 1, 0.01, 0.01, 0.03, 0.2, 2.0)]
    assert [g == pytest.approx(w) for g, w in zip(got, want, strict=True)] == [True] * 3


def test_usage_adds_up_earlier_runs(spark):
    clean = clean_rows(spark, {1: ([0, 1, 1], [0, 1, 1]), 3: ([0, 1, 0], [0, 1, 0])})
    runs = spark.createDataFrame([(u, sn, 1.0, None, 3.0) for u, sn in ((1, 5), (1, 5), (2, 5), (3, 5), (4, 5), (5, 6), (6, 30))],
                                 "uid bigint, sn bigint, cumulated_throughput double, cumulated_on_time double, cumulated_pulses double")
    got = sorted(tuple(r) for r in units.unit_usage_history(runs, clean, summary.pulse_stats(clean)).collect())
    kg, h = 0.3 / 1e6, 0.01 / 3600
    want = [(1, 5, 0, 0, 0, 0), (2, 5, kg, 2 * h, 1, 0), (3, 5, kg, 2 * h, 1, 1), (4, 5, 2 * kg, 3 * h, 2, 1), (5, 6, 0, 0, 0, 0)]
    assert [g[:6] == pytest.approx(w) and g[6:] == (1.0, None, 3.0) for g, w in zip(got, want, strict=True)] == [True] * 5


def test_wear_at_equal_pressure(spark):
    rows = [(1, p, w, y, None) for p, w, y in ((10.0, 0.0, 1.0), (20.0, 1.0, 1.8), (10.0, 1.0, 0.9), (20.0, 2.0, 1.7))]
    rows += [(2, 10.0, float(w), 1.0 + w, 1.0) for w in range(4)]
    table = spark.createDataFrame(rows, "sn bigint, test_pressure double, cumulated_throughput double, thrust_mean double, mfr_mean double")
    got = {(r.sn, r.target): r for r in units.unit_degradation(table).collect()}
    r = got[1, "thrust_mean"]
    assert (r.n, r.pressure_slope, r.wear_slope, r.intercept) == pytest.approx((4, 0.09, -0.1, 0.1))
    assert r.decline == pytest.approx(1 - (0.1 + 15 * 0.09 - 0.2) / (0.1 + 15 * 0.09))
    assert tuple(got[1, "mfr_mean"])[2:] == (0, None, None, None, None)
    assert tuple(got[2, "thrust_mean"])[2:] == (4, None, None, None, None)


def test_intervals_resample_whole_runs(spark):
    rng = np.random.default_rng(5)
    bias = rng.normal(scale=0.5, size=40)
    rows = [("m", u, i, float(y), float(y + bias[u])) for u in range(40) for i, y in enumerate(rng.normal(size=20))]
    rows += [("one", 1, i, float(i), i + 0.5) for i in range(5)] + [("one", 1, 9, None, 1.0)]
    preds = spark.createDataFrame(rows, "model string, uid bigint, pos bigint, label double, prediction double")
    got = {(r.model, r.metric): r for r in evaluation.metric_intervals(preds).collect()}
    assert len(got) == 6 and got["m", "mae"].runs == 40
    picks = rng.integers(0, 40, size=(20_000, 40))
    for metric, drawn in (("mae", np.abs(bias)[picks].mean(axis=1)), ("rmse", np.sqrt((bias ** 2)[picks].mean(axis=1)))):
        low, high = np.percentile(drawn, [2.5, 97.5])
        r = got["m", metric]
        assert abs(r.lower - low) < (high - low) / 5 and abs(r.upper - high) < (high - low) / 5 and r.lower < r.value < r.upper
    assert got["m", "r2"].lower < got["m", "r2"].value < got["m", "r2"].upper
    assert all(r.lower == r.upper == r.value for (model, _), r in got.items() if model == "one")


def test_delivery_reports_every_file(spark, scratch):
    head = "timestamp,ton,thrust,mfr,vl,anomaly_code"
    files = {"train/7_a.csv": [head, "0.00,0,0,0,0,", "0.01,1,2,4,0,", "0.01,1,2,4,0,", "0.02,0,,4,0,3", "1,2"],
             "train/8_b.csv": [head, "1,2,3,4,5,6,7", "0.01,1,2,4,0,"], "test/9_c.csv": ["a,b", "1,2"], "test/d.csv": [head, " "],
             "test/e.csv": [head, "x"], "test/f.txt": [head]}
    lines = spark.createDataFrame([(p, 50 * i, t) for p, ls in files.items() for i, t in enumerate(ls)],
                                  "path string, byte_offset bigint, line string")
    got = {r.path: r for r in pipelines.ingest_delivery(lines, f"{scratch}/clean").collect()}
    assert {p: (r.uid, r.split, r.status, r.n_lines, r.n_bad_lines) for p, r in got.items()} == {
        "train/7_a.csv": (7, "train", "ok", 5, 1), "train/8_b.csv": (8, "train", "malformed", 2, 1),
        "test/9_c.csv": (9, "test", "bad_header", 0, 0), "test/d.csv": (None, "test", "empty", 0, 0),
        "test/e.csv": (None, "test", "ok", 1, 1)}
    r = got["train/7_a.csv"]
    assert (r.thrust_mean, r.mfr_median, r.pulses_count, r.duration, r.anomaly_duration) == pytest.approx((2, 4, 1, 0.02, 0.01))
    assert all(r[c] is None for p, r in got.items() if p != "train/7_a.csv" for c in summary.SUMMARY_COLUMNS)
    stored = spark.read.parquet(f"{scratch}/clean")
    assert stored.count() == 3 and stored.where(F.col("path") != "train/7_a.csv").count() == 0


def test_figure_tables_need_a_stored_run_table(spark, scratch):
    with pytest.raises(FileNotFoundError):
        pipelines.rebuild_figure_tables(spark, scratch)
