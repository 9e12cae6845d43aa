"""Model comparison, example traces, run-level features and the choice of a selection, worked by hand."""

import numpy as np
import pytest

from plume.operators import evaluation, features, selection
from plume.sources import tables

PREDS = "model string, uid long, pos long, label double, prediction double"


def test_models_are_ranked_by_error(spark):
    preds = spark.createDataFrame([("b", 1, 0, 1.0, 2.0), ("b", 1, 1, 3.0, 3.0), ("a", 1, 0, 1.0, 1.0), ("a", 1, 1, 3.0, 3.0),
                                   ("c", 1, 0, 1.0, 0.0), ("c", 1, 1, 3.0, 3.0), ("c", 1, 2, None, 3.0)], PREDS)
    times = spark.createDataFrame([("a", 2.5), ("b", None)], "model string, training_time double")
    got = [tuple(r) for r in evaluation.compare_models(preds, times).orderBy("rank").collect()]
    half = pytest.approx(0.5**0.5)
    assert got == [("a", 0.0, 0.0, 1.0, 2, 2.5, 1), ("b", half, 0.5, 0.5, 2, None, 2), ("c", half, 0.5, 0.5, 2, None, 3)]


def test_example_traces_hold_whole_runs_with_their_scores(spark):
    rows = [(m, uid, pos, float(pos), pos + 0.1 * uid) for m in ("a", "b") for uid in range(1, 7) for pos in range(4)]
    timed = spark.createDataFrame([(uid, pos, pos / 100, pos % 2) for uid in range(1, 7) for pos in range(4)],
                                  "uid long, pos long, timestamp double, ton long")
    got = evaluation.example_traces(spark.createDataFrame(rows, PREDS), timed).collect()
    runs = {r.uid for r in got}
    assert len(runs) == 3 and [(r.model, r.uid, r.pos) for r in got] == sorted(r[:3] for r in rows if r[1] in runs)
    for r in got:
        assert r.timestamp == r.pos / 100 and r.ton == r.pos % 2
        assert (r.run_rmse, r.run_mae) == pytest.approx((0.1 * r.uid, 0.1 * r.uid))
        assert r.run_r2 == pytest.approx(1 - 4 * (0.1 * r.uid) ** 2 / 5)


def test_best_selection_by_each_criterion(spark):
    study = spark.createDataFrame([("Baseline (All 3)", 2.0, 9.0, 5.0), ("first", 1.0, 7.0, None), ("second", 1.0, 6.0, 5.0)],
                                  "method string, rmse double, aic double, bic double").coalesce(1)
    got = {r.criterion: (r.method, r.value, r.rmse_gain_pct) for r in selection.best_selection(study).collect()}
    assert got == {"rmse": ("first", 1.0, 50.0), "aic": ("second", 6.0, 50.0), "bic": ("Baseline (All 3)", 5.0, 0.0)}


def test_audit_counts_name_every_status(spark):
    audit = spark.createDataFrame([(1, "ok"), (2, "ok"), (3, "empty")], "uid long, status string")
    assert {tuple(r) for r in tables.audit_counts(audit).collect()} == {("ok", 2), ("empty", 1), ("missing", 0), ("malformed", 0)}


def run_rows(spark, modes):
    """Runs 1, 2, ... of unit 13 with protocol numbers from 11 on, so that the first two are acceptance tests."""
    rows = [(i + 1, 13, "test", i + 11, m, 2.0, 10.0 + i, 5.0, 3.0, 1.0, 6.0, 0.5, 0.25) for i, m in enumerate(modes)]
    return spark.createDataFrame(rows, "uid long, sn long, split string, test_id long, test_mode string, test_pressure double, "
                                 "thrust_mean double, mfr_mean double, cumulated_throughput double, cumulated_on_time double, "
                                 "cumulated_pulses double, duty_cycle double, avg_pulse_duration double")


def test_run_features(spark):
    got = {r.uid: r for r in features.engineer_run_features(run_rows(spark, ["a", "A", "a_2", None])).collect()}
    named = {"mode_A": [0, 1, 0, 0], "mode_a_2": [1, 0, 0, 0], "mode_a_2_2": [0, 0, 1, 0]}
    for name, want in named.items():
        assert [int(got[u][name]) for u in range(1, 5)] == want
    for r in got.values():
        assert (r.acceptance_thrust_mean, r.acceptance_thrust_std, r.acceptance_thrust_trend) == pytest.approx((10.5, np.sqrt(0.5), 1))
        assert (r.pressure_throughput_interaction, r.pressure_duty_interaction, r.pulses_duration_interaction) == (6, 1, 1.5)
        assert (r.throughput_per_hour, r.pulses_per_hour) == pytest.approx((3, 6), rel=1e-5)


def test_too_many_modes_stop_the_job(spark, monkeypatch):
    monkeypatch.setattr(features, "MOST_MODES", 2)
    assert features.observed_modes(run_rows(spark, ["b", "a", "b", None])) == ["a", "b"]
    with pytest.raises(ValueError, match="more than 2"):
        features.observed_modes(run_rows(spark, ["b", "a", "c"]))


def test_modeling_view_leaves_out_acceptance_runs_and_labels(spark):
    view = features.modeling_view(run_rows(spark, ["a", "b", "c"]), exclude_test_acceptance=True)
    assert "uid" not in view.columns and [r.test_id for r in view.collect()] == [13]
