"""Hand-worked cases of the cleaning, summary, feature and scoring operators."""

import math
from statistics import NormalDist

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from plume.functions import code_value, normal_quantile, text_flag
from plume.operators import cleaning, evaluation, explore, features, moments, summary
from plume.operators.series import carry_neighbours, row_index, with_lags

CLEAN_SCHEMA = "uid bigint, pos bigint, timestamp double, ton bigint, thrust double, mfr double, vl bigint, anomaly_code double"


def clean_rows(spark, ton, pos=None, uid=1):
    pos = pos or list(range(len(ton)))
    return spark.createDataFrame([(uid, p, p / 100.0, t, 1.0, 1.0, 0, 0.0) for p, t in zip(pos, ton)], CLEAN_SCHEMA)


@pytest.mark.parametrize("ton,pos,count,durations,duty,on_time", [
    ([0, 1, 1, 0, 1, 1, 1, 0], None, 2, [0.02, 0.03], 5 / 8, 0.05),
    ([1, 1, 0, 0, 1, 1], None, 1, [0.02, 0.01], 4 / 6, 0.04),
    ([0, 0, 1], None, 1, [], 1 / 3, 0.01),
    ([1, 1, 1], None, 0, [0.02], 1.0, 0.03),
    ([0, 0, 0], None, 0, [], 0.0, 0.0),
    ([0, 1, 1, 0], [0, 1, 3, 4], 1, [0.03], 0.5, 0.02),
])
@pytest.mark.parametrize("block", [None, 1, 2])
def test_pulses(spark, ton, pos, count, durations, duty, on_time, block):
    d = summary.pulse_rows(clean_rows(spark, ton, pos), block=block)
    r = d.groupBy("uid").agg(*summary._pulse_aggs(100.0)).first()
    assert r["pulses_count"] == count
    assert r["duty_cycle"] == pytest.approx(duty)
    assert r["on_time_test"] == pytest.approx(on_time)
    if durations:
        assert r["avg_pulse_duration"] == pytest.approx(sum(durations) / len(durations))
        assert r["max_pulse_duration"] == pytest.approx(max(durations))
        assert r["min_pulse_duration"] == pytest.approx(min(durations))
    else:
        assert r["avg_pulse_duration"] is None and r["max_pulse_duration"] is None


def test_text_times_are_seconds_since_first_line(spark):
    rows = [(1, 0, None, "2026-01-01 10:00:01.00"), (1, 1, None, "2026-01-01 10:00:00.50"),
            (1, 2, None, "2026-01-01 10:00:02.00"), (2, 0, 5.0, None), (3, 0, None, "garbage"),
            (3, 1, None, "2026-01-01 10:00:00.00")]
    df = spark.createDataFrame(rows, "uid bigint, pos bigint, time_s double, time_text string")
    out = {(r.uid, r.pos): r.timestamp for r in cleaning.normalize_time(df).collect()}
    assert out[(1, 0)] == 0 and out[(1, 1)] == -0.5 and out[(1, 2)] == 1
    assert out[(2, 0)] == 5.0
    assert out[(3, 0)] is None and out[(3, 1)] is None


def test_codes_and_flags(spark):
    df = spark.createDataFrame([("",), ("x",), ("13.0",), (None,), (" 13 ",), ("NaN",)], "t string")
    assert [r[0] for r in df.select(code_value("t")).collect()] == [0.0, 0.0, 13.0, 0.0, 13.0, 0.0]
    flags = spark.createDataFrame([(" TRUE ",), ("false",), ("",), (None,), ("yes",)], "t string")
    assert [r[0] for r in flags.select(text_flag("t")).collect()] == [True, False, None, None, None]


def test_impute_by_type(spark):
    cols = "uid bigint, filename string, test_id bigint, sn bigint, test_pressure double, test_mode string, " \
           "vl1 boolean, vl2 boolean, vl3 boolean, anomalous boolean, anomaly_code double, " \
           "cumulated_throughput double, cumulated_on_time double, cumulated_pulses double"
    rows = [(i, None if i == 2 else "f", i, 1, p, None, None, True, False, None, None, None, 1.0, 1.0)
            for i, p in [(1, 1.0), (2, None), (3, 2.0), (4, 10.0)]]
    out = {r.uid: r for r in cleaning.impute_by_type(spark.createDataFrame(rows, cols)).collect()}
    assert out[2].test_pressure == 2.0
    assert out[1].cumulated_throughput == 0.0
    assert out[2].filename == "unknown" and out[1].test_mode == "unknown"
    assert out[1].vl1 is False and out[1].anomaly_code == 0.0


def test_interpolation_by_position(spark):
    vals = [None, 1.0, None, None, 4.0, None]
    df = spark.createDataFrame([(1, p, v, None) for p, v in enumerate(vals)], "uid bigint, pos bigint, thrust double, mfr double")
    out = sorted((r.pos, r.thrust, r.mfr) for r in cleaning.interpolate_gaps(df).collect())
    assert [t for _, t, _ in out] == [1, 1, 2, 3, 4, 4]
    assert all(m is None for _, _, m in out)


def test_neighbours_cross_blocks(spark):
    vals = [5.0, None, None, None, None, None, None, 12.0]
    df = spark.createDataFrame([(1, p, v) for p, v in enumerate(vals)], "uid bigint, pos bigint, v double")
    out = {r.pos: (r._v_prev, r._v_next) for r in carry_neighbours(df, ["uid"], ["v"], block=2).collect()}
    assert out[3] == (5.0, 12.0) and out[0] == (None, 12.0) and out[7] == (5.0, None)


def test_physical_range(spark):
    df = spark.createDataFrame([(1, i, t, 1.0) for i, t in enumerate([-0.2, -0.1, 15.0, 15.1, None])],
                               "uid bigint, pos bigint, thrust double, mfr double")
    assert sorted(r.thrust for r in cleaning.filter_physical_range(df).collect()) == [-0.1, 15.0]


def test_iqr_fences(spark):
    df = spark.createDataFrame([(1, i, float(v), 1.0) for i, v in enumerate([1, 2, 3, 4, 100])],
                               "uid bigint, pos bigint, thrust double, mfr double")
    r = cleaning.iqr_outliers(df, channels=("thrust",)).first()
    assert (r.lower, r.upper, r.n_outliers, r.max_outlier) == (-1.0, 7.0, 1, 100.0)


def test_summary_statistics(spark):
    table = spark.createDataFrame([(i, "train", float(v)) for i, v in enumerate([1, 2, 4, 10])],
                                  "uid bigint, split string, x double")
    r = explore.summary_stats(table, ["x"]).where("split = 'all'").first()
    assert r.mean == 4.25 and r.median == 3 and r.q1 == 1.75 and r.q3 == 5.5
    assert r.std == pytest.approx(4.031129, abs=1e-6)
    assert r.skewness == pytest.approx(1.469335, abs=1e-6)


def test_residual_summary(spark):
    preds = spark.createDataFrame([("m", 1, i, float(v), 0.0) for i, v in enumerate([1, 2, 4, 10])],
                                  "model string, uid bigint, pos bigint, label double, prediction double")
    r = evaluation.residual_summary(preds).first()
    assert r["std"] == pytest.approx(3.491060, abs=1e-6)
    assert r["skewness"] == pytest.approx(0.848321, abs=1e-6)


def test_regression_metrics(spark):
    preds = spark.createDataFrame([("m", 1, i, float(a), float(p)) for i, (a, p) in enumerate(zip([1, 2, 3, 4], [1, 2, 3, 6]))],
                                  "model string, uid bigint, pos bigint, label double, prediction double")
    r = evaluation.regression_metrics(preds).first()
    assert (r.rmse, r.mae, r.r2, r.points) == (1.0, 0.5, pytest.approx(0.2), 4)
    const = spark.createDataFrame([("m", 1, 0, 2.0, 2.0), ("m", 1, 1, 2.0, 2.0)],
                                  "model string, uid bigint, pos bigint, label double, prediction double")
    assert evaluation.regression_metrics(const).first().r2 == 1.0


def test_training_rows_of_a_short_run(spark):
    rows = [(1, p, "train", None, None, p % 2, float(p), 100.0 + p, 0, "0") for p in range(12)]
    read = spark.createDataFrame(rows, "uid bigint, pos bigint, split string, time_s double, time_text string, "
                                       "ton bigint, thrust double, mfr double, vl bigint, anomaly_code string")
    runs = spark.createDataFrame([(1, 1, 8.0, 2.0, 3.0)], "uid bigint, sn bigint, test_pressure double, "
                                 "cumulated_on_time double, cumulated_pulses double")
    out = {r.pos: r for r in features.training_matrix(read, runs).collect()}
    assert sorted(out) == [10, 11]
    r = out[10]
    assert [r[f"thrust_lag{j}"] for j in range(2, 11)] == [8, 7, 6, 5, 4, 3, 2, 1, 0]
    assert (r.ton, r.ton_lag3, r.ton_lag5, r.mfr_lag1, r.label) == (0, 1, 1, 109, 10)
    assert r.rolling_mean == 4.5 and r.rolling_std == pytest.approx(2.872281, abs=1e-6)
    assert (r.pressure, r.on_time, r.pulses) == (8.0, 2.0, 3.0)
    assert features.training_matrix(read.where("pos < 10"), runs).count() == 0


def test_lags_never_cross_runs(spark):
    df = spark.createDataFrame([(u, p, float(10 * u + p)) for u in (1, 2) for p in range(4)],
                               "uid bigint, pos bigint, v double")
    out = {(r.uid, r.pos): r.v_lag1 for r in with_lags(df, ["uid"], "pos", {"v": [1]}, block=1).collect()}
    assert out[(2, 0)] is None and out[(2, 1)] == 20.0 and out[(1, 3)] == 12.0


def test_row_index_is_dense(spark):
    df = spark.createDataFrame([(1, p) for p in [0, 5, 9, 100, 101]], "uid bigint, pos bigint")
    assert sorted((r.pos, r.row_idx) for r in row_index(df, ["uid"], "pos", block=4).collect()) == \
        [(0, 0), (5, 1), (9, 2), (100, 3), (101, 4)]


def test_acceptance_baseline(spark):
    rows = [(u, 13, "test", t, m, 400.0) for u, t, m in [(1, 1, 1.0), (2, 2, 0.9), (3, 3, 0.8), (4, 13, 0.1)]]
    rows.append((5, 1, "train", 1, 1.0, 1.0))
    table = spark.createDataFrame(rows, "uid bigint, sn bigint, split string, test_id bigint, thrust_mean double, mfr_mean double")
    out = {r.uid: r for r in features.acceptance_baseline(table).collect()}
    assert out[4].acceptance_thrust_mean == pytest.approx(0.9)
    assert out[4].acceptance_thrust_std == pytest.approx(0.1)
    assert out[4].acceptance_thrust_trend == pytest.approx(-0.1)
    assert out[4].acceptance_mfr_trend == 0.0
    assert out[5].acceptance_thrust_mean is None


def test_ageing_ratio_without_history(spark):
    table = spark.createDataFrame([(1, 0.0, 0.0, 0.0)], "uid bigint, cumulated_throughput double, "
                                  "cumulated_on_time double, cumulated_pulses double")
    r = features.ageing_ratios(table).first()
    assert (r.throughput_per_hour, r.pulses_per_hour) == (0.0, 0.0)


def test_ridge_in_raw_units(spark):
    train = spark.createDataFrame([(1, i, float(x), float(2 * x)) for i, x in enumerate([1, 2, 3, 4])],
                                  "uid bigint, pos bigint, x double, label double")
    sc = moments.fit_scaling(train, ["x"])
    m = moments.group_moments(train.withColumn("g", F.lit(0)), sc, "g")[0]
    b0, b = moments.solve_ridge(m, 1.0, sc.scale)
    fit = moments.to_raw(["x"], b0, b, sc.scale, sc)
    assert fit.coef[0] == pytest.approx(1.6) and fit.intercept == pytest.approx(1.0)


def test_information_criteria():
    aic, bic = moments.information_criteria(4.0, 4, 2)
    assert aic == pytest.approx(4.0) and bic == pytest.approx(2.772589, abs=1e-6)


def test_normal_quantile(spark):
    ps = [1e-10, 0.001, 0.02425, 0.1, 0.3, 0.5, 0.7, 0.975, 0.999, 1 - 1e-12]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    got = [r[0] for r in df.select(normal_quantile("p")).collect()]
    for p, q in zip(ps, got):
        assert q == pytest.approx(NormalDist().inv_cdf(p), rel=1e-9, abs=1e-12)


def test_run_table_rejects_repeated_uid(spark):
    reg = spark.createDataFrame([Row(uid=1, split="train"), Row(uid=1, split="train")])
    summ = spark.createDataFrame([(1,) + (0.0,) * len(summary.SUMMARY_COLUMNS)],
                                 ["uid", *summary.SUMMARY_COLUMNS])
    with pytest.raises(Exception, match="uid appears more than once"):
        summary.run_table(reg, summ).collect()


def test_histogram_of_a_constant(spark):
    table = spark.createDataFrame([(i, 3.0, 1.0) for i in range(5)], "uid bigint, thrust_mean double, mfr_mean double")
    h = explore.histogram(table).where("target = 'thrust_mean'").collect()
    assert len(h) == 50 and sum(r["count"] for r in h) == 5
    assert min(r.lower for r in h) == 2.5 and max(r.upper for r in h) == pytest.approx(3.5)
    assert h[0].skewness == 0.0 or all(r.skewness == 0.0 for r in h)
    assert not math.isnan(h[0].mean)


@pytest.mark.parametrize("acc", [10_000, 50, 20])
def test_exact_quantiles_against_numpy(spark, monkeypatch, acc):
    import numpy as np
    from plume.operators import quantiles
    monkeypatch.setattr(quantiles, "ACCURACY", acc)
    rng = np.random.default_rng(7)
    # A hot group with many tied values, a small group, a single value and nulls.
    hot = np.concatenate([rng.normal(size=3000), np.zeros(2000), np.full(500, 1.5)])
    rows = [("hot", float(v)) for v in hot] + [("few", float(v)) for v in (3.0, 1.0, 2.0)]
    rows += [("one", 4.0), ("one", None), ("none", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.001, 0.25, 0.5, 0.75, 0.999, 1.0]
    names = [f"q{i}" for i in range(len(probs))]
    got = {r.g: r for r in quantiles.exact_quantiles(df, ["g"], "v", probs, names).collect()}
    assert set(got) == {"hot", "few", "one"}
    for g, values in (("hot", hot), ("few", np.array([3.0, 1.0, 2.0])), ("one", np.array([4.0]))):
        want = np.percentile(values, [p * 100 for p in probs])
        assert [got[g][n] for n in names] == pytest.approx(list(want), rel=1e-12, abs=1e-12)


def test_error_percentiles_over_all_rows(spark):
    import numpy as np
    rng = np.random.default_rng(3)
    lab = rng.normal(size=2000)
    pred = lab + rng.normal(scale=0.1, size=2000)
    preds = spark.createDataFrame([("m", 1, i, float(a), float(b)) for i, (a, b) in enumerate(zip(lab, pred))],
                                  "model string, uid bigint, pos bigint, label double, prediction double")
    got = {r.p: r.value for r in evaluation.error_percentiles(preds).collect()}
    want = np.percentile(np.abs(lab - pred), [50, 90, 95, 99])
    assert [got[p] for p in (50, 90, 95, 99)] == pytest.approx(list(want), rel=1e-12)


def test_only_decimal_text_is_a_number(spark):
    texts = ["13", " 13.0\t", "1e1", ".5", "13d", "13f", "0x1p3", "NaN", "Infinity", "1_0", "", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(code_value("t")).toPandas().iloc[:, 0].tolist()
    assert got == [13, 13, 10, 0.5] + [0] * 8


def test_flag_text_ignores_any_white_space(spark):
    got = spark.createDataFrame([("\ttrue\n",), (" FALSE ",), ("yes",)], "t string").select(text_flag("t")).collect()
    assert [r[0] for r in got] == [True, False, None]


def test_modes_that_differ_in_case_get_columns_of_their_own(spark, scratch):
    table = spark.createDataFrame([(1, "Pulse"), (2, "pulse"), (3, None)], "uid long, test_mode string")
    hot = features.one_hot_mode(table, features.observed_modes(table))
    hot.write.parquet(f"{scratch}/modes")
    assert hot.columns == ["uid", "mode_Pulse", "mode_pulse_2"] and [r.mode_pulse_2 for r in hot.orderBy("uid").collect()] == [False, True, False]


@pytest.mark.parametrize("block", [1, 3, 100])
def test_lags_places_and_row_counts_over_blocks(spark, block):
    places = {1: [0, 1, 5, 6, 7, 20], 2: [4]}
    df = spark.createDataFrame([(u, p, float(p)) for u, ps in places.items() for p in ps], "uid bigint, pos bigint, v double")
    out = {(r.uid, r.pos): (r.v_lag1, r.v_lag4, r.row_idx, r.n_rows)
           for r in with_lags(df, ["uid"], "pos", {"v": [1, 4]}, block=block).collect()}
    assert out == {(u, p): (ps[i - 1] if i else None, ps[i - 4] if i > 3 else None, i, len(ps))
                   for u, ps in places.items() for i, p in enumerate(ps)}
