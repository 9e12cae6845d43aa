"""Expected thrust, alarms on deviation from it, and errors by valve phase, against plain Python."""

import numpy as np
import pytest

from plume.operators import evaluation, response, series

READ = "uid long, pos long, split string, ton long, thrust double, mfr double, anomaly_code string"


def ridge(x, y, alpha=1.0):
    mean, sd = x.mean(axis=0), x.std(axis=0)
    scale = np.where(sd > 0, sd, 1.0)
    z = (x - mean) / scale
    b = np.linalg.solve(z.T @ z + alpha * np.eye(x.shape[1]), z.T @ (y - y.mean()))
    return lambda new: y.mean() + (new - mean) / scale @ b


@pytest.mark.parametrize("block", [1 << 20, 16])
def test_expected_thrust_equals_a_plain_ridge_fit(spark, monkeypatch, block):
    monkeypatch.setattr(series, "BLOCK_SIZE", block)
    rng = np.random.default_rng(4)
    pressure = {1: 5.0, 2: 9.0, 3: 12.0, 4: None, 5: 7.0}
    rows = []
    for uid in pressure:
        split = "train" if uid < 3 else "test"
        for pos in range(60):
            ton = None if uid == 1 and pos == 30 else int(rng.random() < 0.5)
            thrust = 99.0 if pos == 40 else None if pos == 45 else float(rng.random() + (ton or 0))
            rows.append((uid, 2 * pos, split, ton, thrust, 3.0, "0"))
    runs = spark.createDataFrame([*pressure.items(), (1, 5.0)], "uid long, test_pressure double")
    # the overlong line is made up for the test
    samples = spark.createDataFrame([(5, "1,2,3,4,5,6,7"), (1, None)], "uid long, bad_line string")
    got = {(r.uid, r.pos): r for r in response.expected_thrust(spark.createDataFrame(rows, READ), runs, samples).collect()}
    inputs = {}
    for k, (uid, pos, split, ton, *_) in enumerate(rows):
        tons = [r[3] for r in rows[k - 10:k + 1][::-1]] if pos >= 20 else []
        if tons and None not in tons and pressure[uid] is not None and uid != 5:
            inputs[uid, pos] = np.array([*tons, pressure[uid], *[t * pressure[uid] for t in tons]], float)
    assert got.keys() == inputs.keys()
    train = [(inputs[r[0], r[1]], r[4]) for r in rows
             if r[2] == "train" and (r[0], r[1]) in inputs and r[4] is not None and r[4] <= 15]
    model = ridge(np.array([x for x, _ in train]), np.array([y for _, y in train]))
    for key, x in inputs.items():
        assert got[key].expected == pytest.approx(model(x), abs=1e-9)


def expected_rows(spark, normal, faulty):
    rows = [(1, i, "test", float(s), 1.0, "0" if i < len(normal) else "13.0", 0.0) for i, s in enumerate([*normal, *faulty])]
    rows += [(2, 0, "train", 9.0, 1.0, "7", 0.0), (2, 1, "test", 90.0, 1.0, "7", 0.0), (2, 2, "test", None, 1.0, "7", 0.0)]
    return spark.createDataFrame(rows, "uid long, pos long, split string, thrust double, mfr double, anomaly_code string, expected double")


def test_alarms_equal_counting_all_pairs(spark):
    rng = np.random.default_rng(6)
    normal, faulty = rng.integers(0, 40, 150) / 8, rng.integers(10, 60, 35) / 8
    got = {r.false_alarm_rate: r for r in response.anomaly_detection(expected_rows(spark, normal, faulty)).collect()}
    auc = np.mean([(f > normal).mean() + (f == normal).mean() / 2 for f in faulty])
    assert sorted(got) == [0.001, 0.01, 0.05, 0.1]
    for rate, r in got.items():
        limit = min(t for t in normal if (normal > t).sum() <= rate * len(normal))
        found, false = (faulty > limit).sum(), (normal > limit).sum()
        assert r.threshold == limit and r.auc == pytest.approx(auc)
        assert r.recall == pytest.approx(found / len(faulty)) and r.precision == pytest.approx(found / (found + false))


def test_alarms_without_samples_of_a_kind(spark):
    for r in response.anomaly_detection(expected_rows(spark, [], [1, 2])).collect():
        assert (r.threshold, r.recall, r.precision, r.auc) == (None,) * 4
    for r in response.anomaly_detection(expected_rows(spark, [1, 2], [])).collect():
        assert (r.threshold, r.recall, r.precision, r.auc) == (2.0, None, None, None)


@pytest.mark.parametrize("block", [1 << 20, 7])
def test_errors_by_valve_phase(spark, monkeypatch, block):
    monkeypatch.setattr(series, "BLOCK_SIZE", block)
    commands = {1: [0, 0, None, 1, 1, 1, 0], 2: [1] * 60, 3: []}
    read = spark.createDataFrame([(u, p, t) for u, ts in commands.items() for p, t in enumerate(ts)], "uid long, pos long, ton long")
    preds = [("ridge", u, p, float(p), float(u)) for u, ts in commands.items() for p in range(len(ts))]
    preds += [("ridge", 1, 99, None, 1.0), ("other", 1, 1, 5.0, 1.0)]
    preds = spark.createDataFrame(preds, "model string, uid long, pos long, label double, prediction double")
    want = {}
    for u, ts in commands.items():
        last = since = None
        for p, t in enumerate(ts):
            if t is not None:
                since = since + 1 if t == last else 0
                last = t
                want.setdefault((t, min(since, 51)), []).append(p - u)
    got = {(r.ton, r.elapsed): r for r in evaluation.error_by_valve_phase(preds, read).collect()}
    assert got.keys() == want.keys()
    for key, e in want.items():
        r, e = got[key], np.array(e, float)
        assert (r.model, r.points) == ("ridge", len(e))
        assert (r.rmse, r.mae, r.bias) == pytest.approx((np.sqrt((e**2).mean()), abs(e).mean(), e.mean()))
