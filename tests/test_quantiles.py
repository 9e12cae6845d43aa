"""Exact quantiles against NumPy, with brackets narrowed until few values are listed."""

import numpy as np
import pytest

from plume.operators import quantiles

PROBS = [0.0, 0.001, 0.25, 0.5, 0.99, 1.0]
NAMES = [f"q{i}" for i in range(len(PROBS))]


def values():
    rng = np.random.default_rng(5)
    return {"spread": rng.normal(size=60_000), "ties": rng.integers(0, 4, 30_000).astype(float),
            "far": np.append(rng.random(20_000), [1e300, -1e300]), "few": np.array([3.0, 1.0]), "one": np.array([7.0])}


@pytest.mark.parametrize("bound", [None, 20])
def test_quantiles_equal_numpy_whatever_the_bound(spark, bound, monkeypatch):
    monkeypatch.setattr(quantiles, "ACCURACY", 1_000)
    data = values()
    rows = spark.createDataFrame([(g, float(x)) for g, xs in data.items() for x in xs], "g string, x double").repartition(5)
    got = {r.g: r for r in quantiles.exact_quantiles(rows, ["g"], "x", PROBS, NAMES, bound).collect()}
    assert got.keys() == data.keys()
    for g, xs in data.items():
        assert [got[g][n] for n in NAMES] == pytest.approx(np.quantile(xs, PROBS).tolist(), rel=1e-12), g


def test_no_more_values_than_the_bound_lie_in_a_bracket(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "ACCURACY", 1_000)
    data = values()
    rows = spark.createDataFrame([(g, float(x)) for g, xs in data.items() for x in xs], "g string, _v double")
    for r in quantiles._brackets(rows, ["g"], PROBS, 20).collect():
        for a, b in zip(r["_a"], r["_b"]):
            assert ((data[r.g] > a) & (data[r.g] < b)).sum() <= 20


def test_values_stay_in_place_when_groups_are_known_to_be_few(spark):
    rows = spark.range(3000).selectExpr("id % 7 AS g", "sqrt(id) AS v")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        few = quantiles.exact_quantiles(rows, ["g"], "v", [0.3], ["q"], group_bound=7)
        assert "SortMergeJoin" not in few._jdf.queryExecution().executedPlan().toString()
        assert sorted(few.collect()) == sorted(quantiles.exact_quantiles(rows, ["g"], "v", [0.3], ["q"]).collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
