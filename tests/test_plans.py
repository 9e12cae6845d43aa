"""Plan properties: no Python in the row path, ordered windows keyed by run and block."""

import re

import numpy as np
import pytest

from plume.operators import cleaning, features, sampling, selection, summary
from plume.plans import jobs
from plume.plans.context import Stages
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.fixture(scope="module")
def stages(spark):
    return Stages(spark, data_dir("sf0.001"))


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [
    lambda st: features.lag_features(st.read),
    lambda st: features.rolling_features(st.read),
    lambda st: features.training_matrix(st.read, st.runs, st.samples),
    lambda st: cleaning.interpolate_gaps(st.read),
    lambda st: summary.pulse_stats(st.clean),
    lambda st: summary.run_summary(st.clean),
])
def test_sample_plans_stay_in_the_jvm_and_split_runs(stages, build):
    plan = plan_of(build(stages))
    assert not any(node in plan for node in PYTHON_NODES)
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and any("_blk" in line for line in windows)


def test_sampling_sorts_no_whole_rows(spark):
    rows = spark.range(5000).selectExpr("id as uid", "id % 7 as pos", "repeat('x', 100) as wide")
    sample = sampling.sample_rows(rows, 700)
    assert sample.count() == 700 and "Sort" not in plan_of(sample) and "Exchange" not in plan_of(sample)
    copies = rows.where("uid < 3").union(rows.where("uid < 3")).union(rows.where("uid < 3"))
    assert [sampling.sample_rows(copies, n).count() for n in (0, 1, 3, 4, 8, 9, 20)] == [0, 1, 3, 4, 8, 9, 9]


def test_f_scores_against_numpy(spark, stages):
    data = selection.prepare(stages.matrix)
    rows = data.train.select(*data.features, "label").toPandas()
    y = rows["label"].to_numpy()
    got = {r.feature: r for r in selection.f_scores(spark, data).collect()}
    for f in data.features:
        x = rows[f].to_numpy()
        if x.std() == 0:
            assert got[f].r is None
            continue
        r = np.corrcoef(x, y)[0, 1]
        assert got[f].r == pytest.approx(r, rel=1e-6, abs=1e-9)
        assert got[f].f_score == pytest.approx(r * r / (1 - r * r) * (len(y) - 2), rel=1e-6)


def test_linear_importance_is_scaled_coefficient(spark):
    d = data_dir("sf0.001")
    imp = {(r.model, r.feature): r for r in jobs.feature_importance(spark, d).collect() if r.model == "ridge"}
    coef = {r.term: r.coefficient for r in jobs.fit_ridge(spark, d).collect()}
    scale = {r.feature: r.scale for r in jobs.standardize(spark, d).collect()}
    for f, s in scale.items():
        assert imp[("ridge", f)].importance == pytest.approx(abs(coef[f]) * s, rel=1e-9, abs=1e-12)
    assert sorted(r.rank for r in imp.values()) == list(range(1, len(scale) + 1))


def test_quantiles_aggregate_before_the_shuffle(spark):
    """No task needs a whole group: an exchange lies between the join and the final aggregation."""
    from plume.operators.quantiles import exact_quantiles
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = spark.range(100).selectExpr("id % 3 AS g", "id * 1.0D AS v")
        plan = plan_of(exact_quantiles(df, ["g"], "v", [0.5], ["median"]))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    above = plan[:plan.index("SortMergeJoin")]
    assert "Exchange hashpartitioning(g" in above and "partial_collect_list" in above[above.index("Exchange"):]


def test_malformed_runs_are_left_out_without_shuffling_samples(spark):
    st = Stages(spark, data_dir("sf0.001"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        matrix = features.training_matrix(st.read, st.runs, st.samples, run_bound=st.run_bound)
        plan = matrix._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    anti = [line for line in plan.splitlines() if "LeftAnti" in line]
    assert anti and all("BroadcastHashJoin" in line for line in anti)


def test_code_of_the_training_matrix_can_be_compiled(spark, stages, capsys):
    # Java only interprets methods of more than 8,000 bytes
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        features.training_matrix(stages.read, stages.runs, stages.samples, run_bound=stages.run_bound).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_samples_are_stored_without_columns_that_cleaning_no_longer_needs(stages, monkeypatch):
    stored = []
    monkeypatch.setattr(cleaning, "materialize", lambda df: stored.append(df.columns) or df)
    cleaning.clean_samples(stages.read, stages.audit, run_bound=stages.run_bound)
    assert stored == [[*cleaning.CLEAN_SAMPLE_COLUMNS, "_missing"]]
