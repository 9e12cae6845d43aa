"""Every job that has a reference SQL statement returns exactly the rows of that statement."""

import pytest

from plume.oracles import ORACLE_SQL
from plume.operators import series
from plume.plans import jobs
from tests.conftest import data_dir
from tests.helpers import assert_matches_sql

NAMES = sorted(ORACLE_SQL)


@pytest.mark.parametrize("name", NAMES)
def test_odd_tables(spark, name):
    d = data_dir("odd")
    assert_matches_sql(getattr(jobs, name)(spark, d), d, name)


@pytest.mark.parametrize("name", ["run_summary", "clean_samples", "training_matrix", "read_runs"])
def test_smallest_scale(spark, name):
    d = data_dir("sf0.001")
    assert_matches_sql(getattr(jobs, name)(spark, d), d, name)


# Ordered work is split into position blocks; tiny blocks make every run span
# many blocks, so values must travel between blocks exactly.
@pytest.mark.parametrize("block", [1, 3, 64])
@pytest.mark.parametrize("name", ["lag_features", "rolling_features", "interpolate_gaps", "pulse_stats",
                                  "training_matrix", "clean_samples"])
def test_results_do_not_depend_on_blocks(spark, monkeypatch, block, name):
    monkeypatch.setattr(series, "BLOCK_SIZE", block)
    d = data_dir("odd")
    assert_matches_sql(getattr(jobs, name)(spark, d), d, name)


# Exact quantiles: a coarse sketch gives wide brackets, with many values inside and ties at the ends.
@pytest.mark.parametrize("name", ["active_stats", "iqr_outliers", "clean_samples"])
def test_quantile_brackets_are_exact(spark, monkeypatch, name):
    from plume.operators import quantiles
    monkeypatch.setattr(quantiles, "ACCURACY", 50)
    d = data_dir("odd")
    assert_matches_sql(getattr(jobs, name)(spark, d), d, name)
