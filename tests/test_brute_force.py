"""Jobs without reference SQL, checked against brute-force pandas / NumPy versions."""

from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from plume.operators import evaluation, explore, sampling
from plume.plans import jobs
from tests.conftest import data_dir

D = data_dir("sf0.01")


@pytest.fixture(scope="module")
def table(spark):
    return jobs.run_table(spark, D)


def test_box_stats_by_split(table):
    pdf = table.toPandas()
    got = {(r.variable, r.group): r for r in explore.box_stats(table).where("group_by = 'split'").collect()}
    for (split, grp) in pdf.groupby("split"):
        v = grp["thrust_mean"].dropna().to_numpy()
        q1, med, q3 = np.percentile(v, [25, 50, 75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        r = got[("thrust_mean", split)]
        assert (r.q1, r.median, r.q3) == pytest.approx((q1, med, q3))
        assert r.whisker_low == pytest.approx(v[v >= lo].min()) and r.whisker_high == pytest.approx(v[v <= hi].max())
        assert r.n_fliers == int(((v < lo) | (v > hi)).sum()) and r["count"] == len(v)


def test_qq_points(table):
    rows = explore.qq_points(table).where("target = 'thrust_mean'").orderBy("i").collect()
    v = np.sort(table.toPandas()["thrust_mean"].dropna().to_numpy())
    n = len(v)
    mn = 0.5 ** (1 / n)
    m = [1 - mn if i == 1 else mn if i == n else (i - 0.3175) / (n + 0.365) for i in range(1, n + 1)]
    theo = np.array([NormalDist().inv_cdf(x) for x in m])
    assert [r.ordered for r in rows] == pytest.approx(list(v))
    assert [r.theoretical for r in rows] == pytest.approx(list(theo), rel=1e-9)
    slope, intercept = np.polyfit(theo, v, 1)
    assert rows[0].slope == pytest.approx(slope) and rows[0].intercept == pytest.approx(intercept)
    assert rows[0].r == pytest.approx(np.corrcoef(theo, v)[0, 1])


def test_degradation_curves(table):
    pdf = table.toPandas()
    got = explore.degradation_curves(table).toPandas()
    for split, grp in pdf.groupby("split"):
        units = sorted(grp["sn"].unique())[:3]
        sub = grp[grp["sn"].isin(units)]
        assert set(got[got["split"] == split]["uid"]) == set(sub["uid"])
        for sn, runs in sub.groupby("sn"):
            order = runs.sort_values(["cumulated_throughput", "uid"], na_position="last")["uid"].tolist()
            mine = got[got["sn"] == sn].sort_values("step")["uid"].tolist()
            assert mine == order


def test_scatter_points_counts(table):
    pdf = table.toPandas()
    want = sum(int((pdf[x].notna() & pdf[t].notna()).sum())
               for x in explore.SCATTER_X for t in explore.TARGETS)
    assert explore.scatter_points(table).count() == want


def test_grouped_histogram_counts(table):
    pdf = table.toPandas()
    got = explore.grouped_histogram(table).toPandas()
    for var in explore.GROUPED_SERIES:
        for split, grp in pdf.groupby("split"):
            sel = got[(got.variable == var) & (got.group_by == "split") & (got.group == split)]
            assert len(sel) == 30 and sel["count"].sum() == grp[var].notna().sum()
            assert sel["group_mean"].iloc[0] == pytest.approx(grp[var].mean())


def test_metrics_by_unit_against_pandas(spark):
    preds = jobs.predict(spark, D)
    runs = spark.read.parquet(f"{D}/firing_runs.parquet").dropDuplicates(["uid"]).select("uid", "sn")
    p = preds.where("model = 'ridge'").join(runs, "uid").toPandas()
    got = {r.sn: r for r in jobs.metrics_by_unit(spark, D).collect()}
    for sn, grp in p[(p.sn >= 13) & (p.sn <= 24)].groupby("sn"):
        e = grp["label"] - grp["prediction"]
        r = got[sn]
        assert r.unit == f"SN{sn:02d}" and r.points == len(grp)
        assert r.rmse == pytest.approx(np.sqrt((e ** 2).mean()))
        tss = ((grp["label"] - grp["label"].mean()) ** 2).sum()
        assert r.r2 == pytest.approx(1 - (e ** 2).sum() / tss)


def test_sampling_is_exact_and_repeatable(spark):
    m = jobs.training_matrix(spark, D).where("split = 'train'")
    n = m.count()
    a = sampling.sample_rows(m, 1000, seed=42)
    b = sampling.sample_rows(m.repartition(7), 1000, seed=42)
    keys_a = {(r.uid, r.pos) for r in a.select("uid", "pos").collect()}
    assert len(keys_a) == 1000 and keys_a == {(r.uid, r.pos) for r in b.select("uid", "pos").collect()}
    c = sampling.sample_rows(m, 1000, seed=7)
    assert keys_a != {(r.uid, r.pos) for r in c.select("uid", "pos").collect()}
    assert sampling.sample_rows(m, n + 5).count() == n
    f = sampling.sample_fraction(m, 0.2)
    assert f.count() == int(np.floor(n * 0.2))
    rows = [(r.uid, r.pos) for r in f.select("uid", "pos").collect()]
    assert rows == sorted(rows)


def test_ranks_of_large_tables_have_no_gaps(spark):
    """Wide rows, so that the sort has many partitions and their bounds depend on what is read."""
    from plume.sources.tables import list_run_files
    n = 400_000
    files = spark.range(n).select(
        F.concat(F.lit("train/"), F.sha2(F.col("id").cast("string"), 256), F.lit(".csv")).alias("path"),
        F.col("id").alias("size_bytes"), F.lit(None).cast("string").alias("header"))
    rows = list_run_files(files).toPandas().sort_values("ordinal")
    assert rows.ordinal.tolist() == list(range(1, n + 1)) and rows.path.is_monotonic_increasing and rows.size_bytes.nunique() == n
    some = sampling.sample_fraction(files.withColumn("uid", F.col("size_bytes") % 9), 0.3, keys=("uid", "size_bytes")).toPandas()
    assert len(some) == some.size_bytes.nunique() == int(n * 0.3)


def test_prediction_scatter_axis(spark):
    preds = jobs.predict(spark, D)
    got = evaluation.prediction_scatter(preds).where("model = 'ridge'")
    p = preds.where("model = 'ridge'").toPandas()
    pooled = np.concatenate([p["label"].to_numpy(), p["prediction"].to_numpy()])
    lo, hi = np.percentile(pooled, [0.1, 99.9])
    r = got.first()
    assert r.axis_min == pytest.approx(max(0.0, lo - 0.05 * (hi - lo)))
    assert r.axis_max == pytest.approx(hi + 0.05 * (hi - lo))
    assert got.count() == min(10_000, len(p))
    assert got.where(F.abs(F.col("abs_error") - F.abs(F.col("label") - F.col("prediction"))) > 1e-12).count() == 0


def test_pair_histogram_against_numpy(spark):
    rng = np.random.default_rng(2)
    a, b = rng.normal(size=200), rng.integers(0, 5, 200) * 0.1
    rows = [(["train", "test"][i % 2], None if i % 9 == 0 else float(a[i]), float(b[i]), 3.0, None) for i in range(200)]
    table = spark.createDataFrame(rows, "split string, a double, b double, c double, d double")
    got = {tuple(r)[:5]: tuple(r)[5:] for r in explore.pair_histogram(table, 7, ("a", "b", "c", "d")).collect()}
    values = {v: np.array([r[i + 1] for r in rows], float) for i, v in enumerate("abc")}
    edges = {v: np.histogram_bin_edges(x[~np.isnan(x)], 7) for v, x in values.items()}
    want = {}
    for x, y in ("aa", "ab", "ac", "bb", "bc", "cc"):
        for split in ("train", "test"):
            here = np.array([r[0] == split for r in rows]) & ~np.isnan(values[x]) & ~np.isnan(values[y])
            counts = np.histogram2d(values[x][here], values[y][here], bins=[edges[x], edges[y]])[0]
            want |= {(x, y, split, i, j): (edges[x][i], edges[y][j], counts[i, j]) for i, j in np.argwhere(counts).tolist()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)
