"""Copies removed and cells filled while cleaning, against cases worked by hand."""

from plume.operators import cleaning
from plume.sources.tables import REGISTER_COLUMNS

LINE = "uid long, pos long, split string, time_s double, time_text string, ton long, thrust double, mfr double, vl long, anomaly_code string"


def test_sample_counts(spark):
    rows = [
        (1, 0, "train", 0.0, None, 1, 2.0, None, 0, "0"),   # flow filled from the next line
        (1, 1, "train", 0.1, None, 1, None, 4.0, 0, "0"),   # thrust filled
        (1, 2, "train", 0.1, None, 1, 2.0, 4.0, 0, "0.0"),  # equal to the line before once that is filled
        (1, 3, "train", 0.1, None, None, 2.0, 4.0, None, "x"),  # command filled, then equal as well
        (2, 0, "train", None, None, 0, None, 1.0, 0, "0"),  # time filled; no thrust in the whole run
        (3, 0, "train", None, None, None, None, None, 0, "0"),  # of a run that is not usable
    ]
    read = spark.createDataFrame(rows, LINE)
    audit = spark.createDataFrame([(1, "ok"), (2, "ok"), (3, "malformed")], "uid long, status string")
    counted = cleaning.clean_samples_counted(read, audit)
    assert {tuple(r) for r in cleaning.work_done(counted, ("uid",)).collect()} == {(1, 2, 3), (2, 0, 1)}
    assert tuple(cleaning.work_done(counted).first()) == (2, 4)
    assert {(r.uid, r.pos) for r in counted.collect()} == {(1, 0), (1, 1), (2, 0)}
    assert tuple(cleaning.work_done(counted.where("false")).first()) == (0, 0)


def test_register_counts(spark):
    full = dict(uid=1, filename="a.csv", test_id=3, sn=2, test_pressure=5.0, test_mode="m", vl1="True", vl2="False",
                vl3="False", anomalous="False", anomaly_code="0", cumulated_throughput=1.0, cumulated_on_time=1.0,
                cumulated_pulses=1.0)
    rows = [full, full, {**full, "vl2": None}, {**full, "uid": 2, "test_mode": None, "vl1": "junk", "anomaly_code": None}]
    kinds = {int: "long", float: "double", str: "string"}
    runs = spark.createDataFrame([tuple(r[c] for c in REGISTER_COLUMNS) for r in rows],
                                 ", ".join(f"{c} {kinds[type(full[c])]}" for c in REGISTER_COLUMNS))
    counted = cleaning.clean_runs_counted(runs)
    assert {(r.uid, r.n_copies, r.n_filled) for r in counted.collect()} == {(1, 2, 1), (2, 0, 2)}
    assert cleaning.clean_runs(runs).columns == [*REGISTER_COLUMNS, "split"]
