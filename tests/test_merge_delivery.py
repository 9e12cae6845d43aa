"""Delivered runs brought into a run table; all rows are made up for the test."""

from plume.operators.cleaning import FLAG_COLUMNS
from plume.operators.summary import SUMMARY_COLUMNS
from plume.plans import pipelines
from plume.sources.tables import REGISTER_COLUMNS


def frame(spark, rows, columns):
    kinds = {c: "boolean" if c in FLAG_COLUMNS else "string" if c in ("filename", "test_mode", "split", "path", "status") else
             "long" if c in ("uid", "test_id", "sn", "pulses_count") else "double" for c in columns}
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], ", ".join(f"{c} {k}" for c, k in kinds.items()))


def test_delivered_runs_replace_and_extend(spark, scratch):
    register = frame(spark, [dict(uid=u, filename=f"f{u}", sn=2, split="train", test_mode="kept") for u in (1, 2, 3)],
                     [*REGISTER_COLUMNS, "split"])
    columns = [*register.columns, *SUMMARY_COLUMNS]
    table = frame(spark, [dict(uid=u, filename=f"f{u}", sn=2, split="train", test_mode="kept", thrust_mean=0.5) for u in (1, 2)], columns)
    files = [("test/00009_004_SN14_5.5bars_on_off.csv", 9, "ok", 9.0), ("train/00009_001_SN01_5bars_late.csv", 9, "ok", 1.0),
             ("train/2_anything.csv", 2, "ok", 2.0), ("train/3_003_SN02_5bars_x.csv", 3, "ok", 3.0),
             ("train/8_unreadable.csv", 8, "ok", 8.0), ("train/notes.csv", None, "ok", 7.0),
             ("train/1_001_SN02_5bars_x.csv", 1, "empty", None)]
    delivery = frame(spark, [dict(path=p, uid=u, status=s, split=p.split("/")[0], thrust_mean=m) for p, u, s, m in files],
                     ["path", "uid", "split", "status", *SUMMARY_COLUMNS])
    merged = pipelines.merge_delivery(table, register, delivery, f"{scratch}/one")
    assert merged.columns == columns
    got = {r.uid: r for r in merged.collect()}
    assert {u: r.thrust_mean for u, r in got.items()} == {1: 0.5, 2: 2.0, 3: 3.0, 9: 9.0} and merged.count() == 4
    new = got[9]
    assert (new.filename, new.test_id, new.sn, new.test_pressure, new.test_mode, new.split, new.vl1, new.anomaly_code) == (
        "00009_004_SN14_5.5bars_on_off.csv", 4, 14, 5.5, "on_off", "test", None, None)
    assert got[3].test_mode == "kept"
    assert {r.path for r in spark.read.parquet(f"{scratch}/one/set_aside").collect()} == {"train/8_unreadable.csv", "train/notes.csv"}
    again = pipelines.merge_delivery(merged, register, delivery, f"{scratch}/two")
    assert sorted(map(str, again.collect())) == sorted(map(str, merged.collect()))
