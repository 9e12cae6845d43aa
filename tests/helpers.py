"""Comparison helpers shared by the tests."""

import math

import duckdb

from plume.oracles import ORACLE_SQL

TABLES = ["firing_runs", "sensor_samples", "series_files"]


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (list, tuple, dict)):
        return v.item()
    return v


def _key(row):
    return repr(tuple(round(x, 3) if isinstance(x, float) else x for x in row))


def close(a, b, rel=1e-7):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= rel * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def assert_same_rows(spark_rows, cols, other_rows, what=""):
    a = sorted([tuple(_norm(r[c]) for c in cols) for r in spark_rows], key=_key)
    b = sorted([tuple(_norm(x) for x in r) for r in other_rows], key=_key)
    assert len(a) == len(b), f"{what}: {len(a)} rows against {len(b)}"
    for x, y in zip(a, b):
        assert all(close(p, q) for p, q in zip(x, y)), f"{what}: {x} != {y}"


def assert_matches_sql(df, data_dir: str, name: str):
    con = duck(data_dir)
    rel = con.execute(ORACLE_SQL[name])
    cols = [d[0] for d in rel.description]
    rows = rel.fetchall()
    missing = [c for c in df.columns if c not in cols]
    assert not missing, f"{name}: columns {missing} not in the SQL result"
    idx = [cols.index(c) for c in df.columns]
    assert_same_rows(df.collect(), df.columns, [tuple(r[i] for i in idx) for r in rows], name)
