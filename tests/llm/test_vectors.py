"""Vector search and near-duplicate vectors compared with brute force over all pairs."""

import numpy as np
import pytest

from plume.llm.exact_search import top_matches
from plume.llm.near_vectors import near_vectors
from tests.llm.test_near_duplicates import reachable

SCHEMA = "vec_id long, embedding array<float>, label int, part int"


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors: random ones, groups of near copies, exact copies and unusable ones."""
    rng = np.random.default_rng(4)
    base = rng.normal(size=(60, 12))
    rows = []
    for i in range(700):
        v = base[i % 60 if i < 400 else 0] * rng.uniform(0.5, 2) + rng.normal(size=12) * rng.choice([0.03, 0.15, 0.6])
        rows.append((i * 5 - 50, [float(np.float32(x)) for x in v], int(i % 60 % 3), 0))
    rows += [(5001, rows[0][1], 0, 0), (5002, rows[0][1], None, 0), (5003, None, 0, 0), (5004, [0.0] * 12, 0, 0),
             (5005, [float("nan")] + [1.0] * 11, 0, 0), (5006, [None] + [1.0] * 11, 0, 0), (5007, [], 0, 0),
             (5050, [float("inf")] * 12, 1, 0), (5100, rows[0][1], 0, 0)]
    return rows


def usable(v):
    return bool(v) and all(x is not None and np.isfinite(x) for x in v)


@pytest.mark.parametrize("cell,block", [(1000, 2048), (40, 60)])
def test_near_vectors_equal_all_pairs(spark, rows, cell, block):
    got = near_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), cell_vectors=cell, block_vectors=block).collect()
    good = [r for r in rows if usable(r[1]) and any(r[1]) and r[2] is not None]
    m = np.array([r[1] for r in good])
    m /= np.linalg.norm(m, axis=1, keepdims=True)
    label = np.array([r[2] for r in good])
    near = (m @ m.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    links = {r[0]: int(n) for r, n in zip(good, near.sum(axis=1))}
    root = reachable([r[0] for r in rows], [(good[i][0], good[j][0]) for i, j in zip(*np.nonzero(near))])
    assert sum(links.values()) > 1000
    assert sorted(tuple(r) for r in got) == sorted((r[0], links.get(r[0], 0), root[r[0]], root[r[0]] == r[0]) for r in rows)


@pytest.mark.parametrize("blocks", [(4096, 16384), (5, 60)])
def test_search_equals_brute_force(spark, rows, blocks):
    df = spark.createDataFrame(rows, SCHEMA)
    got = top_matches(df.where("vec_id % 50 = 0"), df, query_block=blocks[0], candidate_block=blocks[1]).collect()
    good = [(r[0], np.floor(256 * np.array(r[1])).astype(int)) for r in rows if usable(r[1])]
    want = []
    for q, v in good:
        if q % 50 == 0:
            best = sorted((-int(v @ w), i) for i, w in good if i != q)[:5]
            want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert sorted(tuple(r) for r in got) == sorted(want)


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(1, [1.0], 1, 0), (50, [2.0, 1.0], 1, 0)], SCHEMA)
    assert [tuple(r) for r in top_matches(df.where("vec_id = 50"), df).collect()] == [(50, 1, 1, 256 * 512)]
    none = df.where("vec_id < 0")
    assert top_matches(none, none).count() == 0 and near_vectors(none).count() == 0
