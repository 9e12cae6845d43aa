"""Hard negatives compared with brute force over all pairs; the vectors are made up for the test."""

import numpy as np
import pytest

from plume.llm.negatives import hard_negatives, score_bounds
from tests.llm.test_vectors import SCHEMA, rows, usable


def plain(rows, step, k=5):
    good = {}
    for i, v, label, _ in rows:
        if i is not None and label is not None and usable(v):
            good[i] = (np.floor(256 * np.array(v)).astype(int), label)
    out = []
    for a, (v, label) in good.items():
        if a % step:
            continue
        scores = sorted((-int(v @ w), i, other == label) for i, (w, other) in good.items() if i != a)
        for p, positive, _ in [s for s in scores if s[2]][:k]:
            hard = [(i, -n) for n, i, same in scores if not same and 80 * -p <= 100 * -n <= 100 * -p][:k]
            out += [(a, positive, r + 1, i, -p, n) for r, (i, n) in enumerate(hard)]
    return sorted(out)


@pytest.mark.parametrize("blocks", [(4096, 16384), (7, 90)])
def test_equals_brute_force(spark, rows, blocks):
    rows = [r for r in rows if len(r[1] or [0] * 12) == 12] + [(None, rows[0][1], 1, 0), (8000, [0.0] * 12, 1, 0), (8001, [1e-4] * 12, 0, 0)]
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), "vec_id % 20 = 0", blocks=blocks)
    want = plain(rows, 20)
    assert len(want) > 500 and sorted(map(tuple, got.collect())) == want


def test_bounds_hold_for_every_pair():
    rng = np.random.default_rng(3)
    rows = np.floor(rng.normal(size=(400, 6)) * rng.uniform(1, 300, (400, 1)))
    refs = rng.normal(size=(5, 6))
    refs /= np.linalg.norm(refs, axis=1, keepdims=True)
    norm = np.linalg.norm(rows, axis=1)
    angles = np.arccos(np.clip(rows @ refs.T / np.maximum(norm, 1)[:, None], -1, 1))
    rows, norm, angles = (x[np.argsort(angles[:, 0])] for x in (rows, norm, angles))
    heads = np.arange(0, 400, 8)
    least, most = score_bounds(angles, norm, np.minimum.reduceat(angles, heads), np.maximum.reduceat(angles, heads),
                               np.minimum.reduceat(norm, heads), np.maximum.reduceat(norm, heads))
    scores = rows @ rows.T
    assert (np.repeat(least, 8, axis=1) <= scores).all() and (np.repeat(most, 8, axis=1) >= scores).all()
    assert (most < scores.max() / 4).any()


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(1, [1.0, 0.5], 1, 0), (100, [1.0], 1, 0), (2, [0.9], 2, 0)], SCHEMA)
    assert [tuple(r) for r in hard_negatives(df, "vec_id = 100").collect()] == [(100, 1, 1, 2, 65536, 256 * 230)]
    assert hard_negatives(df.where("vec_id < 3"), "vec_id = 100").count() == 0
    assert hard_negatives(df.where("false"), "vec_id = 100").count() == 0
