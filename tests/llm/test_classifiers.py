"""Quality and toxicity models on held-out made-up texts, and the forward-backward pass against all paths."""

import itertools
import math
import random

import numpy as np
import pyarrow as pa
import pytest

from pyspark.sql import functions as F

from plume.llm.quality import score_quality
from plume.llm.toxicity import FEATURES, TRAIN_BYTES, Chain, fit_chain, score_toxicity, training_texts

PLAIN = ["the", "house", "river", "of", "small", "walks", "and", "green", "slowly", "a", "über", "près"]


def sentence(rng, n):
    words = [rng.choice(PLAIN) + rng.choice(["", str.lower("n"), "er"]) for _ in range(n)]
    return " ".join(words).capitalize() + "."


def test_marginals_equal_sum_over_paths():
    chain = Chain(np.zeros(FEATURES), enter=-1.3, leave=-0.4, begin=-0.9)
    emission, offsets = np.array([0.5, -1.0, 2.0, 0.3, -0.2, 1.1]), np.array([0, 4, 4, 5, 6])
    toxic, entered = chain.marginals(emission, offsets)
    for a, b in zip(offsets[:-1], offsets[1:]):
        total, single, enters = 0.0, np.zeros(b - a), np.zeros(b - a)
        for path in itertools.product([0, 1], repeat=b - a):
            score = sum(e for e, s in zip(emission[a:b], path) if s) + (chain.begin if path and path[0] else 0)
            score += sum({(0, 1): chain.enter, (1, 0): chain.leave}.get(step, 0) for step in itertools.pairwise(path))
            weight = math.exp(score)
            total += weight
            single += weight * np.array(path)
            enters += weight * np.array([s and (i == 0 or not path[i - 1]) for i, s in enumerate(path)], float)
        assert np.allclose(toxic[a:b], single / total) and np.allclose(entered[a:b], enters / total)


def test_toxic_spans(spark):
    """The insults are invented words."""
    rng = random.Random(6)
    rows, labels = [], []
    for i in range(400):
        text, toxic = sentence(rng, rng.randrange(5, 60)), int(i % 4 == 0)
        if toxic:
            words = text.split(" ")
            words[rng.randrange(len(words))] = rng.choice(["Grobnik!", "zzork", "zzorkish,"])
            text = " ".join(words)
        rows.append((i, text, "x"))
        labels.append((i, toxic))
    docs = spark.createDataFrame(rows + [(500, None, ""), (501, "", ""), (None, "zzork", "")], "doc_id long, text string, toxic string")
    known = spark.createDataFrame([x for x in labels if x[0] < 300] + [(7777, None)], "doc_id long, toxic int")
    chain = fit_chain(*training_texts(docs, known))
    got = {r.doc_id: r for r in score_toxicity(docs.repartition(3), chain).collect()}
    assert len(got) == 403 and all(0 <= r.score <= 1 for r in got.values())
    assert np.mean([(got[i].score >= 0.5) == toxic for i, toxic in labels[300:]]) > 0.97
    assert got[500].score < 0.5 and got[501].spans == [] and got[None].score >= 0.5
    found = {rows[i][1][s.start:s.end].lower() for i in range(300, 400) for s in got[i].spans}
    assert {"grobnik", "zzork"} <= found


def test_long_texts_leave_room_for_the_others(spark):
    labels = spark.range(60).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("toxic"))
    first, second, third = [r.doc_id for r in labels.orderBy(F.xxhash64("doc_id")).limit(3).collect()]
    size = (F.when(F.col("doc_id") == first, TRAIN_BYTES + 1).when(F.col("doc_id") == second, TRAIN_BYTES * 3 // 4)
            .when(F.col("doc_id") == third, TRAIN_BYTES * 2 // 3).otherwise(100))
    docs = labels.select("doc_id", F.rpad(F.lit("a"), size, " b").alias("text"))
    texts, label = training_texts(docs, labels)
    assert sorted(map(len, texts.to_pylist())) == [100] * 57 + [TRAIN_BYTES * 2 // 3]
    assert len(label) == 58 and min(label.sum(), (1 - label).sum()) >= 27


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    chain = fit_chain(*training_texts(docs, spark.createDataFrame([], "doc_id long, toxic int")))
    assert 0 <= score_toxicity(docs, chain).first().score <= 1


def test_quality(spark):
    rng = random.Random(12)
    rows, junk = [], set()
    for i in range(600):
        text = "\n".join(sentence(rng, rng.randrange(6, 30)) for _ in range(rng.randrange(1, 6)))
        if i % 8 == 0:
            junk.add(i)
            text = rng.choice([lambda t: " ".join(w + " " + w + " " + w for w in t.split()), lambda t: t.upper().replace(" ", "!! "),
                               lambda t: t.replace(" ", " | "), lambda t: t.replace(" ", "### ")])(text)
        rows.append((i, text, 1.0))
    odd = [(700, None, 0.0), (701, "", 0.0), (702, "Yes.", 0.0), (None, rows[1][1], 0.0), (1, rows[1][1], 1.0)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, score double").repartition(3)
    got = score_quality(docs).collect()
    assert len(got) == 605
    kept = {r.doc_id: r.kept for r in got}
    assert all(kept[i] for i in kept if i not in junk)
    assert np.mean([not kept[i] for i in junk]) > 0.95
    assert score_quality(docs.where("doc_id < 0")).count() == 0
