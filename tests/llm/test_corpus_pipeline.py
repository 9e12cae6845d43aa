"""The pipeline over made-up documents: what goes, what stays and what changes."""

import random
import zlib

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_classifiers import sentence

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_decision_takes_effect(spark, scratch):
    rng = random.Random(3)
    texts = {i: " ".join(sentence(rng, 12) for _ in range(8)) for i in range(300)}
    for i in range(0, 300, 10):
        texts[i] = texts[i].upper().replace(" ", "!! ")  # junk
    texts[301] = texts[1] + " more"  # near copy
    passage = " ".join(sentence(rng, 10) for _ in range(7))
    texts[2] += " " + passage
    texts[302] = " ".join(sentence(rng, 15) for _ in range(15)) + " " + passage + " tail"
    texts[303] = "Clean words of a small house. secret = 'not0real0one' and green rivers."  # a made-up secret
    rows = [(i, t, "en", "s", len(t)) for i, t in texts.items()] + [(400, None, None, None, None), (401, "", "en", "s", 0), (None, "Small river.", "en", "s", 12)]
    docs = spark.createDataFrame(rows, COLUMNS)
    steps = []
    for n, (_, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, "")
        out.write.parquet(f"{scratch}/{n}")
        docs = spark.read.parquet(f"{scratch}/{n}")
        steps.append(docs)
    good, single, cut, masked, packed = steps
    for step in steps[:-1]:
        assert sorted(step.dtypes) == sorted(spark.createDataFrame([], COLUMNS).dtypes)
    ids = lambda df: {r.doc_id for r in df.select("doc_id").collect()}
    assert ids(good) == {None, 400, 401, *texts} - set(range(0, 300, 10))
    assert ids(single) == ids(good) - {301} == ids(cut) == ids(masked) == ids(packed)
    text = {r.doc_id: r.text for r in masked.collect()}
    assert passage in text[2] and text[302].endswith("tail") and "".join(passage.split()[5:60]) not in "".join(text[302].split())
    assert "not0real0one" not in text[303] and text[303].startswith("Clean words") and text[1] == texts[1]


def test_documents_without_doc_id_are_judged(spark):
    rng = random.Random(5)
    texts = [" ".join(sentence(rng, 12) for _ in range(8)) for _ in range(300)]
    junk = [t.upper().replace(" ", "!! ") for t in texts[:30]]
    rows = [(i if i % 2 else None, t) for i, t in enumerate(junk + texts[30:])]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], COLUMNS)
    assert sorted(r.text for r in corpus_pipeline.drop_junk(spark, docs, "").collect()) == sorted(texts[30:])
    rows = [(None, texts[0]), (None, texts[0]), (None, texts[0] + " more"), (7, texts[1]), (None, texts[1]), (None, texts[2]), (None, ""), (None, None), (None, None)]
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in rows], COLUMNS)
    got = [(r.doc_id, (r.text or "").removesuffix(" more")) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(got, key=str) == sorted([(None, texts[0]), (7, texts[1]), (None, texts[2]), *[(None, "")] * 3], key=str)


def test_secrets_are_masked_without_doc_id(spark):
    texts = ["A house. token=abcdefg is here.", "secret: hijklmnop opens the green door.", "Nothing but a small river runs here."]  # made-up secrets
    docs = spark.createDataFrame([(None, t, "en", "s", len(t)) for t in texts + texts[:1]], COLUMNS)
    got = sorted(r.text for r in corpus_pipeline.mask_secrets(spark, docs, "").collect())
    assert got == sorted(["A house. [SECRET] is here."] * 2 + ["[SECRET] opens the green door.", texts[2]])


def test_further_columns_may_have_any_name(spark, scratch):
    extra = ["_key", "key", "row", "kept_text", "path", "blob", "findings", "kept", "digest", "a.b"]
    rng = random.Random(6)
    texts = [" ".join(sentence(rng, 12) for _ in range(8)) for _ in range(60)]
    texts[5] += " token=abcdefg"  # a made-up secret
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in enumerate(texts)], COLUMNS)
    docs = docs.select("*", *[F.concat(F.lit(c), "doc_id").alias(c) for c in extra])
    for n, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, "").write.parquet(f"{scratch}/{n}")
        after = spark.read.parquet(f"{scratch}/{n}")
        assert after.columns == docs.columns
        docs = after
    rows = docs.collect()
    assert len(rows) == 60 and all(r[c] == f"{c}{r.doc_id}" for r in rows for c in extra)
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    assert all(len(p.ids) == p.length and zlib.crc32(np.array(p.ids, "<u4").tobytes()) == p.ids_crc32 for p in pieces)


def test_runs_over_a_folder(spark, scratch):
    spark.createDataFrame([(1, "A small house.", "en", "s", 14)], COLUMNS).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() > 0
    spark.createDataFrame([], COLUMNS).write.parquet(f"{scratch}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0
