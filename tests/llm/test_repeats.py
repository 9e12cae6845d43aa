"""Repeated passages compared with a plain dictionary of all windows."""

import hashlib
import random
import re
import subprocess
import sys

import pytest

from plume.llm.repeats import find_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(rows, window):
    first = {}
    for doc, text in rows:
        words = WORD.findall(text or "")
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            if doc is not None:
                first[key] = min(first.get(key, doc), doc)
    out = []
    for doc, text in rows:
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - window + 1):
            if doc is not None and first[tuple(words[i:i + window])] < doc:
                gone.update(range(i, i + window))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        out.append((doc, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept))
    return out


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: shared passages, copies, repeats within a text, odd white space and empty texts."""
    rng = random.Random(5)
    vocabulary = ["alpha", "bé", "c", "delta", "e", "fox", "g" * 40, "日本"]
    passage = [rng.choice(vocabulary) for _ in range(30)]
    rows = []
    for doc in range(120):
        words = [rng.choice(vocabulary) for _ in range(rng.randrange(0, 60))]
        if doc % 3 == 0:
            at = rng.randrange(len(words) + 1)
            words[at:at] = passage[rng.randrange(5):]
        if doc % 10 == 7:
            words = words[:15] * 3
        rows.append((doc * 7 - 40, rng.choice(["", " ", "\n"]) + rng.choice([" ", "\t\n ", "\x0b"]).join(words)))
    rows += [(1000, rows[3][1]), (1001, rows[3][1]), (1002, None), (1003, ""), (1004, " \n"), (None, rows[3][1]),
             (1005, "solo"), (1001, rows[3][1]), (1006, "the " * 400)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("bucket_words", [3_000_000, 40])
def test_equals_plain_search(spark, rows, bucket_words):
    docs = spark.createDataFrame([(d, t, 1, "x") for d, t in rows], "doc_id long, text string, first int, bucket string")
    got = find_repeats(docs.repartition(5), window=12, bucket_words=bucket_words, with_text=True).collect()
    want = plain(rows, 12)
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted([tuple(r)[:4] for r in got], key=key) == sorted([w[:4] for w in want], key=key)
    kept = {w[0]: w[4] for w in want}
    assert sum(r.n_removed > 0 for r in got) > 20
    for r in got:
        assert (r.kept_text is None) == (r.n_removed == 0)
        if r.kept_text is not None:
            assert " ".join(WORD.findall(r.kept_text)) == kept[r.doc_id]


def test_short_documents_alone_in_a_partition(spark):
    rows = [(n, " ".join(f"w{i}" for i in range(n))) for n in range(1, 61)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, len(rows)), "doc_id long, text string")
    got = find_repeats(docs, window=50).collect()
    assert sorted(tuple(r) for r in got) == [w[:4] for w in plain(rows, 50)]


def test_sorting_takes_little_memory():
    """Forty MB of packed strings in many buckets, sorted in a process of its own."""
    code = """
import numpy as np, pyarrow as pa
from plume.llm.repeats import _sort_buckets
def batches():
    for n in range(40):
        text = " ".join(f"w{(i * i + n) % 977}" for i in range(75))
        k = 1_000_000 // len(text)
        yield pa.record_batch([pa.array(np.sort(np.arange(k) % 50) + 50 * n), pa.array(np.arange(k)), pa.array(np.zeros(k, int)), pa.array([text] * k)],
                              ["bucket", "doc_id", "first", "packed"])
def most():
    return int(next(l.split()[1] for l in open("/proc/self/status") if l.startswith("VmHWM"))) / 1024
before = most()
assert sum(b.num_rows for b in _sort_buckets(50)(batches())) > 1000
print(most() - before)
"""
    grown = float(subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True).stdout)
    assert grown < 150


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert find_repeats(docs).count() == 0
