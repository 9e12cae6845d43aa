"""Findings compared with Python's regular expressions; the secrets are made up for the test."""

import random
import re

import pytest
from pyspark.sql import functions as F

from plume.llm.secrets import RULES, Rule, describe, redact, scan_versions

PLAIN = [("assign", re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII), 2, 6),
         ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20), ("hex", re.compile(r"[0-9a-f]+"), 0, 24)]


def plain(text):
    found = [(m.start(), rank, kind, m.end()) for rank, (kind, rule, group, least) in enumerate(PLAIN)
             for m in rule.finditer(text or "") if len(m[group]) >= least]
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))


@pytest.fixture(scope="module")
def texts():
    """Made-up secrets in all positions, cut short, nested and beside wide characters."""
    rng = random.Random(2)
    parts = ["password", "Token", "API_KEY", "apikey", "secret", "=", ": ", "'", '"', " ", "\n", "🙂", "é", "abc12",
             "hunter2hunter2", "AKIA", "AKIA" + "X1" * 8, "0123456789abcdef" * 2, "deadbeef", "ſecret=abcdefg", "."]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 25))) for _ in range(400)]
    return texts + [None, "", "secret=token: abcdefgh", "AKIA" + "A" * 16, "f" * 24, "f" * 23, "token=" + "a" * 50_000]


def test_equals_plain_search(spark, texts, scratch):
    rows = [(i, t, "x") for i, t in enumerate(texts + texts[:50])]
    df = spark.createDataFrame(rows, "path long, content string, blob string")
    got = scan_versions(df, f"{scratch}/ledger").select("path", describe().alias("spans")).collect()
    assert sorted(tuple(r) for r in got) == [(i, plain(t)) for i, t, _ in rows]


def test_only_unseen_contents_are_scanned(spark, scratch):
    ledger = f"{scratch}/ledger"
    schema = "path string, content string"
    first = spark.createDataFrame([("a", "token=abcdefg"), ("b", "token=abcdefg"), (None, "x")], schema)
    scan_versions(first, ledger)
    assert spark.read.parquet(ledger).count() == 2
    later = first.union(spark.createDataFrame([("a", "nothing")], schema))
    got = scan_versions(later, ledger)
    assert spark.read.parquet(ledger).count() == 3
    assert sorted((r.path or "", len(r.findings)) for r in got.collect()) == [("", 0), ("a", 0), ("a", 1), ("b", 1)]
    newer = (Rule("assign", 2, "token=[a-z]+"), *RULES[1:])
    got = scan_versions(later, ledger, newer)
    entries = spark.read.parquet(ledger)
    assert entries.count() == 6 and entries.where(F.array_contains("rules", "hex/1")).count() == 3
    assert sorted(len(r.findings) for r in got.collect()) == [0, 0, 1, 1]


def test_repeated_rows_give_the_same_findings(spark, scratch):
    text = "token=abcdefg and secret: hijklmnop."  # made-up secrets
    df = spark.createDataFrame([("a", text), ("a", text), (None, text), (None, text)], "path string, content string")
    got = scan_versions(df, f"{scratch}/ledger").select(describe()).collect()
    assert [r[0] for r in got] == [plain(text)] * 4 and plain(text).count("assign") == 2


def test_redacted_text_keeps_the_rest(spark, scratch):
    df = spark.createDataFrame([(1, "é token='abcdefg' x " + "0a" * 12 + "!"), (2, "clean"), (3, "secret=" + "ab" * 12)],
                               "path long, content string")
    got = df.join(scan_versions(df, f"{scratch}/ledger"), "path").select("path", redact("content", "findings"))
    assert {tuple(r) for r in got.collect()} == {(1, "é [SECRET]' x [SECRET]!"), (2, "clean"), (3, "[SECRET]")}


def test_empty_table(spark, scratch):
    assert scan_versions(spark.createDataFrame([], "path long, content string"), f"{scratch}/ledger").count() == 0
