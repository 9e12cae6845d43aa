"""Quoted test passages compared with a plain search over all windows; all texts are made up for the test."""

import random
import re

import pytest

from plume.llm.leaks import find_leaks, remove_leaks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FOLD = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def words(text):
    return WORD.findall((text or "").translate(FOLD))


def plain(docs, benchmark, window):
    tests = []
    for item, text in benchmark:
        w = words(text)
        width = min(window, len(w))
        tests += [(tuple(w[i:i + width]), item) for i in range(len(w) - width + 1) if width]
    out = []
    for doc, text in docs:
        w, hit, items = words(text), set(), set()
        for test, item in tests:
            for i in range(len(w) - len(test) + 1):
                if tuple(w[i:i + len(test)]) == test:
                    hit |= set(range(i, i + len(test)))
                    items.add(item)
        out.append((doc, len(w), len(hit), sorted(str(i) for i in items if i is not None)))
    return out


@pytest.fixture(scope="module")
def tables():
    """Few different words, so that windows repeat, overlap and touch each other."""
    rng = random.Random(5)
    vocabulary = ["a", "B", "c", "Ä", "ä", "9", "x1", "🙂"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", "\n", "-", ". ", "__"]) for _ in range(n))
    benchmark = [(i, text(rng.randrange(0, 9))) for i in range(40)] + [(3, "again a b c a"), (None, "c c b b a"), (50, None), (51, "?!")]
    docs = [(i, text(rng.randrange(0, 60))) for i in range(150)] + [(1000, None), (1001, ""), (1002, "--- "), (7, "b a"), (None, text(30)), (None, text(30))]
    return docs + docs[:5] + docs[-2:], benchmark


@pytest.mark.parametrize("window", [1, 4, 5, 10])
def test_equals_plain_search(spark, tables, window):
    docs, benchmark = tables
    got = find_leaks(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                     spark.createDataFrame(benchmark, "item_id long, text string"), window).collect()
    order = lambda rows: sorted(rows, key=repr)
    assert order((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got) == order(plain(docs, benchmark, window))
    for r in got:
        assert sum(s.after - s.first for s in r.spans) == r.n_hit
        assert all(a.after < b.first for a, b in zip(r.spans, r.spans[1:]))


def test_shuffled_set_gives_the_same(spark, tables, monkeypatch):
    docs, benchmark = (spark.createDataFrame(t, s) for t, s in zip(tables, ["doc_id long, text string", "item_id long, text string"]))
    want = sorted(map(repr, find_leaks(docs, benchmark).collect()))
    monkeypatch.setattr("plume.llm.leaks.BROADCAST_GRAMS", 0)
    assert sorted(map(repr, find_leaks(docs, benchmark).collect())) == want


def test_removal_keeps_other_text_and_columns(spark):
    quote = "one two three four five six seven eight nine ten eleven"
    rows = [(1, f"Before, (it) {quote.upper()}! After it - more words come here and go on for long. {quote} End.", "k", 1),
            (1, "another text", "k", 2), (None, quote, "k", 3), (None, "no id, clean", None, 4), (4, None, "k", 5), (5, "", "k", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string, key int")
    got = remove_leaks(docs, spark.createDataFrame([(1, quote)], "item_id long, text string"), most_hit=0.7)
    assert got.columns == docs.columns
    want = [(1, "Before, (it) After it - more words come here and go on for long. End.", "k", 1), *rows[1:2], *rows[3:]]
    assert sorted(map(tuple, got.collect()), key=lambda r: r[3]) == want


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in find_leaks(docs, none).collect()] == [(1, 2, 0, [], [])]
    assert find_leaks(docs.where("false"), none).count() == 0
