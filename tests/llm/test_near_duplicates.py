"""Near duplicates compared with all pairs of full shingle sets."""

import random
import re

import pytest
from pyspark.sql import functions as F

from plume.llm.components import connected_components
from plume.llm.near_duplicates import near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text, size):
    words = WORD.findall((text or "").translate(FOLD))
    if len(words) < size:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i:i + size]) for i in range(len(words) - size + 1))


def reachable(ids, links):
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies with a few changed words, short texts, case changes and empty texts."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 7)))
    rows = []
    for group in range(40):
        base = [word() for _ in range(rng.choice([3, 4, 5, 6, 9, 20, 60, 150]))]
        for copy in range(rng.choice([1, 2, 3, 12])):
            words = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 12 + (len(base) < 10))):
                words[rng.randrange(len(words))] = word()
            if copy % 4 == 3:
                words.append(word())
            text = (" " if copy % 2 else "\n").join(words)
            rows.append((len(rows) * 3 + 5, text.upper() if copy % 5 == 4 else text))
    rows += [(2, None), (3, ""), (4, "  "), (10_001, rows[0][1]), (10_002, rows[0][1]), (10_002, rows[0][1])]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("block_words", [4_000_000, 900])
def test_equals_all_pairs(spark, rows, block_words):
    docs = spark.createDataFrame([(d, t, 0) for d, t in rows], "doc_id long, text string, band int")
    got = near_duplicates(docs.repartition(4), shingle_words=4, block_words=block_words).collect()
    sets = {d: shingles(t, 4) for d, t in rows}
    ids = sorted(sets)
    links = [(a, b) for i, a in enumerate(ids) for b in ids[:i] if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = reachable(ids, links)
    assert len(got) == len(rows) and len(set(want.values())) < len(ids) - 30
    for r in got:
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), want[r.doc_id], want[r.doc_id] == r.doc_id)


def test_odd_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(docs).count() == 0
    docs = spark.createDataFrame([(None, "a b"), (1, "a b")], "doc_id long, text string")
    assert {tuple(r) for r in near_duplicates(docs).collect()} == {(None, 1, None, True), (1, 1, 1, True)}


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(5, i) for i in range(200, 400)] + [(7, 7), (None, 3), (300, 5)]
    edges = spark.createDataFrame(chain + star, "x long, y long")
    got = {r.id: r.component_id for r in connected_components(edges).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 5 for i in [5, *range(200, 400)]}
