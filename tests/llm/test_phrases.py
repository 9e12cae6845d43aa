"""Phrase scores compared with plain counting; all texts are made up for the test."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from plume.llm.phrases import PhraseTrie, _add_up, collocations

FOLD = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
SCHEMA = "doc_id long, text string, lang string, n int, phrase string"


def plain(docs, least, top, longest=5):
    n, f = Counter(), {}
    for _, text, lang, *_ in docs:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(FOLD)):
            w = re.findall("[^ \t]+", piece)
            n[lang] += len(w)
            for k in range(1, longest + 1):
                for i in range(len(w) - k + 1):
                    f.setdefault(lang, Counter())[tuple(w[i:i + k])] += 1
    out = []
    for lang, count in f.items():
        good = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in good.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and a >= count[p[i:j]]}
        rows = []
        for p, a in good.items():
            if p not in inside:
                cuts = [(1000 * a * n[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                rows.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, le, r, n[lang], -s) for i, (s, a, p, le, r) in enumerate(sorted(rows)[:top])]
    return out


@pytest.fixture(scope="module")
def docs():
    """Few words of skewed frequency, with set phrases among them."""
    rng = random.Random(8)
    words = ["the", "The", "of", "é", "É", "x-1", "🙂", "\x01", "rare", "a", "b", "c"]
    phrases = ["new york city hall", "once upon a time there", "of the"]
    part = lambda: rng.choice(phrases) if rng.random() < 0.2 else rng.choices(words, [2**-i for i in range(12)])[0]
    text = lambda n: "".join(part() + rng.choice([" "] * 9 + ["\t", ", ", ".", "\n", "  "]) for _ in range(n))
    rows = [(i, text(rng.randrange(0, 120)), rng.choice(["en", "en", "de", None, "und"]), i, "x") for i in range(120)]
    return rows + [(None, None, "en", None, None), (1, "", None, 1, ""), (2, " .,", "fr", 1, "")] + rows[:3]


@pytest.mark.parametrize("least,top", [(3, 2000), (8, 5)])
def test_equals_plain_counts(spark, docs, least, top):
    got = collocations(spark.createDataFrame(docs, SCHEMA).repartition(3), least, top)
    want = plain(docs, least, top)
    assert len(want) > 10 and sorted(map(tuple, got.collect())) == sorted(want)


def test_bursting_and_spilling_keep_all_counts(monkeypatch):
    monkeypatch.setattr("plume.llm.phrases.CONTAINER_PHRASES", 50)
    rng = np.random.default_rng(1)
    trie, seen, runs, depth = PhraseTrie(), Counter(), [], 0
    pool = rng.integers(0, 2**64, 3000, np.uint64)
    for _ in range(40):
        ids = rng.choice(pool, 400)
        seen.update(ids.tolist())
        trie.add(_add_up(np.stack([ids, ids, ids, np.ones(400, np.uint64)])))
        depth = max(depth, bool(trie.branches) and any(b.branches for b in trie.branches))
        runs += trie.spill(1000)
        assert len(trie) <= 1000
    runs += trie.spill(0)
    assert depth and len(trie) == 0 and all((np.diff(r[0].astype(float)) >= 0).all() for r in runs)
    total = _add_up(np.concatenate(runs, axis=1))
    assert dict(zip(total[0].tolist(), total[3].tolist())) == seen


def test_exact_beyond_64_bits(spark):
    from plume.llm.phrases import _scored
    a = 3 * 10**12 + 1
    rows = spark.createDataFrame([("en", "x y", a, [a + 7, a], [a + 9, a])], "lang string, phrase string, n long, firsts array<long>, lasts array<long>")
    got = _scored(rows, spark.createDataFrame([("en", 10**15 + 3)], "lang string, n long")).first()
    assert got.score == 1000 * a * (10**15 + 3) // ((a + 7) * (a + 9))


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
