"""Packed pieces put together again and compared with the tokenizer's ids of whole texts."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from plume.llm.packing import pack
from plume.llm.tokens import default_tokenizer

TEXTS = [None, "", "  ", "Hello, WORLD's end.", "it's<|endoftext|>x <|startoftext|>", "é ́a \xa0\xa0b c", "n" * 9000,
         "1234 5.6\t\n''ve '", "ΑΣ ΑΣ. İI ﬁ 日本語 🙂🙂"]


@pytest.mark.parametrize("length", [64, 2048])
def test_every_id_once(spark, length):
    rng = random.Random(3)
    texts = TEXTS + [" ".join(rng.choice(["Ab", "the", "c,", "xyz9", "Ünd"]) for _ in range(rng.randrange(900)))
                     for _ in range(200)]
    docs = spark.createDataFrame([(i - 3, t, 9) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    rows = pack(docs.repartition(3), default_tokenizer(), length).collect()
    whole = Tokenizer.from_file(default_tokenizer())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for r in sorted(pieces.pop(i - 3), key=lambda r: r.start):
            assert r.start == at and r.length > 0 and r.doc_tokens == len(ids)
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    assert not pieces
    for parts in sequences.values():
        at = 0
        for r in sorted(parts, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= length and at & (at - 1) == 0 or at == length


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), default_tokenizer()).count() == 0
