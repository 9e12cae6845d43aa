"""Streamed segmentation compared with a search over whole texts, and exact round trips."""

import math
import random

import pyarrow as pa

from plume.llm.pieces import SPACE, PieceModel, default_model, encode_pieces, with_decoded

TEXTS = [None, "", " ", "a", "a  b\n c\tZ ﬁ", "\n\n x", f"own {SPACE}{SPACE} sign", "日本語 🙂🙂 \x00 end ", "   ", "is" * 3000,
         "trailing  ", "Größe naïve coöperation", "f();\r\n  {\r\r\n\t}\r x"]


def whole(model, text):
    """Best score over all segmentations of the text at once."""
    best = [0.0] + [-math.inf] * len(text)
    for end in range(1, len(text) + 1):
        for begin in range(max(0, end - model.longest), end):
            found = model.pieces.get(text[begin:end])
            cost = found[0] if found else model.penalty if end - begin == 1 else -math.inf
            best[end] = max(best[end], best[begin] + cost)
    return best[-1]


def test_streamed_path_is_the_best():
    model = PieceModel(default_model())
    scores = {i: s for s, i in model.pieces.values()}
    rng = random.Random(8)
    for length in [1, 5, 40, 70, 900]:
        text = "".join(rng.choice(["e", "n", "t", "he", SPACE, "ing", "s", "日"]) for _ in range(length))
        ids = list(model.stream(text))
        assert "".join(model.bytes[i].decode() for i in ids) == text.replace(SPACE, " ")
        assert math.isclose(sum(scores[i] for i in ids), whole(model, text), rel_tol=1e-9)


def test_ids_leave_the_window_early():
    model = PieceModel(default_model())
    read = 0

    def chars():
        nonlocal read
        for char in "the end of this " * 200:
            read += 1
            yield char
    stream = model.stream(chars())
    next(stream)
    assert read <= 5 * model.longest


def test_long_units_pass_through_a_short_window(monkeypatch):
    model = PieceModel(default_model())
    rng = random.Random(4)
    unit = "".join(rng.choice(["e", "n", "the", "ing", "s", "日"]) for _ in range(20_000))
    want, sizes, path = list(model.stream([unit])), [], model._path
    monkeypatch.setattr(model, "_path", lambda text, back, end: sizes.append(len(text)) or path(text, back, end))
    ids, count = model.code([unit])
    assert ids.tolist() == want and count.tolist() == [len(want)]
    assert max(sizes) <= 12 * model.longest


def test_round_trip(spark):
    rng = random.Random(9)
    texts = TEXTS + ["".join(rng.choice(["ab", " ", "  ", "\n", "é", ".", "Th", SPACE]) for _ in range(rng.randrange(60))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)
    coded = encode_pieces(docs, default_model())
    assert {r.doc_id: r.text for r in with_decoded(coded, default_model()).collect()} == {i: t or "" for i, t in enumerate(texts)}
    assert {r.doc_id: r.text for r in encode_pieces(docs, default_model(), with_text=True).collect()} == {i: t or "" for i, t in enumerate(texts)}
    assert coded.where("doc_id < 2 and size(ids) > 0").count() == 0
    model = PieceModel(default_model())
    assert model.splits_at_spaces
    for r in coded.where("doc_id >= 2").limit(80).collect():  # units between spaces change nothing
        text = texts[r.doc_id]
        assert r.ids == model.code([" " + text if text else ""])[0].tolist()


def test_ids_that_form_no_text_are_replaced():
    model = PieceModel(default_model())
    half = [model.pieces[SPACE][1], model.byte_ids["é".encode()[0]]]
    assert model.decode(pa.array([half, None, []], pa.list_(pa.int32()))).to_pylist() == ["\ufffd", "", ""]
