"""SentencePiece vocabularies: best segmentation of streamed text, and decoding.

The best path through a text is found from left to right. Only the last positions that a piece can
still reach back to are open; as soon as the best paths to all of them run through one boundary,
the ids before it are final and leave the window. Memory depends on the longest piece, not on the text,
but where a text repeats one pattern, so that several paths run side by side until it ends.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from plume.llm.text import SLICE_BYTES, Words, slices
from plume.llm.tokens import IdStore

SPACE = "▁"
# Stands for a space sign that is part of the text itself; it never is in a vocabulary.
_OWN_SPACE = "\ud800"


def default_model(name: str = "piece_bpe_32k.model") -> str:
    """Path of a model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Units(Words):
    """Stretches of text between which no piece can lie: each begins at a space after another character,
    or is one of the ``lone`` bytes, which no piece holds. They cover the whole text."""

    def __init__(self, texts: pa.Array, lone: np.ndarray):
        self.lone = lone
        super().__init__(texts)

    def _find(self, bounds: np.ndarray, n: int, plain: bool) -> None:
        lone, space = self.lone[self.data], self.data == 32
        first = lone | space
        first[1:] &= ~(space[1:] & space[:-1])
        first[1:] |= lone[:-1]
        first[bounds[:-1][bounds[:-1] < n]] = True
        self.start = np.flatnonzero(first)
        self.end = np.append(self.start[1:], n)[:len(self.start)]
        self.offsets = np.searchsorted(self.start, bounds)


class PieceModel:
    """Pieces of a model file with their log probabilities.

    A merge-based model only ranks its pieces; their probabilities then follow Zipf's law.
    """

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        normal = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        scores = [model.get_score(i) for i in normal]
        if all(s == int(s) for s in scores):
            scores = [-math.log(rank + 2) for rank in range(len(normal))]
        self.pieces = {model.id_to_piece(i): (s, i) for i, s in zip(normal, scores)}
        self.byte_ids = {int(model.id_to_piece(i)[3:-1], 16): i for i in ids if model.is_byte(i)}
        self.unknown = model.unk_id()
        self.longest = max(map(len, self.pieces))
        self.penalty = min(scores) - 10
        # log probability of each piece; minus infinity for what only begins one
        self.table = {p[:n]: -math.inf for p in self.pieces for n in range(1, len(p))} | {p: s for p, (s, _) in self.pieces.items()}
        self.splits_at_spaces = not any(SPACE in p.lstrip(SPACE) for p in self.pieces)
        held = set().union(*self.pieces)
        self.lone = np.array([b < 32 and chr(b) not in held for b in range(256)])
        self.bytes = [b""] * len(ids)
        for piece, (_, i) in self.pieces.items():
            self.bytes[i] = piece.replace(SPACE, " ").encode()
        for byte, i in self.byte_ids.items():
            self.bytes[i] = bytes([byte])
        self.spelling = np.frombuffer(b"".join(self.bytes), np.uint8)
        self.ends = np.cumsum([len(b) for b in self.bytes])

    def _single(self, char: str) -> list[int]:
        """Ids of a character without a piece: its bytes."""
        raw = SPACE.encode() if char == _OWN_SPACE else char.encode()
        return [self.byte_ids.get(b, self.unknown) for b in raw]

    def stream(self, parts: Iterable[str]) -> Iterator[int]:
        """Ids of the best segmentation of a text that comes in parts, each as soon as it is certain."""
        longest, find = self.longest, self.table.get
        text, done = "", 0  # the window, and how many of its positions have been stepped on from
        score, back = [0.0], [0]  # by position: of the best path to it, and where its last piece begins
        enough = 4 * longest  # positions in the window before paths are compared
        for part in chain(parts, [None]):
            if part is not None:
                text += part
                score += [-math.inf] * len(part)
                back += [0] * len(part)
            size = len(text)
            stop = size if part is None else max(done, size - longest + 1)
            for begin in range(done, stop):
                here = score[begin]
                for end in range(begin + 1, min(begin + longest, size) + 1):
                    found = find(text[begin:end])
                    if found is None:
                        break
                    if here + found > score[end]:
                        score[end], back[end] = here + found, begin
                if here + self.penalty > score[begin + 1] and text[begin] not in self.pieces:
                    score[begin + 1], back[begin + 1] = here + self.penalty, begin
            done = stop
            if done >= enough:
                open_ = {i for i in range(done, size + 1) if score[i] > -math.inf}
                while len(open_) > 1:  # step back from the last one until all paths have met
                    last = max(open_)
                    open_.remove(last)
                    open_.add(back[last])
                met = open_.pop()
                if met:
                    yield from self._path(text, back, met)
                    text, score, done = text[met:], score[met:], done - met
                    back = [max(b - met, 0) for b in back[met:]]
                enough = max(4 * longest, 2 * len(text))  # keeps the work in proportion where paths do not meet
        yield from self._path(text, back, len(text))

    def _path(self, text: str, back: list[int], end: int) -> list[int]:
        ids: list[int] = []
        while end > 0:
            begin = back[end]
            found = self.pieces.get(text[begin:end])
            ids += [found[1]] if found else reversed(self._single(text[begin]))
            end = begin
        return ids[::-1]

    def code(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the units, and how many each has."""
        size = 4 * self.longest
        coded = [list(self.stream(u[at:at + size].replace(SPACE, _OWN_SPACE).replace(" ", SPACE) for at in range(0, len(u), size)))
                 for u in units]
        return np.array([i for ids in coded for i in ids], np.uint32), np.array([len(ids) for ids in coded], np.int64)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts of id lists that were coded with a leading space; what is not UTF-8 is replaced."""
        flat = ids.flatten().to_numpy()
        size = np.diff(self.ends, prepend=0)[flat]
        ends = np.append(0, np.cumsum(size))
        data = self.spelling[np.repeat(self.ends[flat] - ends[1:], size) + np.arange(ends[-1])]
        bounds = ends[np.append(0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy()))]
        data = np.delete(data, bounds[:-1][np.diff(bounds) > 0])
        bounds -= np.append(0, np.cumsum(np.diff(bounds) > 0))
        raw = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
        try:
            return raw.cast(pa.large_string()).cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([text.decode(errors="replace") for text in raw.to_pylist()], pa.string())


_MODELS: dict[str, tuple[PieceModel, IdStore]] = {}


def _model(path: str) -> tuple[PieceModel, IdStore]:
    if path not in _MODELS:
        model = PieceModel(path)
        _MODELS[path] = model, IdStore(model.code)
    return _MODELS[path]


def encode_pieces(docs: DataFrame, model: str, with_text: bool = False) -> DataFrame:
    """One row per document: doc_id and the array ``ids`` of its text, which begins with a space sign.

    ``with_text`` adds the ``text`` that the ids decode to, in the same pass.

    A null or empty text has no ids. Only doc_id (which may be null or repeat) and text are read.
    """
    def run(batches):
        pieces, store = _model(model)
        for batch in slices(batches):
            # the leading space makes a first word equal to the same word elsewhere
            texts = pa.array([" " + t if t else "" for t in batch.column("text").to_pylist()], pa.string())
            if pieces.splits_at_spaces:
                ids, bounds = store.encode(Units(texts, pieces.lone))
            else:
                ids, count = pieces.code(texts.to_pylist())
                bounds = np.append(0, np.cumsum(count))
            columns = {"doc_id": batch.column("doc_id"),
                       "ids": pa.ListArray.from_arrays(bounds.astype(np.int32), ids.astype(np.int32))}
            if with_text:
                columns["text"] = pieces.decode(columns["ids"])
            yield pa.record_batch(columns)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, ids array<int>" + ", text string" * with_text)


def with_decoded(coded: DataFrame, model: str) -> DataFrame:
    """Rows of (doc_id, ids) with the ``text`` that the ids stand for; null ids give an empty text."""
    def run(batches):
        pieces, _ = _model(model)
        for batch in slices(batches, "ids", SLICE_BYTES // 4):
            ids = batch.column("ids")
            yield pa.record_batch([batch.column("doc_id"), ids, pieces.decode(ids)], ["doc_id", "ids", "text"])
    return coded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
