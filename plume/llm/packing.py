"""Packing of tokenised documents into training sequences of one length.

Documents are placed one by one as they stream by. What is left of a document
after its full sequences goes into a partly filled one, chosen so that the sum
over all fill levels of the squared number of sequences at that level grows
least. This keeps the levels evenly stocked, so that most documents soon find a
gap of their size. At the end of a partition the partly filled sequences are cut
up and laid end to end, and the rest is cut into lengths that are powers of two;
nothing is padded.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plume.llm.text import slices
from plume.llm.tokens import encoder

LENGTH = 2048
END_ID = 1

# Partly filled sequences a task holds before it lays them end to end.
MAX_OPEN = 4096

COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


class Packer:
    """Packs pieces (doc_id, start, doc_tokens, ids); ``rows`` collects those of finished sequences."""

    def __init__(self, length: int, first_id: int):
        self.length, self.next_id = length, first_id
        self.levels = np.zeros(length + 1, np.int64)
        self.open: dict[int, list[list]] = {}
        self.rows: list[tuple] = []
        self.ids: list[np.ndarray] = []

    def _close(self, pieces: list) -> None:
        offset = 0
        for doc, start, total, ids in pieces:
            self.rows.append((doc, start, len(ids), zlib.crc32(ids.tobytes()), total, self.next_id, offset))
            self.ids.append(ids)
            offset += len(ids)
        self.next_id += 1

    def add(self, doc, ids: np.ndarray) -> None:
        total, full = len(ids), len(ids) // self.length * self.length
        for start in range(0, full, self.length):
            self._close([(doc, start, total, ids[start:start + self.length])])
        size = total - full
        if not size:
            return
        # growth of the sum of squares, halved: fill levels from 0 (a new sequence) to an exact fit
        levels = self.levels[:self.length - size + 1]
        growth = (self.levels[size:] - levels + 1).astype(float)
        growth[levels == 0] = np.inf
        growth[0] = self.levels[size] + 0.5
        if levels[-1]:
            growth[-1] = 0.5 - levels[-1]
        best = len(growth) - 1 - int(np.argmin(growth[::-1]))
        pieces = self.open[best].pop() if best else []
        self.levels[best] -= best > 0
        pieces.append((doc, full, total, ids[full:].copy()))
        if best + size == self.length:
            self._close(pieces)
        else:
            self.open.setdefault(best + size, []).append(pieces)
            self.levels[best + size] += 1
            if self.levels.sum() > MAX_OPEN:
                self.finish()

    def finish(self) -> None:
        """Lay the open sequences end to end, the last of them in powers of two."""
        pieces = [p for level in sorted(self.open) for held in self.open[level] for p in held]
        left = sum(len(p[3]) for p in pieces)
        self.open, self.levels[:] = {}, 0
        room, held = 0, []
        for doc, start, total, ids in pieces:
            while len(ids):
                if not room:
                    room = self.length if left >= self.length else 1 << (left.bit_length() - 1)
                    left -= room
                part, ids = ids[:room], ids[room:]
                held.append((doc, start, total, part))
                start, room = start + len(part), room - len(part)
                if not room:
                    self._close(held)
                    held = []

    def taken(self, with_ids: bool) -> pa.RecordBatch:
        columns = [pa.array(c, pa.int64()) for c in list(zip(*self.rows)) or [[]] * len(COLUMNS)]
        if with_ids:
            ends = np.cumsum([0] + [len(ids) for ids in self.ids]).astype(np.int32)
            columns.append(pa.ListArray.from_arrays(ends, np.concatenate(self.ids or [np.empty(0, "<u4")]).astype(np.int32)))
        self.rows, self.ids = [], []
        return pa.record_batch(columns, [*COLUMNS, "ids"][:len(columns)])


def pack(docs: DataFrame, tokenizer: str, length: int = LENGTH, end_id: int = END_ID,
         with_ids: bool = False) -> DataFrame:
    """One row per piece of a document: where it starts in the document's ids and in its sequence.

    With ``with_ids`` each row ends in the token ids of its piece.

    Each document's ids, then ``end_id``, lie in exactly one piece each. Pieces of a sequence follow one
    another from offset 0; sequence ids are unique but have gaps. A null text
    counts as empty. Only doc_id (which may be null or repeat) and text are read.
    """
    def run(batches):
        packer = Packer(length, TaskContext.get().partitionId() << 33)
        encode = encoder(tokenizer).encode
        for batch in slices(batches):
            ids, bounds = encode(batch.column("text"))
            for doc, a, b in zip(batch.column("doc_id").to_pylist(), bounds[:-1], bounds[1:]):
                packer.add(doc, np.append(ids[a:b], np.uint32(end_id)).astype("<u4"))
            yield packer.taken(with_ids)
        packer.finish()
        yield packer.taken(with_ids)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, SCHEMA + ", ids array<int>" * with_ids)
