"""Words of Arrow text batches as flat arrays, for vectorised work inside tasks.

A word is a maximal run of bytes other than space and the control characters
9 to 13. Fingerprints are 64-bit: words are equal when their fingerprints are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes handled at once: every temporary array stays below 8 times this,
# except for a single longer text.
SLICE_BYTES = 2 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_SIGN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_random = np.random.Generator(np.random.PCG64(20240607))
_BYTE = _random.integers(0, 2**64, 256, np.uint64)
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]
_BASE = int(_random.integers(0, 2**64, dtype=np.uint64)) | 1


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base^2, ... (n values) modulo 2^64."""
    out = np.full(max(n, 1), base % 2**64, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """As powers(), kept between calls while short."""
    if n > SLICE_BYTES:
        return powers(base, n)
    if base not in _POWERS or len(_POWERS[base]) < n:
        _POWERS[base] = powers(base, max(n, 1 << 16) * 5 // 4)
    return _POWERS[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (splitmix64)."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _running_sums(values: np.ndarray, base: int) -> np.ndarray:
    """Sums of the first 0, 1, 2, ... values times powers of the base, with few arrays at once."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.multiply(values, _powers(base, len(values)), out=total[1:])
    return np.cumsum(total, out=total)


def rolling(values: np.ndarray, width: int, base: int = _BASE) -> np.ndarray:
    """Order-sensitive 64-bit sums of every ``width`` consecutive values."""
    n = len(values) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = _running_sums(values, base)
    return (total[width:] - total[:-width]) * _powers(pow(base, -1, 2**64), n)


class Words:
    """The words of a text array: byte positions, fingerprints and the range of each text.

    ``offsets[i]:offsets[i + 1]`` are the words of text i; ``start`` and ``end``
    are positions in ``data``. A null text has no words. With ``fold`` the
    letters A-Z count as a-z in fingerprints; with ``plain`` the other ASCII signs
    part words too, but for digits. ``between`` tells for each byte whether it parts words, if other ones do.
    """

    def __init__(self, texts: pa.Array, fold: bool = False, plain: bool = False, between: np.ndarray | None = None):
        texts = texts.cast(pa.large_string()).fill_null("")
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        self.data = np.frombuffer(raw or b"", np.uint8)[bounds[0]:bounds[-1]] if len(texts) else np.empty(0, np.uint8)
        bounds = bounds - bounds[0]
        self.bounds = bounds
        n = len(self.data)
        self._find(bounds, n, between if between is not None else _SIGN if plain else _SPACE)
        self._table = _FOLDED if fold else _BYTE

    def _find(self, bounds: np.ndarray, n: int, between: np.ndarray) -> None:
        inside = np.zeros(n + 1, bool)
        np.logical_not(between[self.data], out=inside[:n])
        first = inside[:n].copy()
        first[1:] &= ~inside[:n - 1]
        cuts = bounds[:-1][bounds[:-1] < n]
        first[cuts] = inside[cuts]  # a text starts anew where the one before it ended
        self.start = np.flatnonzero(first)
        last = inside[:n] & ~inside[1:]
        ends = bounds[1:][bounds[1:] > 0] - 1
        last[ends] = inside[ends]
        self.end = np.flatnonzero(last) + 1
        self.offsets = np.searchsorted(self.start, bounds)

    def fingerprints(self) -> np.ndarray:
        return self.beginnings(None)[0]

    def beginnings(self, *sizes: int | None) -> list[np.ndarray]:
        """Fingerprints of the first ``size`` bytes of each word, for each size; None is the whole word."""
        n = len(self.data)
        total = _running_sums(self._table[self.data], _BASE)
        back = _powers(pow(_BASE, -1, 2**64), n)[self.start]
        ends = [self.end if size is None else np.minimum(self.start + size, self.end) for size in sizes]
        return [mix((total[end] - total[self.start]) * back) for end in ends]

    def joined(self, kept: np.ndarray | None = None) -> tuple[memoryview, np.ndarray]:
        """The kept words of each text joined by single spaces: all bytes, and each text's bounds."""
        keep = np.arange(len(self.start)) if kept is None else np.flatnonzero(kept)
        start, end = self.start[keep], self.end[keep].copy()
        per_text = np.searchsorted(keep, self.offsets)
        data = self.data.copy()
        followed = np.ones(len(keep), bool)
        followed[per_text[1:][per_text[1:] > per_text[:-1]] - 1] = False
        data[end[followed]] = 32
        end[followed] += 1
        step = np.zeros(len(data) + 1, np.int8)
        step[start] += 1
        step[end] -= 1
        mask = np.cumsum(step[:-1], dtype=np.int8).view(bool)
        sizes = np.concatenate(([0], np.cumsum(end - start)))
        return memoryview(data[mask]), sizes[per_text]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches of about ``max_bytes`` of text (or items of a list column), one long row at least."""
    for batch in batches:
        values = batch.column(column)
        sizes = pc.list_value_length(values) if pa.types.is_list(values.type) else pc.binary_length(values)
        ends = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64)
        at, base = 0, 0
        while at < batch.num_rows:
            upto = max(at + 1, int(np.searchsorted(ends, base + max_bytes, "right")))
            yield batch.slice(at, upto - at)
            at, base = upto, ends[upto - 1]


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, max_bytes: int = 8 * SLICE_BYTES) -> Iterator[pa.Table]:
    """Tables of whole groups from batches sorted by ``key`` (a long), of about ``max_bytes``, one group at least."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if batch.num_rows == 0:
            continue
        held.append(batch)
        size += batch.nbytes
        if size < max_bytes:
            continue
        table = pa.Table.from_batches(held)
        keys = table.column(key).to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if last:
            yield table.slice(0, last)
            # a copy, so that the finished rows can be freed
            rest = table.slice(last).combine_chunks()
            held = pa.concat_tables([rest]).take(pa.array(np.arange(rest.num_rows))).to_batches()
            size = sum(b.nbytes for b in held)
    if held:
        yield pa.Table.from_batches(held)
