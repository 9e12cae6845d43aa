"""Removal of passages that repeat across documents.

Every window of consecutive words that already starts in a document with a
smaller id is a repeat; the words it covers are removed. Windows are found by
super-k-mers: each window belongs to the bucket of its minimiser, the smallest
fingerprint among its short word groups, and consecutive windows with the same
minimiser travel to that bucket as one packed string. Equal windows have equal
minimisers, so each bucket can be sorted on its own.

Two passes keep the shuffle small. The first sends only minimisers; one that
occurs in a single document cannot hold a repeat. The second packs the strings
of the others.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plume.llm.text import Words, mix, rolling, slices, whole_groups
from plume.session import materialize

WINDOW = 50
MINIMISER_WORDS = 8

# Words of the strings that one bucket sorts in one task. The windows of larger buckets are
# told apart by their text and aggregated one by one.
BUCKET_WORDS = 3_000_000

# Packed text sorted at once, unless one bucket has more. The arrays of words and windows take many times as much.
SORT_BYTES = 1 << 20


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values; none when there are fewer."""
    if len(values) < width:
        return values[:0]
    low, have = values, 1
    while have < width:
        step = min(have, width - have)
        low = np.minimum(low[:len(low) - step], low[step:])
        have += step
    return low


def _super_kmers(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one minimiser: text number, first window, window after the last, minimiser."""
    size = min(MINIMISER_WORDS, window)
    low = _sliding_min(mix(rolling(words.fingerprints(), size)), window - size + 1)
    lengths = np.diff(words.offsets)
    text = np.repeat(np.arange(len(lengths)), lengths)[:len(low)]
    at = np.arange(len(low))
    stop = words.offsets[1:][text] - window + 1
    inside = at < stop
    new = inside.copy()
    new[1:] &= (low[1:] != low[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    after = np.minimum(np.append(first[1:], len(low)), stop[first]) if len(first) else first
    return text[first], first, after, low[first].view(np.int64)


def _profile(window: int):
    def run(batches):
        for batch in slices(batches):
            words = Words(batch.column("text"))
            text, first, after, bucket = _super_kmers(words, window)
            joined, at = words.joined()
            cuts = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.record_batch([
                batch.column("doc_id"), pa.array(np.diff(words.offsets), pa.int64()),
                pa.array([hashlib.sha256(joined[a:b]).hexdigest() for a, b in zip(at[:-1], at[1:])], pa.string()),
                pa.ListArray.from_arrays(cuts, bucket), pa.ListArray.from_arrays(cuts, (after - first + window - 1).astype(np.int32))],
                ["doc_id", "n_words", "sha256", "buckets", "sizes"])
    return run


def _pack(window: int, single: bool):
    """Packed strings of the buckets listed in ``wanted``; with ``single`` every window on its own."""
    def run(batches):
        for batch in slices(batches):
            words = Words(batch.column("text"))
            text, first, after, bucket = _super_kmers(words, window)
            wanted = batch.column("wanted")
            flat, at = wanted.flatten().to_numpy(), np.append(0, np.cumsum(wanted.value_lengths().to_numpy()))
            runs = np.searchsorted(text, np.arange(batch.num_rows + 1))
            keep = np.concatenate([np.isin(bucket[a:b], flat[c:d]) for a, b, c, d in
                                   zip(runs[:-1], runs[1:], at[:-1], at[1:])])
            text, first, after, bucket = text[keep], first[keep], after[keep], bucket[keep]
            if single:
                counts = after - first
                skip = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                text, bucket, first = np.repeat(text, counts), np.repeat(bucket, counts), np.repeat(first, counts) + skip
                after = first + 1
            joined, _ = words.joined()
            # words are one byte apart in the joined text, and nothing lies between two texts
            size = words.end - words.start
            gap = np.ones(len(size), np.int64)
            gap[words.offsets[1:][np.diff(words.offsets) > 0] - 1] = 0
            ends = np.cumsum(size + gap) - gap
            begins = ends - size
            for a in range(0, len(first), 20_000):
                part = slice(a, a + 20_000)
                packed = [bytes(joined[x:y]) for x, y in zip(begins[first[part]], ends[after[part] + window - 2])]
                yield pa.record_batch([
                    pa.array(bucket[part]), batch.column("doc_id").take(pa.array(text[part])),
                    pa.array(first[part] - words.offsets[text[part]], pa.int64()),
                    pa.array(packed, pa.binary()).cast(pa.string())], ["bucket", "doc_id", "first", "packed"])
    return run


def _window_groups(values: np.ndarray, starts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the windows at ``starts``: their order, and where each group of equal ones begins in it."""
    base = 0x5851F42D4C957F2D
    while True:
        key = rolling(values, window, base)[starts]
        order = np.argsort(key, kind="stable")
        heads = np.flatnonzero(np.append(True, key[order][1:] != key[order][:-1]))
        model = starts[order][np.repeat(heads, np.diff(np.append(heads, len(order))))]
        if all(np.array_equal(values[starts[order] + i], values[model + i]) for i in range(window)):
            return order, heads
        base += 2  # two different windows had equal sums


def _sort_buckets(window: int):
    def run(batches):
        for table in whole_groups(batches, "bucket", SORT_BYTES):
            table = table.combine_chunks()
            words = Words(table.column("packed").chunk(0))
            docs, offset = table.column("doc_id").to_numpy(), table.column("first").to_numpy()
            counts = np.diff(words.offsets) - window + 1
            row = np.repeat(np.arange(len(counts)), counts)
            skip = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            order, heads = _window_groups(words.fingerprints(), words.offsets[row] + skip, window)
            doc = docs[row]
            lowest = np.minimum.reduceat(doc[order], heads)
            repeat = np.zeros(len(row) + 2, bool)
            repeat[order + 1] = np.repeat(lowest, np.diff(np.append(heads, len(order)))) < doc[order]
            new_row = np.append(True, row[1:] != row[:-1])
            begin = np.flatnonzero(repeat[1:-1] & (~repeat[:-2] | new_row))
            end = np.flatnonzero(repeat[1:-1] & (~repeat[2:] | np.append(new_row[1:], True)))
            yield pa.record_batch([
                pa.array(doc[begin]), pa.array(offset[row[begin]] + skip[begin]),
                pa.array(offset[row[end]] + skip[end] + window)], ["doc_id", "first", "after"])
    return run


def _cut(with_text: bool):
    def run(batches):
        for batch in slices(batches):
            words = Words(batch.column("text"))
            change = np.zeros(len(words.start) + 1, np.int64)
            spans = batch.column("spans")
            text = np.repeat(np.arange(batch.num_rows), spans.value_lengths().to_numpy())
            np.add.at(change, words.offsets[text] + spans.flatten().field("first").to_numpy(), 1)
            np.add.at(change, words.offsets[text] + spans.flatten().field("after").to_numpy(), -1)
            removed = np.cumsum(change[:-1]) > 0
            joined, at = words.joined(~removed)
            total = np.append(0, np.cumsum(removed))[words.offsets]
            columns = [batch.column("doc_id"), pa.array(np.diff(total), pa.int64()),
                       pa.array([hashlib.sha256(joined[a:b]).hexdigest() for a, b in zip(at[:-1], at[1:])], pa.string())]
            if with_text:
                # a removed word goes with the white space after it
                gone = np.zeros(len(words.data) + 1, np.int64)
                after = np.append(words.start[1:], len(words.data))
                after[words.offsets[1:][np.diff(words.offsets) > 0] - 1] = words.bounds[1:][np.diff(words.offsets) > 0]
                np.add.at(gone, words.start[removed], 1)
                np.add.at(gone, after[removed], -1)
                stay = np.cumsum(gone[:-1]) == 0
                kept, ends = memoryview(words.data[stay]), np.append(0, np.cumsum(stay))[words.bounds]
                columns.append(pa.array([bytes(kept[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.binary()).cast(pa.string()))
            yield pa.record_batch(columns, ["doc_id", "n_removed", "kept_sha256", "kept_text"][:len(columns)])
    return run


def find_repeats(docs: DataFrame, window: int = WINDOW, bucket_words: int = BUCKET_WORDS,
                 with_text: bool = False) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and kept_sha256, the digest of the kept
    words joined by one space; ``with_text`` adds kept_text, null where nothing was removed.

    A null text has no words. Texts shorter than ``window`` words keep them all. Only doc_id and
    text are read, so other columns may have any name. Rows that repeat a doc_id must repeat its
    text; each gives a row, and they do not count as repeats of one another. A row without doc_id
    keeps its words and removes none elsewhere.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profile = materialize(docs.mapInArrow(
        _profile(window), "doc_id long, n_words long, sha256 string, buckets array<long>, sizes array<int>"))
    seen = profile.where(F.col("doc_id").isNotNull()).select("doc_id", F.explode(F.arrays_zip("buckets", "sizes")).alias("s"))
    seen = seen.select("doc_id", F.col("s.buckets").alias("bucket"), F.col("s.sizes").alias("size"))
    shared = (seen.groupBy("bucket").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"),
                                         F.sum("size").alias("words"))
              .where("low < high").select("bucket", (F.col("words") > bucket_words).alias("large")))
    wanted = (seen.select("doc_id", "bucket").join(shared, "bucket").groupBy("doc_id")
              .agg(F.collect_set(F.when(~F.col("large"), F.col("bucket"))).alias("small"),
                   F.collect_set(F.when(F.col("large"), F.col("bucket"))).alias("large")))
    texts = materialize(docs.join(wanted, "doc_id"))

    packed = "bucket long, doc_id long, first long, packed string"
    strings = (texts.select("doc_id", "text", F.col("small").alias("wanted")).where(F.size("wanted") > 0)
               .mapInArrow(_pack(window, single=False), packed))
    spans = (strings.repartition("bucket").sortWithinPartitions("bucket")
             .mapInArrow(_sort_buckets(window), "doc_id long, first long, after long"))
    windows = (texts.select("doc_id", "text", F.col("large").alias("wanted")).where(F.size("wanted") > 0)
               .mapInArrow(_pack(window, single=True), packed))
    lowest = windows.groupBy("packed").agg(F.min("doc_id").alias("low"))
    spans = spans.unionByName(windows.join(lowest, "packed").where("low < doc_id")
                              .select("doc_id", "first", (F.col("first") + window).alias("after")))
    spans = spans.groupBy("doc_id").agg(F.collect_list(F.struct("first", "after")).alias("spans"))
    schema = "doc_id long, n_removed long, kept_sha256 string" + ", kept_text string" * with_text
    cut = (texts.select("doc_id", "text").join(spans, "doc_id").mapInArrow(_cut(with_text), schema)
           .dropDuplicates(["doc_id"]))
    return (profile.select("doc_id", "n_words", "sha256").join(cut, "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
                    F.coalesce("kept_sha256", "sha256").alias("kept_sha256"), *["kept_text"] * with_text))
