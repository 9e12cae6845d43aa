"""Near-duplicate documents by HyperMinHash signatures and exact confirmation.

A document is the set of its word shingles. Hashing deals the shingles out to
buckets, and each bucket keeps its smallest hash in compressed form: the number
of leading zeros and a few bits that follow. Documents that agree on a band of
consecutive registers may be near duplicates; the registers then estimate their
similarity, corrected for chance agreement, and the full sets decide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plume.llm.components import connected_components, pair_blocks
from plume.llm.text import Words, mix, rolling, slices, whole_groups
from plume.session import materialize

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80

# 32 bands of 5 registers miss a pair of similarity 0.8 about 3 times in a million.
BANDS = 32
BAND_REGISTERS = 5
REGISTERS = BANDS * BAND_REGISTERS
MANTISSA_BITS = 10
HASH_BITS = 40

# Estimates scatter by about 0.04; pairs estimated this far below the wanted
# similarity are not compared in full.
ESTIMATE_MARGIN = 0.2

# Words of one block of candidates, which one task holds.
BLOCK_WORDS = 4_000_000

# Sets are equal when their sizes and both 64-bit sums over their shingles are: a digest of 128 bits.
SET_DIGEST = ("set_sum", "set_check")
# Parts into which the copies of one text are dealt.
COPY_DEALS = 32

# An empty bucket takes the register of the first filled bucket in its own fixed order.
_ORDER = np.argsort(np.random.Generator(np.random.PCG64(7)).random((REGISTERS, REGISTERS)), axis=1)


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted, and where each text's begin.

    A text with fewer words than a shingle is one shingle; one without words has none.
    """
    prints = words.fingerprints()
    grams = mix(rolling(prints, size))
    sets = []
    for a, b in zip(words.offsets[:-1], words.offsets[1:]):
        if b - a >= size:
            sets.append(np.unique(grams[a:b - size + 1]))
        elif b > a:
            sets.append(mix(rolling(prints[a:b], b - a) + np.uint64(b - a)))
        else:
            sets.append(np.empty(0, np.uint64))
    return np.concatenate(sets or [np.empty(0, np.uint64)]), np.append(0, np.cumsum([len(s) for s in sets])).astype(int)


def signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compressed registers of each set, one row a set; zeros for an empty set."""
    n = len(offsets) - 1
    hashes = mix(shingles)
    bucket = ((hashes >> np.uint64(HASH_BITS)) * np.uint64(REGISTERS) >> np.uint64(64 - HASH_BITS)).astype(np.int64)
    low = np.full(n * REGISTERS, 2**HASH_BITS, np.uint64)
    row = np.repeat(np.arange(n), np.diff(offsets))
    np.minimum.at(low, row * REGISTERS + bucket, hashes & np.uint64(2**HASH_BITS - 1))
    fraction, exponent = np.frexp(low.astype(float))
    zeros = HASH_BITS - exponent  # -1 marks an empty bucket
    after = np.maximum((2 * fraction - 1) * 2**MANTISSA_BITS, 0)
    code = np.where(zeros < 0, 0, (zeros + 1) * 2**MANTISSA_BITS + after).astype(np.uint16).reshape(n, REGISTERS)
    empty_row, empty = np.nonzero((code == 0) & (np.diff(offsets) > 0)[:, None])
    out = code.copy()
    for step in range(REGISTERS):
        if not len(empty):
            break
        found = code[empty_row, _ORDER[empty, step]]
        out[empty_row, empty] = found
        empty_row, empty = empty_row[found == 0], empty[found == 0]
    return out


def estimate(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Similarity of one signature with many, corrected for registers that agree by chance."""
    chance = 2.0**-MANTISSA_BITS / 3
    agree = (many == one).mean(axis=1)
    return np.maximum((agree - chance) / (1 - chance), 0)


def _sign(size: int):
    def run(batches):
        for batch in slices(batches):
            shingles, offsets = shingle_sets(Words(batch.column("text"), fold=True), size)
            codes = signatures(shingles, offsets).astype(np.uint64)
            bands = rolling(codes.reshape(-1), BAND_REGISTERS)[::BAND_REGISTERS].reshape(-1, BANDS)
            bands = mix(mix(bands) + np.arange(BANDS, dtype=np.uint64))
            full = np.diff(offsets) > 0
            totals = [np.append(np.uint64(0), np.cumsum(mix(shingles + np.uint64(k)), dtype=np.uint64))[offsets]
                      for k in (1, 2)]
            yield pa.record_batch([
                batch.column("doc_id"), pa.array(np.diff(offsets), pa.int64()),
                *[pa.array((t[1:] - t[:-1]).view(np.int64)) for t in totals],
                pa.ListArray.from_arrays(np.append(0, np.cumsum(full * BANDS)).astype(np.int32),
                                         bands[full].reshape(-1).view(np.int64))],
                ["doc_id", "n_shingles", *SET_DIGEST, "bands"])
    return run


def linked(shingles: np.ndarray, offsets: np.ndarray, percent: int) -> np.ndarray:
    """For each set the first member of its component, linking sets of at least ``percent`` similarity.

    Grows one component at a time, so sets that have found theirs are not compared again.
    """
    codes = signatures(shingles, offsets)
    _, ids = np.unique(shingles, return_inverse=True)
    sizes = np.diff(offsets)
    root = np.arange(len(sizes))
    free = root.copy()
    mark = np.zeros(len(ids) + 1, bool)
    while len(free) > 1:
        first, free = free[0], free[1:]
        queue = [first]
        while queue and len(free):
            x = queue.pop()
            near = free[(np.minimum(sizes[free], sizes[x]) * 100 >= percent * np.maximum(sizes[free], sizes[x]))]
            near = near[estimate(codes[x], codes[near]) >= percent / 100 - ESTIMATE_MARGIN]
            mark[ids[offsets[x]:offsets[x + 1]]] = True
            common = np.array([np.count_nonzero(mark[ids[offsets[y]:offsets[y + 1]]]) for y in near], np.int64)
            mark[ids[offsets[x]:offsets[x + 1]]] = False
            near = near[100 * common >= percent * (sizes[near] + sizes[x] - common)]
            root[near] = first
            free = free[~np.isin(free, near)]
            queue.extend(near)
    return root


def _confirm(size: int, percent: int):
    def run(batches):
        for table in whole_groups(batches, "block"):
            table = table.combine_chunks()
            blocks, docs = table.column("block").to_numpy(), table.column("doc_id").to_numpy()
            heads = np.flatnonzero(np.append(True, blocks[1:] != blocks[:-1]))
            found = []
            for a, b in zip(heads, np.append(heads[1:], len(blocks))):
                sets = [shingle_sets(Words(part.column("text"), fold=True), size) for part in
                        slices(table.slice(a, b - a).combine_chunks().to_batches())]
                lengths = np.concatenate([np.diff(o) for _, o in sets])
                root = linked(np.concatenate([s for s, _ in sets]), np.append(0, np.cumsum(lengths)), percent)
                found.append(np.stack([docs[a:b], docs[a:b][root]])[:, root != np.arange(b - a)])
            pairs = np.concatenate(found, axis=1)
            yield pa.record_batch([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])
    return run


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT,
                    block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Documents whose shingle sets share at least ``percent`` of their union are
    linked; component_id is the smallest doc_id reachable by links, and only that
    document is kept. Links are confirmed on the full sets, and equal sets by a 128-bit digest of them. Letters A-Z count as a-z. A null or blank text has no shingles and no links. Only doc_id and
    text are read. A row that repeats another is linked with it. A row without doc_id is
    its own component, null, and kept.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = materialize(docs.mapInArrow(
        _sign(shingle_words), "doc_id long, n_shingles long, set_sum long, set_check long, bands array<long>"))
    full = signed.where("n_shingles > 0 and doc_id is not null")
    # equal sets first: one document stands for all its copies, which are dealt out to several tasks
    same = full.groupBy(*SET_DIGEST, "n_shingles").agg(F.min("doc_id").alias("model"), F.count("*").alias("n"))
    same = same.where("n > 1").withColumn("deal", F.explode(F.sequence(F.lit(0), F.lit(COPY_DEALS - 1))))
    dealt_full = full.withColumn("deal", F.pmod(F.xxhash64("doc_id"), F.lit(COPY_DEALS)).cast("int"))
    copies = (dealt_full.join(same, [*SET_DIGEST, "n_shingles", "deal"]).where("doc_id != model")
              .select(F.col("doc_id").alias("a"), F.col("model").alias("b")))
    models = full.join(copies.select(F.col("a").alias("doc_id")).distinct(), "doc_id", "left_anti")
    bands = models.select("doc_id", F.explode("bands").alias("band"))
    met = bands.groupBy("band").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    candidates = connected_components(bands.join(met, "band").select(F.col("doc_id").alias("a"), F.col("low").alias("b")))
    members = candidates.join(full.select("doc_id", "n_shingles").dropDuplicates(["doc_id"]),
                              F.col("id") == F.col("doc_id")).select("doc_id", "component_id", "n_shingles")
    dealt = pair_blocks(members, ["component_id"], F.col("n_shingles") + 10, block_words, "doc_id")
    links = (docs.join(dealt.select("doc_id", "block"), "doc_id").repartition("block").sortWithinPartitions("block")
             .mapInArrow(_confirm(shingle_words, percent), "a long, b long"))
    classes = connected_components(links.union(copies))
    return (signed.select("doc_id", "n_shingles").join(classes, F.col("doc_id") == F.col("id"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
