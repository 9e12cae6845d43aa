"""Collocations: phrases that occur more often than their parts would by chance.

Phrases are counted size by size. One of n words can only be frequent if its first and its last n - 1
words are, so each pass over the texts skips all others; a bitmap of fixed size tells which may be.

A task counts in a trie whose containers are hash-ordered tables that burst when they are full. When the trie holds too
much, its largest subtrees are spilled as sorted runs, and the runs of each prefix are merged. The trie
branches on digits of phrase ids, which are made of word ids: branches of plain words would
differ in size as much as the words do. Words and phrases are told apart by 64-bit fingerprints.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plume.llm.text import Words, mix, slices, whole_groups
from plume.session import materialize

LONGEST = 5
LEAST = 100
TOP = 2_000

# Phrases that a container holds before it bursts, and that a task's trie holds before it spills.
CONTAINER_PHRASES = 1 << 15
TRIE_PHRASES = 1 << 21

# Words of the corpus for each prefix whose runs are merged at once.
PREFIX_WORDS = 1 << 21

# The bitmap of frequent phrases has 2^26 places (8 MB); with many more phrases than that it
# lets more of the rare ones through to be counted, and the result stays the same.
BITMAP_BITS = 26

_PIECE_END = np.zeros(256, bool)
_PIECE_END[list(b".,;:!?\n\x0b\x0c\r")] = True
_BETWEEN = _PIECE_END.copy()
_BETWEEN[list(b" \t")] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _link(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Ids of phrases from the ids of all but their last and all but their first word."""
    return mix(first * np.uint64(0x9E3779B97F4A7C15) + last)


def _read(batch: pa.RecordBatch) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words, their ids within their language, whether each shares a piece with the next, and each text's language."""
    words = Words(batch.column("text"), fold=True, between=_BETWEEN)
    langs = batch.column("lang").dictionary_encode()
    salt = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest()) for x in langs.dictionary.to_pylist()],
                    np.uint64)
    text = np.repeat(np.arange(batch.num_rows), np.diff(words.offsets))
    lang = langs.indices.to_numpy()
    ids = mix(words.fingerprints() + salt[lang[text]])
    ends = np.append(0, np.cumsum(_PIECE_END[words.data]))
    joined = (ends[words.end[:-1]] == ends[words.start[1:]]) & (text[:-1] == text[1:])
    return words, ids, joined, lang[text]


def _count_words(batches):
    """Distinct words of each slice of text with their counts; a null word stands for all words of a language."""
    for batch in slices(batches):
        words, ids, _, lang = _read(batch)
        langs = batch.column("lang").dictionary_encode().dictionary
        distinct, first, n = np.unique(ids, return_index=True, return_counts=True)
        data = memoryview(_LOWER[words.data])
        texts = [bytes(data[a:b]) for a, b in zip(words.start[first].tolist(), words.end[first].tolist())]
        none = len(langs)
        yield pa.record_batch([
            pa.concat_arrays([langs.take(pa.array(lang[first])), langs]),
            pa.concat_arrays([pa.array(texts, pa.binary()).cast(pa.string()), pa.nulls(none, pa.string())]),
            pa.concat_arrays([pa.array(distinct.view(np.int64)), pa.nulls(none, pa.int64())]),
            pa.array(np.concatenate([n, np.bincount(lang, minlength=none)]).astype(np.int64))],
            ["lang", "word", "id", "n"])


def _add_up(rows: np.ndarray) -> np.ndarray:
    """Columns of id, first, last and count, sorted by id with the counts of equal ids added."""
    rows = rows[:, np.argsort(rows[0])]
    heads = np.flatnonzero(np.append(True, rows[0, 1:] != rows[0, :-1])[:rows.shape[1]])
    out = rows[:, heads]
    if len(heads):
        out[3] = np.add.reduceat(rows[3], heads)
    return out


class PhraseTrie:
    """Phrase counts below one branch: a container, or 16 branches by the next digit of the ids once it has burst."""

    def __init__(self, depth: int = 0):
        self.depth = depth
        self.branches: list[PhraseTrie] = []
        self.held: list[np.ndarray] = []

    def __len__(self) -> int:
        return sum(map(len, self.branches)) + sum(rows.shape[1] for rows in self.held)

    def add(self, rows: np.ndarray) -> None:
        """Add counted phrases, sorted by id."""
        if self.branches:
            digits = (rows[0] >> np.uint64(60 - 4 * self.depth)) & np.uint64(15)
            cuts = np.searchsorted(digits, np.arange(17, dtype=np.uint64))
            for branch, a, b in zip(self.branches, cuts[:-1], cuts[1:]):
                if a < b:
                    branch.add(rows[:, a:b].copy())
            return
        self.held.append(rows)
        if len(self) > CONTAINER_PHRASES:
            rows = _add_up(np.concatenate(self.held, axis=1))
            self.held = [rows]
            if 2 * len(self) > CONTAINER_PHRASES:
                self.branches, self.held = [PhraseTrie(self.depth + 1) for _ in range(16)], []
                self.add(rows)

    def take(self) -> np.ndarray:
        """Empty this branch into one sorted run."""
        runs = [branch.take() for branch in self.branches]
        if self.held:
            runs.append(_add_up(np.concatenate(self.held, axis=1)))
        self.branches, self.held = [], []
        return np.concatenate(runs or [np.empty((4, 0), np.uint64)], axis=1)

    def spill(self, room: int) -> Iterator[np.ndarray]:
        """Empty the largest branches until at most ``room`` phrases are left."""
        while len(self) > room:
            yield max(self.branches or [self], key=len).take()


def _runs(run: np.ndarray, prefix_bits: int) -> pa.RecordBatch:
    """A sorted run cut by prefix: one row each."""
    prefix = run[0] >> np.uint64(64 - prefix_bits)
    heads = np.flatnonzero(np.append(True, prefix[1:] != prefix[:-1]))
    cuts = np.append(heads, len(prefix)).astype(np.int32)
    return pa.record_batch([pa.array(prefix[heads].astype(np.int64)),
                            *[pa.ListArray.from_arrays(cuts, run[i].view(np.int64)) for i in (1, 2, 3)]],
                           ["prefix", "first", "last", "n"])


def _count_phrases(size: int, prefix_bits: int, bitmap):
    def run(batches):
        bits = bitmap.value
        trie = PhraseTrie()
        for batch in slices(batches):
            _, ids, joined, _ = _read(batch)
            for _ in range(size - 2):
                ids, joined = _link(ids[:-1], ids[1:]), joined[:-1] & joined[1:]
            place = ids >> np.uint64(64 - BITMAP_BITS)
            frequent = (bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
            at = np.flatnonzero(joined & frequent[:-1] & frequent[1:])
            first, last = ids[at], ids[at + 1]
            trie.add(_add_up(np.stack([_link(first, last), first, last, np.ones(len(at), np.uint64)])))
            for spilled in trie.spill(TRIE_PHRASES):
                yield _runs(spilled, prefix_bits)
        for spilled in trie.spill(0):
            yield _runs(spilled, prefix_bits)
    return run


def _merge(least: int):
    def run(batches):
        for table in whole_groups(batches, "prefix"):
            first, last, n = (table.column(c).combine_chunks().flatten().to_numpy().view(np.uint64) for c in ("first", "last", "n"))
            rows = _add_up(np.stack([_link(first, last), first, last, n])).view(np.int64)
            yield pa.record_batch(list(rows[:, rows[3] >= least]), ["id", "first", "last", "n"])
    return run


def _bitmap(phrases: DataFrame):
    """Broadcast bitmap with the places of all ids set."""
    place = F.shiftrightunsigned("id", 64 - BITMAP_BITS)
    bits = (phrases.groupBy(F.shiftright(place, 6).alias("at"))
            .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(id, {64 - BITMAP_BITS}) & 63 as int))")).alias("bits")).toArrow())
    out = np.zeros(1 << (BITMAP_BITS - 6), np.uint64)
    out[bits.column("at").to_numpy()] = bits.column("bits").to_numpy().view(np.uint64)
    return phrases.sparkSession.sparkContext.broadcast(out)


def _scored(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Phrases with their score at the cut where it is lowest."""
    size = F.size("firsts")
    exact = lambda x: x.cast("decimal(19,0)")
    left, right = (lambda k: F.element_at("firsts", k)), (lambda k: F.element_at("lasts", size - k))
    cuts = F.transform(F.sequence(F.lit(1), size - 1), lambda k: F.struct(
        F.call_function("div", F.lit(1000).cast("decimal(4,0)") * exact(F.col("a")) * exact(F.col("n")), exact(left(k)) * exact(right(k))).alias("score"),
        k.alias("k"), left(k).alias("l"), right(k).alias("r")))
    return (phrases.withColumnRenamed("n", "a").join(totals, "lang").withColumn("cut", F.array_min(cuts))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def collocations(docs: DataFrame, least: int = LEAST, top: int = TOP, longest: int = LONGEST) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language: lang, rank, phrase, a, l, r, n and score.

    Words end at blanks and tabs, and phrases also at signs . , ; : ! ? and line ends; A-Z count as a-z. Of the ``least`` or
    more occurrences ``a`` of a phrase, of ``n`` words in all, the score tells how far they exceed chance, in thousandths: a * n / (l * r), where the
    phrase is cut into parts of ``l`` and ``r`` occurrences so that the score is lowest. Phrases that occur
    only within one longer phrase are left out. Ties go to more occurrences, then to the smaller phrase.

    A null text is empty and a null lang is ``und``. Only text and lang are read; repeated rows count each time.
    """
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    counted = (docs.mapInArrow(_count_words, "lang string, word string, id long, n long").groupBy("lang", "word")
               .agg(F.first("id").alias("id"), F.sum("n").alias("n")))
    counted = materialize(counted.where(F.col("word").isNull() | (F.col("n") >= least)))
    totals = counted.where("word is null").select("lang", "n")
    words = totals.agg(F.sum("n")).first()[0] or 0
    prefix_bits = max(4, math.ceil(math.log2(max(words, 1) / PREFIX_WORDS)))

    phrases = counted.where("word is not null").select(
        "id", "lang", F.col("word").alias("phrase"), F.col("word").alias("ending"), "n",
        F.array("n").alias("firsts"), F.array("n").alias("lasts"))
    found = []
    for size in range(2, longest + 1):
        bitmap = _bitmap(phrases)
        runs = docs.mapInArrow(_count_phrases(size, prefix_bits, bitmap),
                               "prefix long, first array<long>, last array<long>, n array<long>")
        counts = (runs.repartition("prefix").sortWithinPartitions("prefix")
                  .mapInArrow(_merge(least), "id long, first long, last long, n long"))
        first = phrases.select(F.col("id").alias("first"), "lang", "phrase", "firsts")
        last = phrases.select(F.col("id").alias("last"), "ending", "lasts")
        longer = materialize(materialize(counts).join(first, "first").join(last, "last").select(
            "id", "lang", F.concat_ws(" ", "phrase", "ending").alias("phrase"), "ending", "n",
            F.concat("firsts", F.array("n")).alias("firsts"), F.concat("lasts", F.array("n")).alias("lasts"), "first", "last"))
        bitmap.destroy()
        if size > 2:
            around = longer.select(F.explode(F.array("first", "last")).alias("id"), F.col("n").alias("within"))
            around = around.groupBy("id").agg(F.max("within").alias("within"))
            phrases = phrases.join(around, "id", "left").where("within is null or within < n")
            found.append(phrases.select("lang", "phrase", "n", "firsts", "lasts"))
        phrases = longer
    found.append(phrases.select("lang", "phrase", "n", "firsts", "lasts"))
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (_scored(every, totals).withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
