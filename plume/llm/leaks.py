"""Benchmark decontamination: find and remove test passages that training documents quote.

A passage counts as quoted when a document holds a window of consecutive words of a test item; an item
shorter than a window counts as a whole. Documents are cut into blocks so that all windows which start in a block
share its middle words. Only those are looked up in the set of test n-grams, which every task
holds, and the windows of a block that is found there are then compared word by word. So the
texts are read once and never shuffled. All of it is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plume.session import materialize

WINDOW = 10

# The n-grams of a benchmark are sent to every task up to this number, at about 32 bytes each.
# Above it, blocks and n-grams are joined by a shuffle, with the same result.
BROADCAST_GRAMS = 4_000_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# A word is a run of ASCII letters, digits and all characters beyond ASCII.
BETWEEN = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"

BLOCKS = "array<struct<first: int, width: int, words: array<string>>>"


def _words(text: str) -> Column:
    """Words of the text with A-Z as a-z; none for null."""
    # lower() is faster, but changes letters beyond ASCII too
    folded = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    found = F.array_remove(F.split(folded, f"[{BETWEEN}]+"), "")
    return F.coalesce(found, F.array().cast("array<string>"))


def _step(width: Column) -> Column:
    """Windows that start in one block."""
    return F.floor((width + 1) / 2).cast("int")


def _shared(words: Column, width: Column, at: Column | int = 0) -> Column:
    """Number of the words that all windows of a block share; in a window they begin at one of the first places."""
    return F.xxhash64(width, F.slice(words, at + 1, width - _step(width) + 1))


def _blocks(words: Column, width: Column) -> Column:
    """Every block that holds a whole window: its place, the window width and the words of its windows."""
    blocks = F.transform(F.sequence(F.lit(0), F.size(words) - width, _step(width)), lambda at: F.struct(
        at.alias("first"), width.alias("width"), F.slice(words, at + 1, width + _step(width) - 1).alias("words")))
    return F.when(F.size(words) >= width, blocks).otherwise(F.array().cast(BLOCKS))


def _test_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Distinct windows of the benchmark (width, words) and the ids of the items that hold each."""
    words = benchmark.select(F.col("item_id").cast("string").alias("item_id"), _words("text").alias("words"))
    width = F.least(F.size("words"), F.lit(window))
    every = F.transform(F.sequence(F.lit(1), F.size("words") - width + 1), lambda at: F.slice("words", at, width))
    return (words.where(F.size("words") > 0).select("item_id", width.alias("width"), F.explode_outer(every).alias("words"))
            .groupBy("width", "words").agg(F.collect_set("item_id").alias("items")))


def _leaks(docs: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """One row per distinct (doc_id, text_key): n_rows, n_words, n_hit, spans and items."""
    tests = materialize(_test_windows(benchmark, window))
    width, words = F.col("width"), F.col("words")
    shared = F.transform(F.sequence(F.lit(0), _step(width) - 1), lambda at: _shared(words, width, at))
    grams = materialize(tests.select(F.explode_outer(shared).alias("gram")).distinct())
    if grams.count() <= BROADCAST_GRAMS:
        grams, tests = F.broadcast(grams), F.broadcast(tests)
    widths = [r[0] for r in tests.select("width").distinct().collect()]

    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), _words("text").alias("words"))
    # a block of width 0 stands for the document itself, so that those without hits stay
    itself = F.array(F.struct(F.lit(-1).alias("first"), F.lit(0).alias("width"),
                              F.array(F.col("text_key").cast("string")).alias("words")))
    blocks = texts.select("doc_id", "text_key", F.size("words").alias("n_words"),
                          F.concat(itself, *[_blocks(words, F.lit(w)) for w in widths]).alias("blocks"))
    # explode() would first test the size of the array, and split the text again for each of its blocks
    blocks = blocks.select("doc_id", "text_key", "n_words", F.explode_outer("blocks").alias("b"))
    blocks = blocks.select("doc_id", "text_key", "n_words", "b.*")
    key = F.when(width > 0, _shared(words, width, _step(width) - 1)).otherwise(F.col("text_key"))
    met = blocks.join(grams, key == F.col("gram"), "left").where("width = 0 or gram is not null")

    places = F.sequence(F.lit(0), F.greatest(F.least(_step(width), F.size(words) - width + 1) - 1, F.lit(0)))
    inside = F.transform(places, lambda at: F.struct(
        (F.col("first") + at).alias("first"), F.slice(words, at + 1, F.greatest(width, F.lit(1))).alias("words")))
    windows = met.select("doc_id", "text_key", "n_words", "width", F.explode_outer(inside).alias("w"))
    hits = (windows.select("doc_id", "text_key", "n_words", "width", "w.*").join(tests, ["width", "words"], "left")
            .where("width = 0 or items is not null").withColumn("after", F.col("first") + width))

    document = ["doc_id", "text_key"]
    before = Window.partitionBy(*document).orderBy("first", "after")
    upto = F.max("after").over(before.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.when(F.col("first") > upto, 1).otherwise(0)
    span = F.sum("apart").over(before.rowsBetween(Window.unboundedPreceding, 0))
    spans = (hits.withColumn("apart", apart).withColumn("span", span).groupBy(*document, "n_words", "span")
             .agg(F.min("first").alias("first"), F.max("after").alias("after"), F.collect_set("items").alias("items"),
                  F.count_if(width == 0).alias("n_rows")))
    real = F.col("first") >= 0
    return spans.groupBy(*document).agg(
        F.sum("n_rows").alias("n_rows"), F.max("n_words").cast("long").alias("n_words"),
        F.coalesce(F.sum(F.when(real, F.col("after") - F.col("first"))), F.lit(0)).alias("n_hit"),
        F.array_sort(F.collect_list(F.when(real, F.struct("first", "after")))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.flatten(F.collect_list("items"))))).alias("items"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, spans and items.

    ``spans`` lists the stretches of words (from 0, ``after`` exclusive) that lie in quoted windows of
    ``benchmark`` (item_id, text), n_hit counts their words, and ``items`` holds the ids of the quoted items as
    sorted text. Letters A-Z count as a-z. A null or blank text has no words and no hits; an item without
    item_id marks words but is not listed, and rows that repeat an item_id count as one item. Repeated documents
    give repeated rows, and rows that share a doc_id or have none are each judged by their own text.
    Other columns are not read.
    """
    found = _leaks(docs, benchmark, window)
    return (found.withColumn("_row", F.explode(F.sequence(F.lit(1).cast("long"), "n_rows")))
            .select("doc_id", "n_words", "n_hit", "spans", "items"))


def _parts(text: Column) -> Column:
    """The text cut before each word."""
    return F.split(text, f"(?<=[{BETWEEN}])(?=[^{BETWEEN}])")


def _gaps(text: Column, spans: Column) -> Column:
    """The stretches of parts that lie between the spans."""
    before = F.when(text.rlike(f"^[{BETWEEN}]"), 1).otherwise(0)
    begins = F.concat(F.array(F.lit(0)), F.transform(spans["after"], lambda x: x + before))
    ends = F.concat(F.transform(spans["first"], lambda x: x + before), F.array(F.lit(2**31 - 1)))
    return F.arrays_zip(begins.alias("begin"), ends.alias("end"))


def remove_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, most_hit: float = 0.5) -> DataFrame:
    """The documents with quoted passages cut out; those with more than ``most_hit`` of their words quoted are dropped.

    All other columns stay as they are, whatever their names; repeated rows and missing ids are handled as in
    find_leaks().
    """
    key = F.struct("doc_id", "text_key").alias("key")
    found = materialize(_leaks(docs, benchmark, window).where("n_hit > 0").select(key, "n_words", "n_hit", "spans"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.struct("doc_id", F.xxhash64("text").alias("text_key")).alias("key"))
    kept = rows.join(found, "key", "left").where(F.col("n_hit").isNull() | (F.col("n_hit") <= most_hit * F.col("n_words")))
    text = F.col("row")["text"]
    parted = kept.select("row", F.when(F.col("n_hit") > 0, _parts(text)).alias("parts"), _gaps(text, F.col("spans")).alias("gaps"))
    rest = F.transform("gaps", lambda g: F.array_join(F.slice("parts", g["begin"] + 1, g["end"] - g["begin"]), ""))
    cut = F.when(F.col("parts").isNull(), text).otherwise(F.array_join(rest, ""))
    return parted.select(*[cut.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
