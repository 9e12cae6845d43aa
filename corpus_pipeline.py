"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir), where docs has the columns of the documents table, and is
written as Parquet before the next one reads it. All but the last return those columns again.
Rows without doc_id are each judged as a document of their own; rows that repeat a doc_id stay or go together.
Further columns may have any name; they stay as they are until the last stage, which returns the pieces of its sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plume.llm import near_duplicates, packing, quality, repeats, secrets
from plume.llm.tokens import default_tokenizer
from plume.session import limit_text_batches, materialize, work_path
from plume.sources.tables import load_table


# Rows without doc_id are numbered from here, so that of two copies the one with a doc_id stays.
FIRST_KEY = 1 << 62

# Keys of rejected documents are sent to every task up to this number, at about 32 bytes each, so that
# the texts stay where they are; above it both sides are shuffled.
BROADCAST_KEYS = 1_000_000


def _whole(docs: DataFrame) -> Column:
    """All columns as one, so that none clashes with those of a stage."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")


def _with_text(rows: DataFrame, text: Column, columns: list[str]) -> DataFrame:
    """The given columns of ``row`` with another text, and n_chars following it."""
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return rows.select(*[new.get(c, F.col("row")[c]).alias(c) for c in columns])


def _without(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The documents that ``judge`` does not give ``kept`` false."""
    limit_text_batches(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("key"), _whole(docs))
    # stored, so that each row has the same number whenever it is read
    loose = materialize(rows.where("key is null").withColumn("key", F.monotonically_increasing_id() + FIRST_KEY))
    keyed = rows.where("key is not null").unionByName(loose)
    judged = judge(keyed.select(F.col("key").alias("doc_id"), F.col("row.text").alias("text")))
    rejected = materialize(judged.where(~F.col("kept")).select(F.col("doc_id").alias("key")))
    if rejected.count() <= BROADCAST_KEYS:
        rejected = F.broadcast(rejected)
    return keyed.join(rejected, "key", "left_anti").select("row.*")


def drop_junk(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out texts that the quality classifier rejects."""
    return _without(docs, quality.score_quality)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return _without(docs, near_duplicates.near_duplicates)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has too."""
    limit_text_batches(spark)
    cut = (repeats.find_repeats(docs, with_text=True).where("kept_text is not null")
           .select(F.col("doc_id").alias("key"), "kept_text").dropDuplicates(["key"]))
    rows = docs.select(F.col("doc_id").cast("long").alias("key"), _whole(docs)).join(cut, "key", "left")
    return _with_text(rows, F.coalesce("kept_text", "row.text"), docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put a mark in place of each password, key or token."""
    versions = docs.select(F.col("doc_id").alias("path"), F.col("text").alias("content"))
    found = (secrets.scan_versions(versions, work_path(spark, "secret-ledger", fresh=True)).where(F.size("findings") > 0)
             .dropDuplicates(["path", "blob"]))
    # several texts may have one doc_id or none, so findings belong to a text by its digest
    rows = docs.select(F.col("doc_id").alias("key"), F.unhex(F.sha2("text", 256)).alias("digest"), _whole(docs))
    joined = rows.join(found, F.col("key").eqNullSafe(F.col("path")) & (F.col("digest") == F.col("blob")), "left")
    text = F.col("row.text")
    masked = F.when(F.col("findings").isNull(), text).otherwise(secrets.redact(text, F.col("findings")))
    return _with_text(joined, masked, docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the texts and pack them into sequences of 2048 tokens, with the ids of each piece."""
    limit_text_batches(spark)
    return packing.pack(docs, default_tokenizer(), with_ids=True)


STAGES = [
    ("quality classifier", drop_junk),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("secret scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = load_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        path = work_path(spark, "corpus", fresh=True)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
