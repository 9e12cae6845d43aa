"""Corpus jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame.

The folder holds ``documents.parquet`` (doc_id, text), ``embeddings.parquet``
(vec_id, embedding, label), ``pages.parquet`` (page_id, url, html),
``labels.parquet`` (doc_id, quality, toxic) and ``benchmark.parquet`` (item_id, text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plume.llm import near_duplicates as near
from plume.llm import exact_search, leaks, near_vectors, packing, phrases, pieces, quality, repeats, secrets, toxicity
from plume.llm.tokens import default_tokenizer
from plume.session import work_path
from plume.sources.tables import load_table


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document, how many lie in passages of 50 words known from earlier ones, and a digest of the rest."""
    return repeats.find_repeats(load_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles, and the one kept of each."""
    return near.near_duplicates(load_table(spark, data_dir, "documents"), shingle_words=4)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in training sequences of 2048 tokens."""
    return packing.pack(load_table(spark, data_dir, "documents"), default_tokenizer())


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document by kind, their positions, and a digest of the positions."""
    docs = load_table(spark, data_dir, "documents").select(F.col("doc_id").alias("path"), F.col("text").alias("content"))
    found = secrets.scan_versions(docs, work_path(spark, "secret-ledger", fresh=True))
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return (found.select(F.col("path").alias("doc_id"), *map(count, ["assign", "access", "hex"]),
                         secrets.describe().alias("spans"))
            .select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("spans", 256).alias("base_sha256"), "spans"))


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors nearest by inner product to every fiftieth vector."""
    vectors = load_table(spark, data_dir, "embeddings")
    return exact_search.top_matches(vectors.where("vec_id % 50 = 0"), vectors)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors with one label and a cosine of 0.98 or more, and the one kept of each."""
    return near_vectors.near_vectors(load_table(spark, data_dir, "embeddings"))


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subword ids of each document, and the text that they decode to."""
    return pieces.encode_pieces(load_table(spark, data_dir, "documents"), pieces.default_model(), with_text=True)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and offending spans of each document; a fifth of the documents is held out from learning."""
    docs = load_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = load_table(spark, data_dir, "labels").where(~held_out)
    chain = toxicity.fit_chain(*toxicity.training_texts(docs, labels))
    return toxicity.score_toxicity(docs, chain).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is good text, and whether it is kept."""
    return quality.score_quality(load_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document quote passages of ten words from benchmark items, and which items."""
    found = leaks.find_leaks(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "spans")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language that exceed chance most, of those that occur 100 times or more."""
    return phrases.collocations(load_table(spark, data_dir, "documents"))
