"""Exact top-k search by inner product, one term after the other.

Each vector component is a term, and a block of candidates keeps a posting of weights per term.
A query adds its weight times each of its terms' postings to a dense array of scores,
from which the best are selected; the best of all blocks are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plume.llm.text import whole_groups
from plume.llm.vectors import finite, matrix, widest

SCALE = 256
QUERY_BLOCK = 4_096
CANDIDATE_BLOCK = 16_384


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, best first; ties go to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        above, level = np.flatnonzero(scores > least), np.flatnonzero(scores == least)
        room = k - len(above)
        if len(level) > room:
            level = level[np.argpartition(ids[level], room - 1)[:room]]
        places = np.concatenate([above, level])
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))]


def _search(width: int, k: int, scale: int):
    def run(batches):
        for table in whole_groups(batches, "block"):
            blocks = table.column("block").to_numpy()
            heads = np.flatnonzero(np.append(True, blocks[1:] != blocks[:-1]))
            for a, b in zip(heads, np.append(heads[1:], len(blocks))):
                part = table.slice(a, b - a).combine_chunks()
                weights = np.floor(matrix(part.column("embedding"), width) * scale).astype(np.int64)
                ids, asks = part.column("vec_id").to_numpy(), part.column("is_query").to_numpy()
                queries, query_ids = weights[asks], ids[asks]
                weights, ids = weights[~asks], ids[~asks]
                postings = []
                for term in weights.T:
                    where = np.flatnonzero(term)
                    # the posting of a common term is kept as a full column
                    dense = 2 * len(where) > len(term)
                    postings.append((slice(None), term.copy()) if dense else (where, term[where]))
                rows = []
                for query, asked in zip(queries, query_ids):
                    scores = np.zeros(len(ids), np.int64)
                    for term in np.flatnonzero(query):
                        where, weight = postings[term]
                        scores[where] += query[term] * weight
                    other = ids != asked
                    scores, others = scores[other], ids[other]
                    best = _best(scores, others, k)
                    rows.append((np.full(len(best), asked), others[best], scores[best]))
                if rows:
                    yield pa.record_batch([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*rows)],
                                          ["query_id", "vec_id", "score"])
    return run


def top_matches(queries: DataFrame, candidates: DataFrame, k: int = 5, scale: int = SCALE,
                query_block: int = QUERY_BLOCK, candidate_block: int = CANDIDATE_BLOCK) -> DataFrame:
    """For each query its k best candidates: query_id, rank from 1, vec_id and score.

    Components x count as floor(scale * x), in whole numbers below 2^31. Both tables hold vec_id and embedding. A query never
    matches its own vec_id; ties go to the smaller one. Vectors without vec_id, null, or with null or
    non-finite components take no part; a shorter vector counts as ending in zeros.
    """
    queries, candidates = (d.where(finite("embedding") & F.col("vec_id").isNotNull())
                           .select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").dropDuplicates(["vec_id"])
                           for d in (queries, candidates))
    width = max(widest(queries, "embedding"), widest(candidates, "embedding"))
    n_queries = max(1, math.ceil(queries.count() / query_block))
    n_candidates = max(1, math.ceil(candidates.count() / candidate_block))
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    rows = (queries.withColumn("is_query", F.lit(True)).withColumn("q", deal(n_queries)).withColumn("c", every(n_candidates))
            .unionByName(candidates.withColumn("is_query", F.lit(False)).withColumn("c", deal(n_candidates))
                         .withColumn("q", every(n_queries))))
    rows = rows.select((F.col("q") * n_candidates + F.col("c")).alias("block"), "is_query", "vec_id", "embedding")
    found = (rows.repartition("block").sortWithinPartitions("block")
             .mapInArrow(_search(width, k, scale), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

