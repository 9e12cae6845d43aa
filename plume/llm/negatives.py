"""Hard negatives: vectors of other labels that score almost as high with an anchor as its positives do.

Every vector stores its angles to a few reference directions. By the triangle inequality they bound the angle
between an anchor and all vectors of a tile, and with the norms their scores. Only tiles whose bounds
overlap the wanted window of scores are scored, in whole numbers.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plume.llm.near_vectors import spherical_kmeans, unit
from plume.llm.text import whole_groups
from plume.llm.vectors import finite, matrix, widest
from plume.session import materialize

SCALE = 256
REFERENCES = 16

# Reference directions are fitted to this many vectors, those with the smallest hashed ids.
SAMPLE_VECTORS = 4_000
ANCHOR_BLOCK = 4_096
CANDIDATE_BLOCK = 16_384
TILE_VECTORS = 64

NONE = -2**62
RESULT = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")


def _place(references: np.ndarray, scale: int):
    width = references.shape[1]

    def run(batches):
        for batch in batches:
            rows = np.floor(matrix(batch.column("embedding"), width) * scale)
            norm = np.linalg.norm(rows, axis=1)
            cosine = rows @ references.T / np.maximum(norm, 1)[:, None]
            lists = [pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * x.shape[1], x.reshape(-1))
                     for x in (rows.astype(np.int32), np.arccos(np.clip(cosine, -1, 1)))]
            yield pa.record_batch([batch.column("vec_id"), batch.column("label"), lists[0], pa.array(norm), lists[1]],
                                  ["vec_id", "label", "weights", "norm", "angles"])
    return run


def score_bounds(angles: np.ndarray, norm: np.ndarray, low: np.ndarray, high: np.ndarray, short: np.ndarray,
                 long: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score of each anchor with any vector of each tile.

    ``low`` and ``high`` are the tile's angles to the references, ``short`` and ``long`` its norms.
    """
    least, most = np.zeros((len(angles), len(low))), np.full((len(angles), len(low)), np.pi)
    for own, a, b in zip(angles.T[:, :, None], low.T, high.T):
        np.maximum(least, np.maximum(a - own, own - b), out=least)
        np.minimum(most, np.minimum(own + b, 2 * np.pi - own - a), out=most)
    above, below = np.cos(least), np.cos(most)
    # rounding of angles and norms moves a bound by less than this
    slack = 1 + 1e-6 * norm[:, None] * long
    return (norm[:, None] * np.where(below > 0, short, long) * below - slack,
            norm[:, None] * np.where(above > 0, long, short) * above + slack)


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact also where floating-point sums would not be."""
    if np.abs(anchors).max() * np.abs(rows).max() * rows.shape[1] < 2**53:
        return (anchors @ rows.T).astype(np.int64)
    return anchors.astype(np.int64) @ rows.astype(np.int64).T


def _search(width: int, k: int, same_label: bool):
    """For each window of scores of each anchor, the k best vectors of the block with the same label, or another one."""
    def best(anchors: pa.Table, others: pa.Table):
        labels = others.column("label").to_numpy()
        angles = matrix(others.column("angles"), REFERENCES)
        nearest = angles.argmin(axis=1)
        order = np.lexsort((angles.min(axis=1), nearest, labels))
        labels, angles = labels[order], angles[order]
        ids, norms, rows = (others.column("vec_id").to_numpy()[order], others.column("norm").to_numpy()[order],
                            matrix(others.column("weights"), width)[order])
        heads = np.flatnonzero(np.append(True, labels[1:] != labels[:-1]))
        tiles = np.concatenate([np.arange(a, b, TILE_VECTORS) for a, b in zip(heads, np.append(heads[1:], len(labels)))])
        ends = np.append(tiles[1:], len(labels))

        asked, asks = anchors.column("vec_id").to_numpy(), matrix(anchors.column("weights"), width)
        low, high = (np.stack(anchors.column(c).to_pylist()) for c in ("lows", "highs"))
        least, most = score_bounds(matrix(anchors.column("angles"), REFERENCES), anchors.column("norm").to_numpy(),
                                   np.minimum.reduceat(angles, tiles), np.maximum.reduceat(angles, tiles),
                                   np.minimum.reduceat(norms, tiles), np.maximum.reduceat(norms, tiles))
        fits = (anchors.column("label").to_numpy()[:, None] == labels[tiles]) == same_label
        fits &= (most >= low.min(axis=1)[:, None]) & (least <= high.max(axis=1)[:, None])
        # the tile with the highest bound first: what it holds shuts out most of the others
        first = np.zeros_like(fits)
        first[np.arange(len(asked)), np.where(fits, most, -np.inf).argmax(axis=1)] = True
        top = np.full((*low.shape, k), NONE)
        found = []
        for turn in (fits & first, fits & ~first):
            for tile in np.flatnonzero(turn.any(axis=0)):
                a, b = tiles[tile], ends[tile]
                who = np.flatnonzero(turn[:, tile] & (most[:, tile] >= np.maximum(top[:, :, 0], low).min(axis=1)))
                if not len(who):
                    continue
                scores = _scores(asks[who], rows[a:b])
                scores[asked[who][:, None] == ids[a:b]] = NONE
                for window in range(low.shape[1]):
                    kept, bar = top[who, window], np.maximum(top[who, window, 0], low[who, window])
                    good = (scores >= bar[:, None]) & (scores <= high[who, window][:, None]) & (scores > NONE)
                    at, place = np.nonzero(good)
                    found.append(np.stack([asked[who[at]], np.full(len(at), window), ids[a:b][place], scores[at, place]]))
                    some = good.any(axis=1)
                    both = np.concatenate([kept[some], np.where(good[some], scores[some], NONE)], axis=1)
                    top[who[some], window] = np.sort(both, axis=1)[:, -k:]
        rows = np.concatenate(found or [np.empty((4, 0), np.int64)], axis=1)
        rows = rows[:, np.lexsort((rows[2], -rows[3], rows[1], rows[0]))]
        new = np.append(True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0))[:rows.shape[1]]
        rank = np.arange(rows.shape[1]) - np.maximum.accumulate(np.where(new, np.arange(rows.shape[1]), 0))
        return pa.record_batch(list(rows[:, rank < k]), ["anchor_id", "window", "vec_id", "score"])

    def run(batches):
        for table in whole_groups(batches, "block"):
            blocks = table.column("block").to_numpy()
            heads = np.flatnonzero(np.append(True, blocks[1:] != blocks[:-1]))
            for a, b in zip(heads, np.append(heads[1:], len(blocks))):
                part = table.slice(a, b - a).combine_chunks()
                asks = part.column("lows").is_valid()
                anchors, others = part.filter(asks), part.filter(pa.compute.invert(asks))
                if anchors.num_rows and others.num_rows:
                    yield best(anchors, others)
    return run


def _ranked(anchors: DataFrame, rows: DataFrame, width: int, k: int, same_label: bool, blocks: tuple[int, int]) -> DataFrame:
    """The first k vectors of each anchor and window over all rows; every two blocks of both meet in one task."""
    n_anchors, n_rows = (max(1, math.ceil(d.count() / size)) for d, size in zip((anchors, rows), blocks))
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    none = F.lit(None).cast("array<long>")
    dealt = (anchors.withColumn("q", deal(n_anchors)).withColumn("c", every(n_rows))
             .unionByName(rows.withColumn("lows", none).withColumn("highs", none).withColumn("c", deal(n_rows)).withColumn("q", every(n_anchors)))
             .withColumn("block", F.col("q") * n_rows + F.col("c")).drop("q", "c"))
    found = (dealt.repartition("block").sortWithinPartitions("block")
             .mapInArrow(_search(width, k, same_label), "anchor_id long, window long, vec_id long, score long"))
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: str, k: int = 5, least_percent: int = 80, scale: int = SCALE,
                   blocks: tuple[int, int] = (ANCHOR_BLOCK, CANDIDATE_BLOCK)) -> DataFrame:
    """For each anchor and each of its k best positives, up to k hard negatives:
    anchor_id, positive_id, rank from 1, negative_id, positive_score and negative_score.

    ``vectors`` holds vec_id, embedding and label; ``anchors`` is a condition on vec_id. Scores are inner products of
    components x taken as floor(scale * x), in whole numbers below 2^31. Positives are other vectors of the anchor's label. Negatives
    have another label and a score from ``least_percent`` percent of the positive's up to the positive's own.
    Higher scores come first, ties by smaller vec_id. Rows without vec_id, label or embedding, or with null or
    non-finite components take no part, and rows that repeat a vec_id count once; a shorter vector counts as ending in zeros.
    """
    usable = (vectors.where(finite("embedding") & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
              .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding")
              .dropDuplicates(["vec_id"]))
    width = widest(usable, "embedding")
    if not width:
        return vectors.sparkSession.createDataFrame([], RESULT)
    sample = (usable.where(F.exists("embedding", lambda x: x != 0)).orderBy(F.xxhash64("vec_id"), "vec_id")
              .limit(SAMPLE_VECTORS).select("embedding").toArrow())
    references = np.zeros((REFERENCES, width))
    references[:, 0] = 1
    if sample.num_rows:
        means = unit(spherical_kmeans(unit(matrix(sample.column(0), width)), REFERENCES))
        references[:len(means)] = means
    rows = materialize(usable.mapInArrow(
        _place(references, scale), "vec_id long, label long, weights array<int>, norm double, angles array<double>"))
    asked = rows.where(anchors)

    whole = asked.withColumn("lows", F.array(F.lit(NONE))).withColumn("highs", F.array(F.lit(-NONE)))
    positives = materialize(_ranked(whole, rows, width, k, True, blocks).select(
        "anchor_id", (F.col("rank") - 1).cast("long").alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
    least = F.expr(f"({least_percent} * positive_score + 99) div 100")
    windows = (positives.groupBy(F.col("anchor_id").alias("vec_id"))
               .agg(F.map_from_entries(F.collect_list(F.struct("window", F.struct(least.alias("low"), F.col("positive_score").alias("high"))))).alias("w")))
    # anchors with fewer positives get windows that hold nothing
    bounds = lambda side, none: F.array(*[F.coalesce(F.try_element_at("w", F.lit(i).cast("long"))[side], F.lit(none).cast("long")) for i in range(k)])
    windows = windows.select("vec_id", bounds("low", 1).alias("lows"), bounds("high", 0).alias("highs"))
    negatives = _ranked(asked.join(windows, "vec_id"), rows, width, k, False, blocks)
    return (negatives.join(positives, ["anchor_id", "window"])
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
