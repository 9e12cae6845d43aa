"""Near-duplicate embeddings: spherical k-means cells, compared cell by cell.

A vector's home is the cell with the nearest centroid. It also visits each cell
whose border with its home is nearer than half the distance of two vectors that
just count as near duplicates. Of two such vectors with different homes, one
always visits the other's home, so no link is lost.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plume.llm.components import connected_components, pair_blocks
from plume.llm.text import whole_groups
from plume.llm.vectors import finite, matrix, widest
from plume.session import materialize

COSINE = 0.98

# k-means sees this many vectors, those with the smallest hashed ids.
SAMPLE_VECTORS = 10_000
CELL_VECTORS = 1_000
MAX_CELLS = 256
BLOCK_VECTORS = 2_048


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; scaled by the largest component first, so that none overflows."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spherical_kmeans(rows: np.ndarray, cells: int, rounds: int = 10) -> np.ndarray:
    """Unit centroids of unit vectors, begun from evenly spaced rows."""
    centroids = rows[np.linspace(0, len(rows) - 1, min(cells, len(rows))).astype(int)]
    for _ in range(rounds):
        home = np.argmax(rows @ centroids.T, axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, home, rows)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centroids)
    return np.unique(centroids, axis=0)


def _assign(centroids: np.ndarray, width: int, cosine: float):
    apart = np.linalg.norm(centroids[:, None] - centroids[None], axis=2) * math.sqrt((1 - cosine) / 2) + 1e-9

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = unit(matrix(batch.column("embedding"), width))
            near = rows @ centroids.T
            home = np.argmax(near, axis=1)
            visits = near.max(axis=1, keepdims=True) - near <= apart[home]
            visits[np.arange(len(home)), home] = True
            cells = pa.ListArray.from_arrays(np.append(0, np.cumsum(visits.sum(axis=1))).astype(np.int32),
                                             np.nonzero(visits)[1].astype(np.int32))
            ends = np.arange(0, rows.size + 1, width, dtype=np.int32)
            yield pa.record_batch([batch.column("vec_id"), batch.column("label"), pa.array(home.astype(np.int32)), cells,
                                   pa.ListArray.from_arrays(ends, rows.reshape(-1))],
                                  ["vec_id", "label", "home", "cells", "vector"])
    return run


def _compare(width: int, n_cells: int, cosine: float):
    """Links of each vector that count in this block, and a vector of its component in the block."""
    def run(batches):
        for table in whole_groups(batches, "block"):
            blocks = table.column("block").to_numpy()
            heads = np.flatnonzero(np.append(True, blocks[1:] != blocks[:-1]))
            for a, b in zip(heads, np.append(heads[1:], len(blocks))):
                part = table.slice(a, b - a).combine_chunks()
                ids, home, cell, group, own = (part.column(c).to_numpy() for c in
                                               ("vec_id", "home", "cell", "part", "own_block"))
                rows = matrix(part.column("vector"), width)
                near = rows @ rows.T >= cosine
                np.fill_diagonal(near, False)
                if not near.any():
                    continue
                visits = np.zeros((len(ids), n_cells), bool)
                cells = part.column("cells").combine_chunks()
                visits[np.repeat(np.arange(len(ids)), cells.value_lengths().to_numpy()), cells.flatten().to_numpy()] = True
                # a pair counts once: in the shared home, or in the smaller of the homes where both are
                here = home == cell
                guest = here[:, None] & ~here[None] & (~visits[:, home] | (cell[0] < home)[None])
                counted = near & (here[:, None] & here[None] | guest | guest.T)
                counted &= own[:, None] | (group[:, None] != group[None])
                root, before = np.arange(len(ids)), None
                while not np.array_equal(root, before):
                    before = root
                    root = np.minimum(root, np.where(near, root[None], len(ids)).min(axis=1))
                    root = root[root]
                touched = near.any(axis=1)
                yield pa.record_batch([pa.array(ids[touched]), pa.array(counted.sum(axis=1)[touched]),
                                       pa.array(ids[root][touched])], ["vec_id", "n_links", "linked_id"])
    return run


def near_vectors(vectors: DataFrame, cosine: float = COSINE, cell_vectors: int = CELL_VECTORS,
                 block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    Vectors with the same label and at least the given cosine are linked;
    component_id is the smallest vec_id reachable, and only that vector is kept.
    Vectors that are null, empty or zero, hold null or non-finite components, or have no label or
    vec_id have no links. Rows that repeat a vec_id count once. Only vec_id, embedding and label are read.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.col("label").cast("long").alias("label"))
    vectors = vectors.dropDuplicates(["vec_id"])
    usable = vectors.where(finite("embedding") & F.exists("embedding", lambda x: x != 0)
                           & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    width = widest(usable, "embedding")
    ids = vectors.select("vec_id")
    if not width:
        return ids.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                          F.lit(True).alias("kept"))
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).select("embedding").toArrow()
    cells = min(MAX_CELLS, math.ceil(usable.count() / cell_vectors))
    centroids = spherical_kmeans(unit(matrix(sample.column(0), width)), cells)
    placed = usable.mapInArrow(_assign(centroids, width, cosine),
                               "vec_id long, label long, home int, cells array<int>, vector array<double>")
    placed = materialize(placed).withColumn("cell", F.explode("cells"))
    dealt = pair_blocks(placed, ["label", "cell"], F.lit(1), block_vectors, "vec_id")
    found = materialize(dealt.repartition("block").sortWithinPartitions("block").mapInArrow(
        _compare(width, len(centroids), cosine), "vec_id long, n_links long, linked_id long"))
    links = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    classes = connected_components(found.select("vec_id", "linked_id")).withColumnRenamed("id", "vec_id")
    return (ids.join(links, "vec_id", "left").join(classes, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
