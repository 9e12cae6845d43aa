"""Gradient-boosted regression trees on binned features.

Features are cut into at most 255 bins once. The binned rows stay cached in blocks of columns,
next to what the trees so far leave unexplained. A tree grows level by level: every task adds up its
rows per node, feature and bin, and the best splits follow from the totals, whose size does
not depend on the number of rows. Of two sibling nodes only the smaller is counted; the other is the
rest of their parent.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plume.session import checkpoint_root

BINS = 255
# Rows of a block. A block's count and sum per bin share one float: sums below 2**35, counts above them.
BLOCK_ROWS = 1 << 16
COUNT_BIT = 36
STEPS = (1 << 19) - 1
# Smaller siblings counted in one pass over the rows, which bounds the totals of a task to 5 MB for 20 features.
NODES_PER_PASS = 64
# Trees after which the rows are stored anew with what is left unexplained; until then every pass takes the latest trees off.
STORE_EVERY = 4
# Trees after which the rows are checkpointed, so that their lineage stays short.
CHECKPOINT_EVERY = 24
# Nodes up to which a tree is applied node by node to all rows, which is faster than to follow every row.
SMALL_TREE = 255


@dataclass
class Tree:
    """Nodes in order of creation; rows above ``cut`` go to the node after ``left``. A leaf leads to itself."""
    feature: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))
    cut: np.ndarray = field(default_factory=lambda: np.full(1, BINS))
    left: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))
    value: np.ndarray = field(default_factory=lambda: np.zeros(1))
    depth: int = 0

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """The node where each row ends; ``bins`` has one line per feature."""
        n = bins.shape[1]
        if len(self.left) <= SMALL_TREE:
            at = np.zeros(n, np.uint8)
            for node in np.flatnonzero(self.left > np.arange(len(self.left))):
                # all in single bytes, without conversions
                here = (at == np.uint8(node)).view(np.uint8)
                above = (bins[self.feature[node]] > np.uint8(self.cut[node])).view(np.uint8)
                at += here * np.uint8(self.left[node] - node) + (here & above)
            return at
        at, rows, cells = np.zeros(n, np.int64), np.arange(n), bins.ravel()
        for _ in range(self.depth):
            at = self.left[at] + (cells[self.feature[at] * n + rows] > self.cut[at])
        return at

    def split(self, node: int, feature: int, cut: int, values: tuple[float, float]) -> int:
        """Give a leaf two children and return the first."""
        child = len(self.left)
        self.feature[node], self.cut[node], self.left[node] = feature, cut, child
        self.feature = np.append(self.feature, [0, 0])
        self.cut = np.append(self.cut, [BINS, BINS])
        self.left = np.append(self.left, [child, child + 1])
        self.value = np.append(self.value, values)
        return child


@dataclass
class BoostedTrees:
    """Sum of a start value and of all trees, whose values include the learning rate."""
    features: list[str]
    edges: list[np.ndarray]
    start: float
    trees: list[Tree]

    @property
    def getNumTrees(self) -> int:
        return len(self.trees)

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add the prediction as ``_pred``."""
        edges, start, trees = self.edges, self.start, self.trees

        @F.pandas_udf("double")
        def score(*columns: pd.Series) -> pd.Series:
            bins = binned([c.to_numpy() for c in columns], edges)
            return pd.Series(sum((t.value[t.leaves(bins)] for t in trees), np.full(bins.shape[1], start)))

        return rows.withColumn("_pred", score(*self.features))

    def to_dict(self) -> dict:
        """The model in plain lists, for :meth:`from_dict`."""
        trees = [{"feature": t.feature.tolist(), "cut": t.cut.tolist(), "left": t.left.tolist(),
                  "value": t.value.tolist(), "depth": t.depth} for t in self.trees]
        return {"features": self.features, "edges": [e.tolist() for e in self.edges], "start": self.start, "trees": trees}

    @classmethod
    def from_dict(cls, d: dict) -> "BoostedTrees":
        trees = [Tree(*(np.array(t[k]) for k in ("feature", "cut", "left", "value")), t["depth"]) for t in d["trees"]]
        return cls(d["features"], [np.array(e, float) for e in d["edges"]], d["start"], trees)


def binned(columns: list[np.ndarray], edges: list[np.ndarray]) -> np.ndarray:
    """Bin numbers, one line per feature: how many edges lie below each value."""
    return np.stack([np.searchsorted(e, c) for c, e in zip(columns, edges)]).astype(np.uint8)


def _gathered(batches):
    """Record batches put together into tables of up to BLOCK_ROWS rows."""
    waiting, rows = [], 0
    for batch in batches:
        if waiting and rows + batch.num_rows > BLOCK_ROWS:
            yield pa.Table.from_batches(waiting)
            waiting, rows = [], 0
        waiting.append(batch)
        rows += batch.num_rows
    if waiting:
        yield pa.Table.from_batches(waiting)


def edges_and_labels(train: DataFrame, features: list[str], held_out: Column,
                     bins: int = BINS) -> tuple[list[np.ndarray], float, float, float]:
    """Bin edges at equal shares of the rows, and the mean, least and greatest label."""
    shares = F.lit([i / bins for i in range(1, bins)])
    r = train.agg(F.avg(F.when(~held_out, F.col("label"))), F.min("label"), F.max("label"),
                  *[F.percentile_approx(F.col(c).cast("double"), shares) for c in features]).first()
    if r[0] is None:
        raise ValueError("no complete training rows")
    # rounded, since the last digits of a mean depend on the order in which tasks end
    start = float(np.float32(r[0]))
    return [np.unique(e) for e in r[3:]], start, r[1], r[2]


def _blocks(train: DataFrame, features: list[str], held_out: Column, edges: list[np.ndarray], start: float):
    """An RDD of (bins, rest, number of rows to fit); the held-out rows come last in a block."""
    def cut(batches):
        for whole in _gathered(batches):
            for at in range(0, whole.num_rows, BLOCK_ROWS):
                *columns, label, held = (c.to_numpy(zero_copy_only=False) for c in whole.slice(at, BLOCK_ROWS).columns)
                order = np.argsort(held, kind="stable")
                bins, rest = binned(columns, edges)[:, order], (label - start)[order]
                yield pa.record_batch([pa.array([bins.tobytes()], pa.binary()), pa.array([rest.tobytes()], pa.binary()),
                                       pa.array([int((~held).sum())], pa.int64())], ["bins", "rest", "fit"])

    def unpack(row):
        rest = np.frombuffer(row.rest)
        return np.frombuffer(row.bins, np.uint8).reshape(-1, len(rest)), rest, row.fit

    rows = train.select(*[F.col(c).cast("double") for c in features], F.col("label").cast("double"), held_out.alias("held"))
    tasks = train.sparkSession.sparkContext.defaultParallelism
    return rows.mapInArrow(cut, "bins binary, rest binary, fit long").repartition(tasks).rdd.map(unpack)


def _without(bins: np.ndarray, rest: np.ndarray, trees: list[Tree]) -> np.ndarray:
    """What the trees leave of the rest."""
    for tree in trees:
        rest = rest - tree.value[tree.leaves(bins)]
    return rest


def _totals(blocks, latest: list[Tree], tree: Tree, nodes: list[int], bound: float) -> tuple[np.ndarray, float, float]:
    """Rows and rest per node, feature and bin; squared rest of the held-out rows; largest rest of any row.

    ``latest`` are the trees not yet taken off the stored rest. The rest is counted in whole steps, so the
    totals do not depend on the order of the rows.
    """
    place = np.full(len(tree.left), -1)
    place[nodes] = np.arange(len(nodes))
    width = BINS + 1

    def add_up(part):
        out, loss, largest = 0, 0.0, 0.0
        for bins, rest, fit in part:
            rest = _without(bins, rest, latest)
            if tree.depth:
                at = place[tree.leaves(bins[:, :fit])]
                rows = np.flatnonzero(at >= 0)
                at = at[rows] * width
            else:
                at, rows = 0, slice(fit)
            code = np.rint(rest[rows] * (STEPS / bound)) + (1 << COUNT_BIT)
            cells = np.stack([np.bincount(at + line[rows], code, len(nodes) * width) for line in bins]).astype(np.int64)
            counts = (cells + (1 << COUNT_BIT - 1)) >> COUNT_BIT
            out = out + np.stack([counts, cells - (counts << COUNT_BIT)])
            loss += float(np.sum(rest[fit:] ** 2))
            largest = max(largest, float(np.abs(rest).max(initial=0.0)))
        return [(out, loss, largest)]

    out, loss, largest = blocks.mapPartitions(add_up).reduce(lambda a, b: (a[0] + b[0], a[1] + b[1], max(a[2], b[2])))
    return np.reshape(out, (2, -1, len(nodes), width)).transpose(2, 0, 1, 3), loss, largest


def best_split(total: np.ndarray, min_leaf: int):
    """Feature, bin and the (rows, rest) of both sides of the split that explains most, or None."""
    below = total.cumsum(axis=2)
    rows, rest = below[:, :, -1:]
    n, s = below
    allowed = (n >= min_leaf) & (rows - n >= min_leaf)
    gain = np.where(allowed, s.astype(float) ** 2 / np.maximum(n, 1)
                    + (rest - s).astype(float) ** 2 / np.maximum(rows - n, 1), -1.0)
    feature, cut = np.unravel_index(gain.argmax(), gain.shape)
    whole = float(rest[0, 0]) ** 2 / max(int(rows[0, 0]), 1)
    if gain[feature, cut] <= whole * (1 + 1e-12):
        return None
    first = below[:, feature, cut]
    return int(feature), int(cut), first, below[:, feature, -1] - first


def _grow(blocks, latest: list[Tree], total: np.ndarray, rate: float, depth: int, min_leaf: int, bound: float) -> Tree:
    """One tree from the totals of all rows."""
    tree = Tree()
    found = {0: total}
    unit = rate * bound / STEPS
    rows, rest = total[:, 0].sum(axis=1)
    tree.value[0] = unit * rest / rows
    for level in range(1, depth + 1):
        pairs = []
        for node, parent in found.items():
            best = best_split(parent, min_leaf)
            if best:
                feature, cut, *sides = best
                child = tree.split(node, feature, cut, tuple(unit * s / n for n, s in sides))
                smaller = int(sides[1][0] < sides[0][0])
                pairs.append((child + smaller, child + 1 - smaller, parent))
        if not pairs:
            break
        tree.depth = level
        found = {}
        for i in range(0, len(pairs) if level < depth else 0, NODES_PER_PASS):
            some = pairs[i:i + NODES_PER_PASS]
            totals, *_ = _totals(blocks, latest, tree, [small for small, *_ in some], bound)
            for (small, large, parent), part in zip(some, totals):
                found |= {small: part, large: parent - part}
    return tree


def boost(train: DataFrame, features: list[str], held_out: Column, iterations: int, rate: float, depth: int,
          min_leaf: int, enough) -> tuple[BoostedTrees, list[float]]:
    """Fit trees one after another to what the earlier ones leave, until ``enough(losses)`` or ``iterations``.

    ``losses`` are the squared errors over the held-out rows after each tree.
    """
    checkpoint_root(train.sparkSession)
    edges, start, low, high = edges_and_labels(train, features, held_out)
    bound = max(high - start, start - low)
    model = BoostedTrees(features, edges, start, [])
    blocks = _blocks(train, features, held_out, edges, start).persist(StorageLevel.MEMORY_AND_DISK)
    before, latest, losses = None, [], []
    while bound > 0:
        total, loss, largest = _totals(blocks, latest, Tree(), [0], bound)
        if before:
            before.unpersist()
            before = None
        if model.trees:
            losses.append(loss)
        if len(model.trees) == iterations or enough(losses):
            break
        tree = _grow(blocks, latest, total[0], rate, depth, min_leaf, bound)
        model.trees.append(tree)
        latest = [*latest, tree]
        bound = largest + float(np.abs(tree.value).max())
        if len(latest) == STORE_EVERY:
            def stored(block, trees=latest):
                bins, rest, fit = block
                return bins, _without(bins, rest, trees), fit

            before, blocks, latest = blocks, blocks.map(stored).persist(StorageLevel.MEMORY_AND_DISK), []
            if len(model.trees) % CHECKPOINT_EVERY == 0:
                blocks.checkpoint()
    blocks.unpersist()
    return model, losses
