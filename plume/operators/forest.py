"""Bagged regression trees on binned features, grown where their rows are.

Every tree draws its own bootstrap sample. As long as a node has more rows than one task should
hold, the tasks count its rows per feature and bin, and the split follows from the totals. The rows of
each smaller node then meet in one task, which grows the rest of that branch. Deep trees have millions
of nodes, so branches are stored as a table; for scoring they become one file that all tasks of a
machine map into memory together.
"""

from __future__ import annotations

import operator
import tempfile
import uuid
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plume.operators.boosting import Tree, best_split, binned, edges_and_labels
from plume.session import materialize

# Drawn rows of a node, copies included, above which its split is found by all tasks together.
TASK_ROWS = 1 << 20
# Labels count in whole steps, so that sums over a task's rows are exact and do not depend on their order.
STEPS = 1 << 30
# Nodes of a level whose bins are counted at once; their counts stay in the processor's cache.
NODES_AT_ONCE = 2048

# Rows in a bin above ``cut`` go to the node after ``left``. A leaf leads to itself.
NODE = np.dtype([("feature", "u2"), ("cut", "u2"), ("left", "u4"), ("value", "f4")])
NO_CUT = 255


@dataclass
class Forest:
    """``top`` has the first nodes of all trees, ``branches`` (slot, nodes) what follows below some of them."""
    features: list[str]
    edges: list[np.ndarray]
    limits: tuple[float, float]
    importance: np.ndarray
    roots: list[int]
    top: np.ndarray
    branches: DataFrame
    depth: int
    file: str | None = None

    def _shared_file(self) -> str:
        """Name of a file with all nodes, which Spark brings to every machine; ``top`` comes last in it."""
        if self.file is None:
            name, written = f"{uuid.uuid4().hex}.nodes", 0
            path = f"{tempfile.mkdtemp(prefix='plume-forest-')}/{name}"
            top, inner = self.top.copy(), np.ones(len(self.top), bool)
            with open(path, "wb") as out:
                for slot, branch in self.branches.toLocalIterator():
                    nodes = np.frombuffer(branch, NODE).copy()
                    if len(nodes) == 1:
                        top["value"][slot] = nodes["value"][0]
                        continue
                    # the first node takes the slot, the others are appended
                    nodes["left"] = nodes["left"].astype(np.int64) + written - 1
                    top[slot], inner[slot] = nodes[0], False
                    out.write(nodes[1:].tobytes())
                    written += len(nodes) - 1
                top["left"][inner] += np.uint32(written)
                out.write(top.tobytes())
            self.branches.sparkSession.sparkContext.addFile(path)
            self.file = name
        return self.file

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add the mean prediction of all trees as ``_pred``."""
        name, edges, limits, depth = self._shared_file(), self.edges, self.limits, self.depth
        roots, top = self.roots, len(self.top)

        @F.pandas_udf("double")
        def score(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
            nodes = np.memmap(SparkFiles.get(name), NODE, "r")
            feature, cut, left, value = (nodes[c] for c in NODE.names)
            for columns in batches:
                bins = binned([c.to_numpy() for c in columns], edges)
                n = bins.shape[1]
                cells, total = bins.ravel(), np.zeros(n)
                for root in roots:
                    at = np.full(n, len(nodes) - top + root)
                    rows_left = np.arange(n)
                    for _ in range(depth):
                        here = at[rows_left]
                        after = left[here] + (cells[feature[here] * np.int64(n) + rows_left] > cut[here])
                        moved = after != here
                        rows_left = rows_left[moved]
                        if not len(rows_left):
                            break
                        at[rows_left] = after[moved]
                    total += value[at]
                yield pd.Series(np.clip(total / len(roots), *limits))

        return rows.withColumn("_pred", score(*self.features))

    def to_dict(self) -> dict:
        """All but the branches in plain lists, for :meth:`from_dict`."""
        return {"features": self.features, "edges": [e.tolist() for e in self.edges], "limits": self.limits,
                "importance": self.importance.tolist(), "roots": self.roots, "top": self.top.tolist(), "depth": self.depth}

    @classmethod
    def from_dict(cls, d: dict, branches: DataFrame) -> "Forest":
        return cls(d["features"], [np.array(e, float) for e in d["edges"]], tuple(d["limits"]), np.array(d["importance"]),
                   d["roots"], np.array([tuple(n) for n in d["top"]], NODE), branches, d["depth"])


def _blocks(train: DataFrame, features: list[str], edges: list[np.ndarray], start: float, unit: float) -> DataFrame:
    """Binned rows, one line of bytes per feature, with their labels in steps from the start."""
    def cut(batches):
        for batch in batches:
            if batch.num_rows:
                *columns, label = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
                steps = np.rint((label - start) / unit).astype(np.int32)
                yield pa.record_batch([pa.array([binned(columns, edges).tobytes()], pa.binary()),
                                       pa.array([steps.tobytes()], pa.binary())], ["bins", "label"])

    rows = train.select(*[F.col(c).cast("double") for c in features], F.col("label").cast("double"))
    return materialize(rows.mapInArrow(cut, "bins binary, label binary"))


def _drawn(bins: bytes, label: bytes, trees, seed: int):
    """The bootstrap sample of a block for each tree: tree, bins, labels and how often each row was drawn."""
    y = np.frombuffer(label, np.int32)
    x = np.frombuffer(bins, np.uint8).reshape(-1, len(y))
    block = zlib.crc32(bins)
    for tree in trees:
        times = np.random.default_rng([seed, tree, block]).poisson(1.0, len(y)).astype(np.uint8)
        rows = np.flatnonzero(times)
        yield tree, x[:, rows], y[rows], times[rows]


def _split_large(blocks: DataFrame, tops: list[Tree], large: dict[int, list[int]], width: int, seed: int) -> list:
    """For each (tree, node): its rows and sum of labels, and the best split."""
    def add_up(part):
        found = defaultdict(int)
        for block in part:
            for tree, x, y, times in _drawn(block.bins, block.label, large, seed):
                nodes = large[tree]
                place = np.full(len(tops[tree].left), -1)
                place[nodes] = np.arange(len(nodes))
                at = place[tops[tree].leaves(x)]
                rows = np.flatnonzero(at >= 0)
                at, times = at[rows] * width, times[rows].astype(float)
                totals = np.stack([[np.bincount(at + line[rows], w, len(nodes) * width) for line in x]
                                   for w in (times, times * y[rows])]).astype(np.int64)
                for i, node in enumerate(nodes):
                    found[tree, node] = found[tree, node] + totals[:, :, i * width:(i + 1) * width]
        return found.items()

    totals = blocks.rdd.mapPartitions(add_up).reduceByKey(operator.add)
    return totals.mapValues(lambda total: (total[:, 0].sum(axis=1), best_split(total, 1))).collect()


def _level_splits(x: np.ndarray, rows: np.ndarray, at: np.ndarray, times: np.ndarray, sums: np.ndarray,
                  n: np.ndarray, s: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best feature (-1: none), cut and gain of every node of a level; ``rows`` are in order of their node ``at``."""
    whole = s * s / n
    best, feature, cut = whole * (1 + 1e-12), np.full(len(n), -1), np.zeros(len(n), np.int64)
    for first in range(0, len(n), NODES_AT_ONCE):
        some = slice(first, first + NODES_AT_ONCE)
        part = slice(*np.searchsorted(at, [first, first + NODES_AT_ONCE]))
        base, w, v, r = (at[part] - first) * width, times[part], sums[part], rows[part]
        n_all, s_all = n[some], s[some]
        n_before, s_before = np.cumsum(n_all) - n_all, np.cumsum(s_all) - s_all
        for f, line in enumerate(x):
            code = base + line[r]
            counts = np.bincount(code, w, len(n_all) * width)
            cell = np.flatnonzero(counts)
            node = cell // width
            n_low = np.cumsum(counts[cell]) - n_before[node]
            s_low = np.cumsum(np.bincount(code, v, len(n_all) * width)[cell]) - s_before[node]
            n_high, s_high = n_all[node] - n_low, s_all[node] - s_low
            gain = s_low * s_low / n_low + s_high * s_high / np.maximum(n_high, 1)
            begin = np.searchsorted(node, np.arange(len(n_all)))
            top = np.maximum.reduceat(gain, begin)
            better = np.flatnonzero(top > best[some])
            if len(better):
                highest = np.flatnonzero(gain == top[node])
                found = highest[np.searchsorted(highest, begin[better])]
                best[first + better], feature[first + better] = top[better], f
                cut[first + better] = cell[found] % width
    return feature, cut, best - whole


def _grow(x: np.ndarray, y: np.ndarray, times: np.ndarray, depth: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of one branch, level by level with values in steps, and how much each feature explains."""
    levels, explained = [], np.zeros(len(x))
    rows, at, made = np.arange(len(y)), np.zeros(len(y), np.int64), 0
    times = times.astype(float)
    sums = times * y
    count = 1
    for level in range(depth + 1):
        w, v = times[rows], sums[rows]
        n, s = np.bincount(at, w, count), np.bincount(at, v, count)
        nodes = np.zeros(count, NODE)
        nodes["cut"], nodes["left"], nodes["value"] = NO_CUT, np.arange(made, made + count), s / n
        levels.append(nodes)
        made += count
        if level == depth:
            break
        feature, cut, gain = _level_splits(x, rows, at, w, v, n, s, width)
        split = np.flatnonzero(feature >= 0)
        if not len(split):
            break
        nodes["feature"][split], nodes["cut"][split] = feature[split], cut[split]
        nodes["left"][split] = made + 2 * np.arange(len(split))
        np.add.at(explained, feature[split], gain[split])
        inner = feature[at] >= 0
        rows, at = rows[inner], at[inner]
        child = nodes["left"][at].astype(np.int64) - made + (x[feature[at], rows] > cut[at])
        order = np.argsort(child, kind="stable")
        rows, at, count = rows[order], child[order], 2 * len(split)
    return np.concatenate(levels), explained


def fit_forest(train: DataFrame, features: list[str], trees: int, depth: int, bins: int, seed: int) -> Forest:
    """Fit ``trees`` trees, each to a bootstrap sample, with every feature considered at each split."""
    edges, start, low, high = edges_and_labels(train, features, F.lit(False), bins)
    unit = max(high - start, start - low) / STEPS or 1.0
    blocks = _blocks(train, features, edges, start, unit)
    rows = blocks.agg(F.sum(F.length("label"))).first()[0] // 4
    tops = [Tree() for _ in range(trees)]
    explained = np.zeros((trees, len(features)))
    # nodes that may be split further, with their depth
    small, large = {}, {}
    (large if rows > TASK_ROWS else small).update({(tree, 0): 0 for tree in range(trees)})
    while large:
        by_tree = defaultdict(list)
        for tree, node in large:
            by_tree[tree].append(node)
        following = {}
        for (tree, node), ((n, s), best) in _split_large(blocks, tops, dict(by_tree), bins, seed):
            tops[tree].value[node] = s / n
            if best is None:
                continue
            feature, cut, *sides = best
            child = tops[tree].split(node, feature, cut, tuple(t / m for m, t in sides))
            explained[tree, feature] += sum(float(t) ** 2 / m for m, t in sides) - float(s) ** 2 / n
            level = tops[tree].depth = large[tree, node] + 1
            for i, (m, _) in enumerate(sides):
                if level < depth:
                    (following if m > TASK_ROWS else small)[tree, child + i] = level
        large = following

    sizes = [len(t.left) for t in tops]
    roots = np.cumsum([0, *sizes[:-1]])
    top = np.zeros(sum(sizes), NODE)
    for t, root in zip(tops, roots):
        part = top[root:root + len(t.left)]
        part["feature"], part["cut"], part["left"], part["value"] = t.feature, t.cut, t.left + root, start + t.value * unit
    by_tree = defaultdict(list)
    for tree, node in small:
        by_tree[tree].append(node)

    def deal_out(batches):
        for batch in batches:
            for block in batch.to_pylist():
                for tree, x, y, times in _drawn(block["bins"], block["label"], by_tree, seed):
                    at = tops[tree].leaves(x)
                    pieces = [(tree, node, at == node) for node in by_tree[tree]]
                    yield pa.RecordBatch.from_pylist([
                        {"tree": tree, "node": node, "bins": x[:, mine].tobytes(), "label": y[mine].tobytes(),
                         "times": times[mine].tobytes()} for tree, node, mine in pieces if mine.any()], schema=piece)

    piece = pa.schema([("tree", pa.int32()), ("node", pa.int32()), *[(c, pa.binary()) for c in ("bins", "label", "times")]])

    def finish(key, table):
        tree, node = (k.as_py() for k in key)
        labels = [np.frombuffer(b, np.int32) for b in table["label"].to_pylist()]
        x = np.concatenate([np.frombuffer(b, np.uint8).reshape(-1, len(y)) for b, y in zip(table["bins"].to_pylist(), labels)], axis=1)
        times = np.frombuffer(b"".join(table["times"].to_pylist()), np.uint8)
        nodes, gains = _grow(x, np.concatenate(labels), times, depth - small[tree, node], bins)
        nodes["value"] = start + nodes["value"].astype(float) * unit
        return pa.table({"tree": pa.array([tree], pa.int32()), "slot": pa.array([int(roots[tree]) + node], pa.int64()),
                         "nodes": pa.array([nodes.tobytes()], pa.binary()), "explained": pa.array([gains.tolist()])})

    pieces = blocks.mapInArrow(deal_out, "tree int, node int, bins binary, label binary, times binary")
    branches = materialize(pieces.repartition(max(len(small), 1), "tree", "node").groupBy("tree", "node")
                           .applyInArrow(finish, "tree int, slot long, nodes binary, explained array<double>"))
    for tree, gains in branches.select("tree", "explained").toLocalIterator():
        explained[tree] += gains
    explained /= np.maximum(explained.sum(axis=1, keepdims=True), np.finfo(float).tiny)
    importance = explained.sum(axis=0)
    return Forest(features, edges, (low, high), importance / (importance.sum() or 1.0), roots.tolist(), top,
                  branches.select("slot", "nodes"), depth)
