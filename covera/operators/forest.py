"""Predictions of a forest of fully grown regression trees.

A fully grown tree has about as many leaves as rows, so neither the driver nor one task holds the forest.
The upper levels of all trees come from sums over the rows; they cut each tree's rows into groups of
bounded size.  Each group then grows its part of the tree in one task, and predicts the rows that fall in it.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covera.operators.boosting import Tree, add_level, bin_features, matrices, mixed, rows_of, uniform

GROUP_ROWS, UPPER_LEVELS = 200_000, 7
SMALL_BLOCK, LARGE_BLOCK = 20_000, 200_000
# Chances of being drawn at most 0, 1, 2, ... times when as many rows are drawn as there are.
_DRAWS = np.cumsum([np.exp(-1.0) / f for f in (1, 1, 2, 6, 24, 120, 720, 5040)])


@dataclass
class Block:
    """Some training rows: mixed keys, bins per feature, and labels."""

    key: np.ndarray
    bins: np.ndarray
    labels: np.ndarray


def _weights(key: np.ndarray, seed: int) -> np.ndarray:
    """How often each row is drawn into the sample of one tree."""
    return np.searchsorted(_DRAWS, uniform(key, seed), side="right").astype(float)


def _sums(b: Block, trees: list[Tree], starts: np.ndarray, seed: int) -> np.ndarray:
    """Rows drawn and their labels per tree, node of the next level, and bin."""
    width = len(trees[0].feature) + 1
    out = np.zeros((len(trees), width, 2, starts[-1]))
    for k, tree in enumerate(trees):
        w, node = _weights(b.key, seed + k), tree.nodes(b.bins).astype(np.int64)
        for f, (a, z) in enumerate(zip(starts, starts[1:])):
            at = node * (z - a) + b.bins[f]
            out[k, :, 0, a:z] = np.bincount(at, w, width * (z - a)).reshape(width, -1)
            out[k, :, 1, a:z] = np.bincount(at, w * b.labels, width * (z - a)).reshape(width, -1)
    return out


def grow(x: np.ndarray, y: np.ndarray, w: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """Grow a tree on weighted rows until no split helps; returns the means of the leaves that ``asked`` rows reach.

    Rows hold one bin number per feature.  All nodes of a level are split at once.
    """
    out, rest = np.zeros(len(asked)), np.arange(len(asked))
    node, to = np.zeros(len(y), np.int64), np.zeros(len(asked), np.int64)
    while True:
        n = int(node.max()) + 1
        weight, total = np.bincount(node, w, n), np.bincount(node, w * y, n)
        spread = np.bincount(node, w * (y - (total / weight)[node]) ** 2, n)
        best, feature, cut = 1e-9 * (spread + total ** 2 / weight * 1e-3), np.full(n, -1), np.zeros(n, np.int64)
        before_w, before = weight.cumsum() - weight, total.cumsum() - total
        for f in range(x.shape[1]):
            code = node * 256 + x[:, f]
            order = np.argsort(code, kind="stable")
            code = code[order]
            end = np.flatnonzero(code[1:] != code[:-1])
            at = code[end] >> 8
            end, at = end[at == code[end + 1] >> 8], at[at == code[end + 1] >> 8]
            if not len(end):
                continue
            left_w, left = w[order].cumsum()[end] - before_w[at], (w * y)[order].cumsum()[end] - before[at]
            gain = left ** 2 / left_w + (total[at] - left) ** 2 / (weight[at] - left_w) - total[at] ** 2 / weight[at]
            first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
            most = np.maximum.reduceat(gain, first)
            top = np.flatnonzero(gain == np.repeat(most, np.diff(np.r_[first, len(at)])))[::-1]
            better = top[gain[top] > best[at[top]]]
            best[at[better]], feature[at[better]], cut[at[better]] = gain[better], f, code[end[better]] & 255
        split = feature >= 0
        done = ~split[to]
        out[rest[done]] = (total / weight)[to[done]]
        rest, to = rest[~done], to[~done]
        if not len(rest):
            return out
        # Only nodes that asked rows have reached are followed.
        wanted = split & (np.bincount(to, minlength=n) > 0)
        number = np.cumsum(wanted) - 1
        keep = wanted[node]
        x, y, w, node = x[keep], y[keep], w[keep], node[keep]
        node = 2 * number[node] + (x[np.arange(len(x)), feature[node]] > cut[node])
        to = 2 * number[to] + (asked[rest, feature[to]] > cut[to])


def predict(df: DataFrame, key: str, features: Sequence[str], scaled: Sequence[str], label: str, training: Column, n_trees: int, seed: int,
            max_bins: int) -> DataFrame:
    """Label and ``prediction``, the mean over all trees, of every row that is not a training row."""
    binning, = bin_features(df, features, scaled, [training], max_bins)
    starts = np.cumsum([0] + [len(c) + 1 for c in binning.cuts])
    rows = rows_of(df, key, features, [F.col(label)], [training])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = matrices(batches)
        if found:
            ids, x, (y,), used = found
            mine = np.flatnonzero(used[:, 0])
            yield pa.RecordBatch.from_pydict({"block": pa.array([pickle.dumps(Block(ids[mine], binning.bins(x[mine]), y[mine]))], pa.large_binary())})

    n, cores = df.count(), df.sparkSession.sparkContext.defaultParallelism
    parts = max(1, min(math.ceil(n / SMALL_BLOCK), cores * math.ceil(n / (LARGE_BLOCK * cores))))
    blocks = rows.repartition(parts, "key").mapInArrow(pack, "block binary").rdd.map(lambda r: pickle.loads(r[0])).persist()
    trees = [Tree() for _ in range(n_trees)]
    for _ in range(UPPER_LEVELS):
        found = blocks.map(partial(_sums, trees=trees, starts=starts, seed=seed)).treeReduce(np.add, 2)
        if found[:, :, 0, : starts[1]].sum(axis=2).max() <= GROUP_ROWS:
            break
        add_level(found, trees, starts, 1)
    blocks.unpersist()

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per tree that drew it or has to predict it, with the part of the tree where it falls."""
        for b in batches:
            if not b.num_rows:
                continue
            ids, used, y = mixed(b["key"].to_numpy()), b["used"].to_numpy(zero_copy_only=False), b["y"].to_numpy()
            bins = binning.bins(b["x"].flatten().to_numpy().reshape(b.num_rows, -1))
            packed = np.ascontiguousarray(bins.T)
            for k, tree in enumerate(trees):
                w = np.where(used, _weights(ids, seed + k), 0.0)
                rows = np.flatnonzero((w > 0) | ~used)
                yield pa.RecordBatch.from_pydict({
                    "tree": np.full(len(rows), k, np.int32), "part": tree.nodes(bins)[rows].astype(np.int32), "key": b["key"].take(pa.array(rows)),
                    "bins": pa.array([r.tobytes() for r in packed[rows]], pa.binary()), "y": y[rows], "w": w[rows]})

    def finish(t: pa.Table) -> pa.Table:
        x = np.frombuffer(b"".join(t["bins"].to_pylist()), np.uint8).reshape(t.num_rows, -1)
        y, w = t["y"].to_numpy(), t["w"].to_numpy()
        asked = np.flatnonzero(w == 0)
        found = grow(x[w > 0], y[w > 0], w[w > 0], x[asked]) if len(asked) else np.zeros(0)
        return pa.table({"key": t["key"].take(pa.array(asked)), "bins": t["bins"].take(pa.array(asked)), "y": y[asked], "p": found})

    rows = df.select(F.col(key).cast("long").alias("key"), F.array(*[F.col(f).cast("double") for f in features]).alias("x"), F.col(label).cast("double").alias("y"), training.alias("used"))
    parts = rows.repartition("key").mapInArrow(deal, "tree int, part int, key long, bins binary, y double, w double")
    leaves = parts.groupBy("tree", "part").applyInArrow(finish, "key long, bins binary, y double, p double")
    means = leaves.groupBy("key", "bins", "y").agg(F.avg("p").alias("prediction"), (F.count("*") / n_trees).cast("int").alias("copies"))
    return means.select(F.col("y").alias(label), F.explode(F.expr("array_repeat(prediction, copies)")).alias("prediction"))
