"""Boosted trees for many training sets and targets of the same table at once.

Cross-validation and one-against-rest classes fit the same settings again and again.  Here all these
models grow together: one pass over the rows finds the first two levels of the current tree of every model,
and one more each further level, so the number of Spark jobs depends on the settings only.  Rows stay in
cached parts; the tasks return sums per bin, or per pair of bins, never rows.

Trees see only the bins of a row, so rows with equal bins always have equal scores.  They form one cell:
a tree first adds up the rows that it draws by cell, and all further work is done once per cell.
"""

from __future__ import annotations

import math
import pickle
import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SMALL_PART, LARGE_PART = 15_000, 400_000
# After so many trees their scores are stored; until then each pass adds them up again, which costs less.
KEPT_TURNS = 10
# Features are counted together as long as their bins have at most this many combinations.
COMBINED = 256
# Sums of all parts up to this size go straight to the driver; larger ones are added up by tasks first.
DIRECT_BYTES = 128_000_000


@dataclass
class Binning:
    """Centre and scale of each feature, and the scaled values between which trees may split."""

    mean: np.ndarray
    scale: np.ndarray
    cuts: list[np.ndarray]

    def bins(self, x: np.ndarray) -> np.ndarray:
        """One row of bin numbers per feature."""
        scaled = ((x - self.mean) / self.scale).T
        return np.stack([np.searchsorted(c, v) for c, v in zip(self.cuts, scaled)]).astype(np.uint8)


@dataclass
class Tree:
    """A full tree in breadth-first order: rows with a bin above ``cut`` go right."""

    feature: list[int] = field(default_factory=list)
    cut: list[int] = field(default_factory=list)
    gain: list[float] = field(default_factory=list)
    values: np.ndarray | None = None

    def nodes(self, bins: np.ndarray) -> np.ndarray:
        """The node, from 0 in its level, that each row reaches below the splits found so far."""
        return _nodes(*_splits([self]), bins)[0]


def _splits(trees: Sequence[Tree]) -> tuple[np.ndarray, np.ndarray]:
    """Features and cuts of trees of equal depth, a row per tree."""
    return np.array([t.feature for t in trees], np.uint16), np.array([t.cut for t in trees], np.uint8)


def _nodes(feature: np.ndarray, cut: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """The nodes that the rows reach below the splits of each tree, a row per tree."""
    node, ways, first = np.zeros((len(feature), bins.shape[1]), np.uint8), [], 0
    while first < feature.shape[1]:
        level = slice(first, 2 * first + 1)
        right = bins[feature[:, level]] > cut[:, level, None]
        # Of all splits of the level, each row follows the one of its own node.
        for way in reversed(ways):
            right = np.where(way[:, None], right[:, 1::2], right[:, ::2])
        ways.append(right[:, 0])
        node = 2 * node + ways[-1]
        first = level.stop
    return node


@dataclass
class BoostedTrees:
    """The fitted trees of one target; a row's score is the sum of its leaves."""

    binning: Binning
    trees: list[Tree]

    def scores(self, bins: np.ndarray) -> np.ndarray:
        out = np.zeros(bins.shape[1])
        for t in self.trees:
            out += t.values[t.nodes(bins)]
        return out

    def importances(self) -> list[float]:
        """The gain of each feature's splits, summing to 1."""
        gains = np.zeros(len(self.binning.cuts))
        for t in self.trees:
            np.add.at(gains, t.feature, t.gain)
        return (gains / (gains.sum() or 1.0)).tolist()


def score(models: Sequence[BoostedTrees], features: Sequence[str]) -> Column:
    """The scores of a row under each model, as an array."""
    models = list(models)

    @F.pandas_udf("array<double>")
    def scored(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for columns in batches:
            x = np.column_stack([c.to_numpy(float) for c in columns])
            if np.isnan(x).any():
                raise ValueError("a row to score lacks a feature")
            known, out = {}, []
            for m in models:
                if id(m.binning) not in known:
                    known[id(m.binning)] = m.binning.bins(x)
                out.append(m.scores(known[id(m.binning)]))
            yield pd.Series(list(np.column_stack(out)))

    return scored(*[F.col(c).cast("double") for c in features])


def save(models: dict[str, BoostedTrees], spark: SparkSession, path: str) -> None:
    """Add named models to a folder, as one row per tree.  What was saved there before stays."""
    rows, saved = [], time.time_ns()
    for name, m in models.items():
        b = m.binning
        for i, t in enumerate(m.trees):
            rows.append((saved, name, i, b.mean.tolist(), b.scale.tolist(), [c.tolist() for c in b.cuts], t.feature, t.cut, t.gain, t.values.tolist()))
    spark.createDataFrame(rows, "saved long, name string, tree int, mean array<double>, scale array<double>, cuts array<array<double>>, "
                                "feature array<int>, cut array<int>, gain array<double>, leaves array<double>").coalesce(1).write.mode("append").parquet(path)


def load(spark: SparkSession, path: str) -> dict[str, BoostedTrees]:
    """The models saved last in a folder."""
    models, stored = {}, spark.read.parquet(path)
    last = stored.agg(F.max("saved")).first()[0]
    for r in stored.where(F.col("saved") == last).orderBy("name", "tree").collect():
        if r.name not in models:
            models[r.name] = BoostedTrees(Binning(np.array(r.mean), np.array(r.scale), [np.array(c) for c in r.cuts]), [])
        models[r.name].trees.append(Tree(r.feature, r.cut, r.gain, np.array(r.leaves)))
    return models


# ---------------------------------------------------------------- fitting

@dataclass
class Cells:
    """One training set in a part of the table, as cells of rows with equal bins (and classes).

    ``of_row`` names the cell of each row of the part; rows outside the set have the number after the last.
    ``drawn`` counts the rows of each cell that the current tree learns from, ``errors`` adds up their errors.
    """

    of_row: np.ndarray
    bins: np.ndarray
    codes: list[np.ndarray]
    classes: np.ndarray | None
    scores: np.ndarray
    drawn: np.ndarray | None = None
    errors: np.ndarray | None = None


@dataclass
class Part:
    """A part of the table: keys and labels of its rows, and the cells of every training set."""

    key: np.ndarray
    labels: np.ndarray | None
    sets: list[Cells]


def bin_features(df: DataFrame, features: Sequence[str], scaled: Sequence[str], training: Sequence[Column], max_bins: int) -> list[Binning]:
    """Scale and split candidates of every training set, from its own rows, in one pass."""
    shares = F.array(*[F.lit(i / max_bins) for i in range(max_bins)])
    used = F.filter(F.array(*[F.when(rows, F.lit(g)) for g, rows in enumerate(training)]), lambda g: g.isNotNull())
    members = df.select(F.explode(used).alias("_set"), *[F.col(f).cast("double").alias(f) for f in scaled])
    stats = [F.struct(F.avg(f), F.stddev_samp(f), F.percentile_approx(f, shares, 10_000)).alias(f) for f in scaled]
    found = {r["_set"]: r for r in members.groupBy("_set").agg(*stats).collect()}
    if len(found) < len(training) or any(r[f][0] is None for r in found.values() for f in scaled):
        raise ValueError("a training set has no rows")
    out = []
    for g in range(len(training)):
        own = [found[g][f] if f in scaled else (0.0, 1.0, [0.0]) for f in features]
        mean, scale = np.array([s[0] for s in own]), np.array([s[1] or 1.0 for s in own])
        out.append(Binning(mean, scale, [np.unique((np.array(s[2]) - m) / d) for s, m, d in zip(own, mean, scale)]))
    return out


def rows_of(df: DataFrame, key: str, features: Sequence[str], labels: Sequence[Column], training: Sequence[Column]) -> DataFrame:
    """Key, features, labels and training sets of every row, as arrays."""
    return df.select(F.col(key).cast("long").alias("key"), F.array(*[F.col(f).cast("double") for f in features]).alias("x"),
                     F.array(*[y.cast("double") for y in labels]).alias("y"), F.array(*training).alias("used"))


def matrices(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, ...] | None:
    """What ``rows_of`` gives as mixed keys and matrices (labels: a row per label); None without rows."""
    found = [b for b in batches if b.num_rows]
    if not found:
        return None
    t = pa.Table.from_batches(found)
    x, y, used = (np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in t[name].chunks]).reshape(t.num_rows, -1) for name in ("x", "y", "used"))
    return mixed(t["key"].to_numpy()), x, np.ascontiguousarray(y.T), used.astype(bool)


def mixed(ids: np.ndarray) -> np.ndarray:
    return ((ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype(np.uint32)


def uniform(key: np.ndarray, seed: int) -> np.ndarray:
    """A number in [0, 1) per row that depends only on its key and the seed."""
    h = key ^ np.uint32(seed * 0x9E3779B9 & 0xFFFFFFFF)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
        h = (h ^ (h >> np.uint32(shift))) * np.uint32(factor)
    return (h ^ (h >> np.uint32(16))) / 2.0 ** 32


def combined(sizes: Sequence[int]) -> list[list[int]]:
    """Groups of neighbouring features that are counted together."""
    out, room = [], 0
    for f, size in enumerate(sizes):
        if out and room * size <= COMBINED:
            out[-1].append(f)
            room *= size
        else:
            out.append([f])
            room = size
    return out


def _members(sizes: Sequence[int]) -> np.ndarray:
    """Which bins make up each combination of bins, a row per combination."""
    at = np.unravel_index(np.arange(math.prod(sizes)), sizes)
    return np.concatenate([np.eye(size)[bins] for size, bins in zip(sizes, at)], axis=1)


def pair_places(sizes: Sequence[int], starts: np.ndarray) -> np.ndarray:
    """Where ``_pair_sums`` puts the sum of every two bins; bins that no row can share have the last place, which stays 0."""
    places, end, groups = np.full((starts[-1], starts[-1]), -1), 0, combined(sizes)
    bins = [np.arange(starts[g[0]], starts[g[-1] + 1]) for g in groups]
    for i, late in enumerate(bins):
        for j, early in enumerate(bins[: i + 1]):
            alone = i == j and len(groups[i]) == 1
            rows, columns = (late, late) if alone else (np.repeat(late, len(early)), np.tile(early, len(late)))
            places[rows, columns] = places[columns, rows] = end + np.arange(len(rows))
            end += len(rows)
    return np.where(places < 0, end, places)


def _part(key: np.ndarray, x: np.ndarray, y: np.ndarray, used: np.ndarray, binnings: list[Binning], sizes: list[int], logistic: bool) -> Part:
    sets = []
    for g, binning in enumerate(binnings):
        mine = np.flatnonzero(used[:, g])
        bins = binning.bins(x[mine])
        codes = [np.ravel_multi_index(bins[group], [sizes[f] for f in group]) for group in combined(sizes)]
        cell = np.zeros(len(mine), np.int64)
        for code in [*codes, *(y[:, mine] > 0 if logistic else [])]:
            cell = pd.factorize(cell * (COMBINED + 1) + code)[0]
        first = np.zeros(cell.max(initial=-1) + 1, np.int64)
        first[cell] = np.arange(len(mine))
        of_row = np.full(len(key), len(first), np.int32)
        of_row[mine] = cell
        sets.append(Cells(of_row, np.ascontiguousarray(bins[:, first]), [c[first].astype(np.uint16) for c in codes], y[:, mine[first]] if logistic else None,
                          np.zeros((len(y), len(first)), np.float32)))
    return Part(key, None if logistic else y, sets)


def _advance(part: Part, turns: list[tuple[np.ndarray, ...]]) -> Part:
    """Add trees to the scores: for each turn the features, cuts and leaves of one tree per model."""
    k = len(part.sets[0].scores)
    for g, c in enumerate(part.sets):
        for feature, cut, leaves in turns:
            own = slice(g * k, g * k + k)
            for scores, values, node in zip(c.scores, leaves[own], _nodes(feature[own], cut[own], c.bins)):
                scores += values[node]
    return part


def _draw(part: Part, first: bool, seed: int, share: float) -> Part:
    """Draw rows and add up what the next tree learns from them: the labels at first, then the negative gradient of the loss."""
    rows = np.flatnonzero(uniform(part.key, seed) < share) if share < 1 else slice(None)
    labels = None if part.labels is None else part.labels[:, rows]
    for c in part.sets:
        n, of_row = c.bins.shape[1], c.of_row[rows]
        c.drawn = np.bincount(of_row, minlength=n + 1)[:n].astype(float)
        if labels is None:
            c.errors = c.drawn * (c.classes if first else 4.0 * c.classes / (1.0 + np.exp(np.minimum(2.0 * c.classes * c.scores, 700.0))))
        else:
            sums = np.stack([np.bincount(of_row, y, n + 1)[:n] for y in labels])
            c.errors = sums if first else 2.0 * (sums - c.drawn * c.scores)
    return part


def _pair_sums(part: Part, sizes: Sequence[int]) -> np.ndarray:
    """Rows drawn, and errors of each label, per training set and pair of bins."""
    out, groups = [], [[sizes[f] for f in group] for group in combined(sizes)]
    members = [_members(g) if len(g) > 1 else None for g in groups]
    for c in part.sets:
        values, found = [c.drawn, *c.errors], []
        for i, late in enumerate(groups):
            alone = np.stack([np.bincount(c.codes[i], v, math.prod(late)) for v in values])
            for j, early in enumerate(groups[:i]):
                shape = math.prod(late), math.prod(early)
                code = c.codes[i].astype(np.int64) * shape[1] + c.codes[j]
                table = np.stack([np.bincount(code, v, math.prod(shape)) for v in values]).reshape(-1, *shape)
                table = table if members[i] is None else members[i].T @ table
                found.append(table if members[j] is None else table @ members[j])
            found.append(alone if members[i] is None else (members[i].T * alone[:, None]) @ members[i])
        out.append(np.concatenate([*[f.reshape(len(values), -1) for f in found], np.zeros((len(values), 1))], axis=1))
    return np.stack(out)


def _sums(part: Part, feature: np.ndarray, cut: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Rows and errors per tree, node of the next level, and bin."""
    k, width, sizes = len(part.sets[0].scores), feature.shape[1] + 1, np.diff(starts).tolist()
    out = np.zeros((len(part.sets), k * width, 2, starts[-1]))
    for g, (own, c) in enumerate(zip(out, part.sets)):
        # The trees of all labels are counted together, as if their nodes stood side by side.
        node = _nodes(feature[g * k : g * k + k], cut[g * k : g * k + k], c.bins) + width * np.arange(k)[:, None]
        drawn, errors = np.tile(c.drawn, k), c.errors.ravel()
        for group, code in zip(combined(sizes), c.codes):
            shape = [k * width, *(sizes[f] for f in group)]
            at = (node * math.prod(shape[1:]) + code).ravel()
            for i, values in enumerate((drawn, errors)):
                found = np.bincount(at, values, math.prod(shape)).reshape(shape)
                for axis, f in enumerate(group, 1):
                    own[:, i, starts[f] : starts[f + 1]] = found.sum(axis=tuple(a for a in range(1, len(shape)) if a != axis))
    return out.reshape(-1, width, 2, starts[-1])


def add_level(sums: np.ndarray, trees: Sequence[Tree], starts: np.ndarray, min_leaf: int) -> np.ndarray:
    """Add the best split of every node of a level to each tree; returns the means below them, a row per tree."""
    n, s = (sums[:, :, i].reshape(-1, starts[-1]) for i in (0, 1))
    total_n, total = n[:, : starts[1]].sum(axis=1), s[:, : starts[1]].sum(axis=1)
    nodes, least = np.arange(len(n)), max(min_leaf, 1)
    best, feature, cut = np.zeros(len(n)), np.zeros(len(n), np.int64), np.full(len(n), 255)
    left_n, left = total_n.copy(), total.copy()
    margin = 1e-12 * total ** 2 / np.maximum(total_n, 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        for f, (a, b) in enumerate(zip(starts, starts[1:])):
            if b - a < 2:
                continue
            below_n, below = n[:, a:b].cumsum(axis=1)[:, :-1], s[:, a:b].cumsum(axis=1)[:, :-1]
            above_n, above = total_n[:, None] - below_n, total[:, None] - below
            gain = below ** 2 / below_n + above ** 2 / above_n - (total ** 2 / total_n)[:, None]
            gain = np.where((below_n >= least) & (above_n >= least), gain, 0.0)
            at = gain.argmax(axis=1)
            better = gain[nodes, at] > best + margin
            best[better], feature[better], cut[better] = gain[nodes, at][better], f, at[better]
            left_n[better], left[better] = below_n[nodes, at][better], below[nodes, at][better]
        mean = np.where(total_n > 0, total / total_n, 0.0)
        means = np.stack([np.where(left_n > 0, left / left_n, mean), np.where(total_n > left_n, (total - left) / (total_n - left_n), mean)], axis=1)
    for tree, *found in zip(trees, *(v.reshape(len(trees), -1).tolist() for v in (feature, cut, best))):
        for own, new in zip((tree.feature, tree.cut, tree.gain), found):
            own += new
    return means.reshape(len(trees), -1)


def add_first_levels(found: np.ndarray, trees: Sequence[Tree], starts: np.ndarray, places: np.ndarray, min_leaf: int, depth: int) -> np.ndarray:
    """Add the first level, and the second if ``depth`` allows, to each tree, from the sums of all pairs of bins."""
    labels = found.shape[1] - 1
    sums = np.stack([np.repeat(found[:, :1], labels, axis=1), found[:, 1:]], axis=2).reshape(len(trees), 2, -1)
    means = add_level(sums[:, :, places.diagonal()][:, None], trees, starts, min_leaf)
    if depth == 1:
        return means
    halves = np.zeros((len(trees), 2, 2, starts[-1]))
    for half, own, tree in zip(halves, sums, trees):
        f, below = tree.feature[0], tree.cut[0] + 1
        rows = own[:, places[starts[f] : starts[f + 1]]]
        half[0], half[1] = rows[:, :below].sum(axis=1), rows[:, below:].sum(axis=1)
    return add_level(halves, trees, starts, min_leaf)


def fit(df: DataFrame, key: str, features: Sequence[str], scaled: Sequence[str], labels: Sequence[Column], training: Sequence[Column],
        params: dict, seed: int, max_bins: int, logistic: bool = False) -> list[list[BoostedTrees]]:
    """Fit one model per training set (a condition on rows) and label; labels are -1 and 1 if ``logistic``.

    The first tree learns the labels, each later one the gradient of the loss, times the learning rate.
    """
    binnings = bin_features(df, features, scaled, training, max_bins)
    sizes = [max(len(b.cuts[f]) for b in binnings) + 1 for f in range(len(features))]
    starts = np.cumsum([0] + sizes)
    places = pair_places(sizes, starts)
    pair_bytes = 8 * (int(places.max()) + 1) * len(training) * (len(labels) + 1)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = matrices(batches)
        if rows:
            yield pa.RecordBatch.from_pydict({"part": pa.array([pickle.dumps(_part(*rows, binnings, sizes, logistic))], pa.binary())})

    n, cores = df.count(), df.sparkSession.sparkContext.defaultParallelism
    parts = max(1, min(math.ceil(n / SMALL_PART), cores * math.ceil(n / (LARGE_PART * cores))))
    # Similar rows come into the same part, where they share cells.
    packed = rows_of(df, key, features, labels, training).repartitionByRange(parts, "x", "key").mapInArrow(pack, "part binary").persist()
    state, kept, done = packed.rdd.map(lambda r: pickle.loads(r[0])), [], 0
    grown: list[list[Tree]] = [[] for _ in range(len(training) * len(labels))]
    # The tasks get plain arrays, which are much smaller than the trees.
    turns: list[tuple[np.ndarray, ...]] = []
    for turn in range(params["n_trees"]):
        if turn - done == KEPT_TURNS:
            state = state.map(partial(_advance, turns=turns[done:])).persist(StorageLevel.MEMORY_AND_DISK)
            kept, done = [*kept, state], turn
        trees = [Tree() for _ in grown]
        draw = partial(_draw, first=turn == 0, seed=seed + turn, share=params["subsample"])
        current = state.map(partial(_advance, turns=turns[done:])).map(draw)
        found = current.map(partial(_pair_sums, sizes=sizes)).treeReduce(np.add, 1 if parts * pair_bytes <= DIRECT_BYTES else 2)
        means = add_first_levels(found, trees, starts, places, params["min_leaf"], params["max_depth"])
        for _ in range(2, params["max_depth"]):
            feature, cut = _splits(trees)
            found = current.map(partial(_sums, feature=feature, cut=cut, starts=starts)).treeReduce(np.add, 1 if parts <= 64 else 2)
            means = add_level(found, trees, starts, params["min_leaf"])
        leaves = means * (params["learning_rate"] if turn else 1.0)
        turns.append((*_splits(trees), leaves))
        for own, tree, tree.values in zip(grown, trees, leaves):
            own.append(tree)
        while len(kept) > 1:
            kept.pop(0).unpersist()
    for old in (*kept, packed):
        old.unpersist()
    models = iter(grown)
    return [[BoostedTrees(b, next(models)) for _ in labels] for b in binnings]
