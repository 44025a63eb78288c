"""Regression forests and boosted trees, many of them fitted side by side.

Every model is fitted on all sites of its folds. Up to ``LOCAL_ROWS`` sites, a
task fits one boosted model, or a share of one forest's trees, for one business
type and one validation fold, and all tasks read the same training table from a
broadcast (``fit_all``). With more sites the table stays in blocks, and the trees
of many models grow together from histograms summed over all blocks; no task or
driver sees the whole table (``fit_large``).

Trees grow level by level from histograms of the binned features. Fitted trees
are rows of a table, one per tree, with its nodes as arrays; node 0 is the root
and a leaf has feature -1. A row goes left if its value is at most the threshold.
"""

from __future__ import annotations

import math
import operator
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C
from ..sources.store import checkpoint_dir, path_exists

LOCAL_ROWS = 200_000
BINS = 128
TREES_PER_TASK = 25
BLOCK_ROWS = 50_000
TREES_AT_ONCE = 100  # trees of forests that grow together from blocks
ROUNDS_SAVED = 20  # boosting rounds between two saves
ALL_ROWS = 0  # the fold number of models fitted on every site
NODES = {"feature": "int", "threshold": "double", "left": "int", "right": "int", "value": "double", "cover": "double",
         "gain": "double"}
TREES = ("business_type string, fold int, tree int, weight double, start double, "
         + ", ".join(f"`{k}` array<{v}>" for k, v in NODES.items()))


@dataclass
class TrainingTable:
    bins: np.ndarray
    edges: list[np.ndarray]
    targets: dict[str, np.ndarray]
    folds: np.ndarray

    @classmethod
    def read(cls, frame: DataFrame, features, types) -> TrainingTable:
        """From a frame of at most ``LOCAL_ROWS`` rows with the features, ``fold`` and one ``y_`` column per type."""
        some = frame.orderBy(F.xxhash64("site_id"), "site_id").toPandas()
        edges, bins = [], np.zeros((len(some), len(features)), np.int64)
        for i, c in enumerate(features):
            x = some[c].to_numpy(np.float64)
            values = np.unique(x)
            cuts = (values[1:] + values[:-1]) / 2
            if len(cuts) >= BINS:
                cuts = np.unique(np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1]))
            edges.append(cuts)
            bins[:, i] = np.searchsorted(cuts, x, "left")
        return cls(bins.astype(np.uint8), edges, {t: some[f"y_{t}"].to_numpy(np.float64) for t in types},
                   some["fold"].to_numpy(np.int64))


def histograms(bins: np.ndarray, place: np.ndarray, target: np.ndarray, weight: np.ndarray, nodes: int, size: int) -> np.ndarray:
    """Weights and weighted targets of rows, summed by open node, feature and bin."""
    p = bins.shape[1]
    if len(bins) < 10_000:  # so few that one call for all features is faster
        cells = (place[:, None] * (p * size) + np.arange(p) * size + bins).ravel()
        return np.stack([np.bincount(cells, np.repeat(v, p), nodes * p * size).reshape(nodes, p, size)
                         for v in (weight, weight * target)])
    out, weighted = np.empty((2, nodes, p, size)), weight * target
    for f in range(p):
        cell = place * size + bins[:, f]
        for sums, values in zip(out, (weight, weighted)):
            sums[:, f] = np.bincount(cell, values, nodes * size).reshape(nodes, size)
    return out


@dataclass
class Splits:
    """The best split of each open node; its sides are (weight, weighted target)."""

    gain: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    right: np.ndarray

    @classmethod
    def best(cls, sums: np.ndarray, least: int) -> Splits:
        """From histograms, which are summed up in place."""
        count, total = np.cumsum(sums, axis=3, out=sums)
        all_w, all_t = count[:, :1, -1:], total[:, :1, -1:]
        lw, lt = count[:, :, :-1], total[:, :, :-1]
        rw, rt = all_w - lw, all_t - lt
        fits = (lw >= least) & (rw >= least)
        gain = np.where(fits, lt ** 2 / np.maximum(lw, 1) + rt ** 2 / np.maximum(rw, 1) - all_t ** 2 / all_w, -1.0)
        flat = gain.reshape(len(gain), -1).argmax(axis=1)
        at = np.arange(len(gain)), *np.divmod(flat, gain.shape[2])
        return cls(gain[at], *at[1:], np.column_stack([lw[at], lt[at]]), np.column_stack([rw[at], rt[at]]))


class Tree:
    """A growing tree; ``open`` are the nodes that may still be split."""

    def __init__(self, weight: float, total: float):
        self.nodes: dict[str, list] = {k: [] for k in NODES}
        self.open = [0]
        self._add(weight, total)

    def _add(self, weight: float, total: float) -> None:
        for k, v in zip(NODES, (-1, 0.0, -1, -1, total / weight, weight, 0.0)):
            self.nodes[k].append(v)

    def split(self, found: Splits, edges: list[np.ndarray]) -> np.ndarray:
        """Split the open nodes that gain by it, and open their children. Returns each one's left child or -1."""
        child = np.full(len(self.open), -1)
        for i in np.flatnonzero(found.gain > 1e-9):
            child[i] = len(self.nodes["value"])
            f = int(found.feature[i])
            for name, v in (("feature", f), ("threshold", float(edges[f][found.cut[i]])), ("left", int(child[i])),
                            ("right", int(child[i]) + 1), ("gain", float(found.gain[i]))):
                self.nodes[name][self.open[i]] = v
            self._add(*found.left[i])
            self._add(*found.right[i])
        self.open = [int(c) + side for c in child[child >= 0] for side in (0, 1)]
        return child


def grow(bins: np.ndarray, edges: list[np.ndarray], target: np.ndarray, weight: np.ndarray, depth: int,
         least: int) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """One least-squares tree whose leaves weigh at least ``least``, and the leaf of every row."""
    size = max((len(e) for e in edges), default=0) + 1
    tree = Tree(weight.sum(), (weight * target).sum())
    place, leaf, rows = np.zeros(len(bins), np.int64), np.zeros(len(bins), np.int64), np.arange(len(bins))
    for _ in range(depth if size > 1 else 0):
        if not tree.open:
            break
        found = Splits.best(histograms(bins[rows], place, target[rows], weight[rows], len(tree.open), size), least)
        child = tree.split(found, edges)
        on = child[place] >= 0
        rows, place = rows[on], place[on]
        right = bins[rows, found.feature[place]] > found.cut[place]
        leaf[rows] = child[place] + right
        place = 2 * (np.cumsum(child >= 0) - 1)[place] + right
    return {k: np.array(v) for k, v in tree.nodes.items()}, leaf


def fit_trees(table: TrainingTable, model: str, business_type: str, fold: int, first: int, s: C.ModelSettings):
    """Trees of one task as (tree number, weight, start value, nodes)."""
    train = table.folds != fold
    bins, y = table.bins[train], table.targets[business_type][train]
    if model == "GradientBoosting":
        start = float(y.mean())
        fitted = np.full(len(y), start)
        for k in range(s.gbt_rounds):
            nodes, leaf = grow(bins, table.edges, y - fitted, np.ones(len(y)), s.gbt_depth, s.gbt_min_leaf)
            fitted += s.gbt_rate * nodes["value"][leaf]
            yield k, s.gbt_rate, 0.0 if k else start, nodes
        return
    for k in range(first, min(first + TREES_PER_TASK, s.rf_trees)):
        random = np.random.default_rng([s.seed, k])
        weight = np.bincount(random.integers(0, len(y), len(y)), minlength=len(y)).astype(np.float64)
        drawn = weight > 0
        nodes, _ = grow(bins[drawn], table.edges, y[drawn], weight[drawn], s.rf_depth, s.rf_min_leaf)
        yield k, 1.0 / s.rf_trees, 0.0, nodes


def fit_all(spark: SparkSession, table: TrainingTable, model: str, folds: list[int], s: C.ModelSettings) -> DataFrame:
    """The trees of a model for every business type and fold, one task per boosted model or share of a forest."""
    shared = spark.sparkContext.broadcast(table)
    steps = range(0, s.rf_trees, TREES_PER_TASK) if model == "RandomForest" else [0]
    jobs = [(t, f, k) for t in table.targets for f in folds for k in steps]

    def fit(batches):
        for b in batches:
            for business_type, fold, first in zip(*(b.column(i).to_pylist() for i in range(3))):
                for tree, weight, start, nodes in fit_trees(shared.value, model, business_type, fold, first, s):
                    kinds = {"int": pa.int32(), "double": pa.float64()}
                    yield pa.record_batch(
                        [pa.array([business_type]), pa.array([fold], pa.int32()), pa.array([tree], pa.int32()),
                         pa.array([weight]), pa.array([start]),
                         *(pa.array([nodes[k].tolist()], pa.list_(kinds[v])) for k, v in NODES.items())],
                        ["business_type", "fold", "tree", "weight", "start", *NODES])

    tasks = spark.createDataFrame(jobs, "business_type string, fold int, first int")
    return tasks.repartitionByRange(len(jobs), "business_type", "fold", "first").mapInArrow(fit, TREES)


@dataclass
class Block:
    """Some rows of a training table; targets by business type, or what boosting has left of them by type and fold."""

    number: int
    bins: np.ndarray
    folds: np.ndarray
    targets: dict


def cut_points(frame: DataFrame, features) -> list[np.ndarray]:
    """Where each feature may be split: between all its values, or at quantiles if they are many."""
    edges = {}
    for c in features:
        values = np.sort([r[0] for r in frame.select(c).distinct().limit(BINS + 1).collect()])
        if len(values) <= BINS:
            edges[c] = (values[1:] + values[:-1]) / 2
    many = [c for c in features if c not in edges]
    steps = np.linspace(0, 1, BINS + 1)[1:-1].tolist()
    found = frame.approxQuantile(many, steps, 0.1 / BINS) if many else []
    return [np.unique((edges | dict(zip(many, found)))[c]) for c in features]


def table_blocks(frame: DataFrame, features, types, edges: list[np.ndarray]) -> RDD:
    """The binned training table in blocks that are the same whenever they are computed."""
    p = len(features)

    def pack(index, rows):
        for k in range(1_000_000):
            some = np.array(list(islice(rows, BLOCK_ROWS)), np.float64)
            if not len(some):
                return
            bins = np.column_stack([np.searchsorted(e, some[:, i], "left") for i, e in enumerate(edges)]).astype(np.uint8)
            yield Block(index * 1_000_000 + k, np.asfortranarray(bins), some[:, p].astype(np.int64),
                        {t: some[:, p + 1 + i].copy() for i, t in enumerate(types)})

    columns = [*features, "fold", *(f"y_{t}" for t in types)]
    parts = max(1, math.ceil(frame.count() / BLOCK_ROWS))
    return (frame.repartition(parts, "site_id").sortWithinPartitions("site_id", *columns).select(*columns)
            .rdd.mapPartitionsWithIndex(pack))


def leaf_of(nodes: dict, edges: list[np.ndarray], bins: np.ndarray) -> np.ndarray:
    """The node in which each binned row ends."""
    feature, left = np.asarray(nodes["feature"]), np.asarray(nodes["left"])
    cut = np.array([np.searchsorted(edges[f], t) if f >= 0 else 0 for f, t in zip(feature, nodes["threshold"])])
    leaf, rows = np.zeros(len(bins), np.int64), np.arange(len(bins))
    right = np.asarray(nodes["right"])
    while len(rows := rows[feature[leaf[rows]] >= 0]):
        at = leaf[rows]
        leaf[rows] = np.where(bins[rows, feature[at]] > cut[at], right[at], left[at])
    return leaf


def grow_together(blocks: RDD, jobs: list[tuple], draw, edges: list[np.ndarray], depth: int, least: int,
                  enough: int = 0) -> tuple[list[Tree], dict[tuple[int, int], int]]:
    """One tree per job, grown level by level from histograms summed over all blocks.

    ``draw(block, job)`` gives targets and weights of a block's rows. Nodes that
    weigh at most ``enough`` are left as they are; they are returned by job and
    node with the depth that they may still grow.
    """
    size = max((len(e) for e in edges), default=0) + 1
    trees: list = [None] * len(jobs)
    left: dict[tuple[int, int], int] = {}
    for level in range(depth):
        growing = [(j, t.nodes if t else None, t.open if t else [0]) for j, t in enumerate(trees) if not t or t.open]
        if not growing:
            break
        shared = blocks.context.broadcast(growing)

        def add_up(part):
            for block in part:
                for j, nodes, opened in shared.value:
                    target, weight = draw(block, jobs[j])
                    place = np.zeros(len(weight), np.int64)
                    if nodes:
                        order = np.full(len(nodes["value"]), -1)
                        order[opened] = np.arange(len(opened))
                        place = order[leaf_of(nodes, edges, block.bins)]
                    on = (place >= 0) & (weight > 0)
                    yield j, histograms(block.bins[on], place[on], target[on], weight[on], len(opened), size)

        def choose(sums):
            return sums[:, 0, 0].sum(axis=1), Splits.best(sums, least) if size > 1 else None

        tasks = min(len(growing), blocks.context.defaultParallelism)
        for j, (total, found) in blocks.mapPartitions(add_up).reduceByKey(operator.iadd, tasks).mapValues(choose).collect():
            tree = trees[j] = trees[j] or Tree(*total)
            if found is None:
                tree.open = []
                continue
            tree.split(found, edges)
            small = {n for n in tree.open if tree.nodes["cover"][n] <= enough}
            left |= {(j, n): depth - level - 1 for n in small if level + 1 < depth}
            tree.open = [n for n in tree.open if n not in small]
        shared.unpersist()
    return trees, left


def graft(nodes: dict, grown: list[tuple[int, dict]]) -> dict[str, np.ndarray]:
    """A tree with some of its leaves replaced by the trees grown from them."""
    parts, size = {k: [np.array(v)] for k, v in nodes.items()}, len(nodes["value"])
    for leaf, own in sorted(grown, key=lambda g: g[0]):
        inner = own["feature"] >= 0
        own = own | {side: np.where(inner, own[side] + size - 1, -1) for side in ("left", "right")}
        for k, v in own.items():
            parts[k][0][leaf] = v[0]
            parts[k].append(v[1:])
        size += len(inner) - 1
    return {k: np.concatenate(v) for k, v in parts.items()}


def tree_row(job: tuple, weight: float, start: float, nodes: dict) -> tuple:
    return (*job, weight, start, *(np.asarray(nodes[k]).tolist() for k in NODES))


def grow_forests(spark: SparkSession, blocks: RDD, jobs: list[tuple], edges: list[np.ndarray], s: C.ModelSettings,
                 enough: int) -> DataFrame:
    """Trees of forests: the top of each from histograms, and every part of at most ``enough`` rows by one task."""
    def draw(block, job):
        business_type, fold, tree = job
        drawn = np.random.default_rng([s.seed, tree, block.number]).poisson(1.0, len(block.folds))
        return block.targets[business_type], drawn * (block.folds != fold).astype(np.float64)

    trees, left = grow_together(blocks, jobs, draw, edges, s.rf_depth, s.rf_min_leaf, enough)
    tops = blocks.context.broadcast([t.nodes for t in trees])

    def deal(part):
        for block in part:
            for j, job in enumerate(jobs):
                target, weight = draw(block, job)
                leaf = np.where(weight > 0, leaf_of(tops.value[j], edges, block.bins), -1)
                for node in np.unique(leaf):
                    if (j, node) in left:
                        on = leaf == node
                        yield (j, int(node)), (block.number, block.bins[on], target[on], weight[on])

    def finish(part):
        for (j, node), rows in part:
            bins, target, weight = (np.concatenate(c) for c in list(zip(*sorted(rows, key=lambda r: r[0])))[1:])
            yield j, (node, grow(bins, edges, target, weight, left[j, node], s.rf_min_leaf)[0])

    def whole(found):
        j, grown = found
        return tree_row(jobs[j], 1.0 / s.rf_trees, 0.0, graft(tops.value[j], [g for g in grown if g]))

    tasks = max(blocks.getNumPartitions(), blocks.context.defaultParallelism)
    grown = blocks.mapPartitions(deal).groupByKey(max(1, min(len(left), 4 * tasks))).mapPartitions(finish)
    bare = blocks.context.parallelize([(j, None) for j in range(len(jobs))], 1)
    return spark.createDataFrame(grown.union(bare).groupByKey(tasks).map(whole), TREES, verifySchema=False)


def lower(blocks: RDD, trees: list[tuple[tuple, dict]], edges: list[np.ndarray], rate: float) -> RDD:
    """Take from the targets what the trees, given with type and fold, explain of them."""
    shared = blocks.context.broadcast(trees)

    def take(block):
        targets = dict(block.targets)
        for key, nodes in shared.value:
            targets[key] = targets[key] - rate * np.asarray(nodes["value"])[leaf_of(nodes, edges, block.bins)]
        return replace(block, targets=targets)
    return blocks.map(take)


def boost(spark: SparkSession, blocks: RDD, starts: dict[tuple, float], edges: list[np.ndarray], s: C.ModelSettings,
          folder: str) -> list[str]:
    """Boosted trees of every type and fold side by side, saved every ``ROUNDS_SAVED`` rounds. Returns the saved tables."""
    keys, paths = list(starts), []

    def draw(block, job):
        return block.targets[job[:2]], (block.folds != job[1]).astype(np.float64)

    saved = blocks.map(lambda b: replace(b, targets={k: b.targets[k[0]] - start for k, start in starts.items()}))
    saved.persist(StorageLevel.MEMORY_AND_DISK)
    for first in range(0, s.gbt_rounds, ROUNDS_SAVED):
        paths.append(f"{folder}/rounds_from_{first}")
        if not path_exists(spark, f"{paths[-1]}/_SUCCESS"):
            rows, now = [], saved
            for k in range(first, min(first + ROUNDS_SAVED, s.gbt_rounds)):
                trees, _ = grow_together(now, [(*key, k) for key in keys], draw, edges, s.gbt_depth, s.gbt_min_leaf)
                rows += [tree_row((*key, k), s.gbt_rate, 0.0 if k else starts[key], t.nodes) for key, t in zip(keys, trees)]
                before, now = now, lower(now, [(key, t.nodes) for key, t in zip(keys, trees)], edges, s.gbt_rate)
                now.persist(StorageLevel.MEMORY_AND_DISK).count()
                if before is not saved:
                    before.unpersist()
            now.unpersist()
            spark.createDataFrame(rows, TREES).coalesce(1).write.mode("overwrite").parquet(paths[-1])
        if first + ROUNDS_SAVED < s.gbt_rounds:
            done = spark.read.parquet(paths[-1]).orderBy("tree").collect()
            before, saved = saved, lower(saved, [((r["business_type"], r["fold"]), r.asDict()) for r in done], edges, s.gbt_rate)
            saved.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
            saved.count()
            before.unpersist()
    saved.unpersist()
    return paths


def fit_large(frame: DataFrame, features, types, model: str, folds: list[int], s: C.ModelSettings, folder: str,
              enough: int = LOCAL_ROWS) -> DataFrame:
    """The same kinds of models as ``fit_all``, from a table that stays in blocks.

    Trees are saved under ``folder`` as they are finished, and those that are
    there are not grown again. A task holds a block, or at most ``enough`` drawn
    rows of one node.
    """
    spark = frame.sparkSession
    checkpoint_dir(spark)
    edges = cut_points(frame, features)
    blocks = table_blocks(frame, features, types, edges).persist(StorageLevel.MEMORY_AND_DISK)
    if model == "GradientBoosting":
        sums = frame.groupBy("fold").agg(F.count("*").alias("n"), *[F.sum(f"y_{t}").alias(t) for t in types]).collect()
        starts = {(t, f): sum(r[t] for r in sums if r["fold"] != f) / sum(r["n"] for r in sums if r["fold"] != f)
                  for t in types for f in folds}
        paths = boost(spark, blocks, starts, edges, s, folder)
    else:
        jobs, paths = [(t, f, k) for t in types for f in folds for k in range(s.rf_trees)], []
        for first in range(0, len(jobs), TREES_AT_ONCE):
            paths.append(f"{folder}/trees_from_{first}")
            if not path_exists(spark, f"{paths[-1]}/_SUCCESS"):
                grow_forests(spark, blocks, jobs[first:first + TREES_AT_ONCE], edges, s, enough).write.mode(
                    "overwrite").parquet(paths[-1])
    blocks.unpersist()
    return spark.read.parquet(*paths)


def compact(row) -> dict:
    """A row of the table of trees with its nodes in typed arrays, a tenth of the size of lists."""
    kinds = {"int": np.int32, "double": np.float64}
    return row.asDict() | {k: np.array(row[k], kinds[v]) for k, v in NODES.items()}


@dataclass
class Ensemble:
    """Trees of one model laid end to end; leaf values already carry the trees' weights."""

    start: float
    roots: np.ndarray
    nodes: dict[str, np.ndarray]

    @classmethod
    def of(cls, rows) -> Ensemble:
        rows = sorted(rows, key=lambda r: r["tree"])
        sizes = np.array([len(r["value"]) for r in rows])
        roots = np.cumsum(sizes) - sizes
        nodes = {k: np.concatenate([np.asarray(r[k]) for r in rows]) for k in NODES}
        shift = np.repeat(roots.astype(np.int32), sizes)
        for side in ("left", "right"):
            nodes[side] = np.where(nodes["feature"] < 0, -1, nodes[side] + shift)
        nodes["value"] = nodes["value"] * np.repeat([r["weight"] for r in rows], sizes)
        return cls(float(sum(r["start"] for r in rows)), roots, nodes)

    def predict(self, x: np.ndarray) -> np.ndarray:
        out, n = np.empty(len(x)), self.nodes
        for first in range(0, len(x), 1000):
            part = x[first:first + 1000]
            at = np.broadcast_to(self.roots, (len(part), len(self.roots))).copy()
            while True:
                feature = n["feature"][at]
                inner = feature >= 0
                if not inner.any():
                    break
                left = np.take_along_axis(part, np.maximum(feature, 0), axis=1) <= n["threshold"][at]
                at = np.where(inner, np.where(left, n["left"][at], n["right"][at]), at)
            out[first:first + 1000] = self.start + n["value"][at].sum(axis=1)
        return out

    def importances(self, features: int) -> list[float]:
        """Share of each feature in the error that the splits remove, averaged over trees."""
        n, total = self.nodes, np.zeros(features)
        for a, z in zip(self.roots, [*self.roots[1:], len(n["value"])]):
            inner = n["feature"][a:z] >= 0
            own = np.bincount(n["feature"][a:z][inner], n["gain"][a:z][inner], features)
            total += own / own.sum() if own.sum() else 0
        return (total / total.sum() if total.sum() else total).tolist()
