"""Fitted trees against exhaustive splits, and attributions against brute-force Shapley values."""

import itertools
import math
import tracemalloc

import numpy as np
import pytest

from wherewise import config as C
from wherewise.operators import models as MO
from wherewise.operators import trees as TR

SMALL = C.ModelSettings(rf_trees=12, rf_depth=4, gbt_rounds=15, gbt_depth=3)


@pytest.fixture(scope="module")
def fitted(spark):
    rng = np.random.default_rng(7)
    x = rng.uniform(0, 10, size=(200, 4)).round(1)
    y = 3 * x[:, 0] + (x[:, 1] > 5) * 10 + rng.normal(size=200)
    frame = spark.createDataFrame([(i, *map(float, r), float(t), i % 5 + 1) for i, (r, t) in enumerate(zip(x, y))],
                                  "site_id long, a double, b double, c double, d double, y_cafe double, fold int")
    table = TR.TrainingTable.read(frame, ["a", "b", "c", "d"], ["cafe"])
    return x, y, table, {m: TR.Ensemble.of(TR.fit_all(spark, table, m, [TR.ALL_ROWS], SMALL).collect())
                         for m in ("RandomForest", "GradientBoosting")}


def plain_tree(x, y, depth, least):
    """Predictions of a greedy tree that tries every split."""
    best = (1e-9, None)
    if depth:
        for f in range(x.shape[1]):
            for cut in np.unique(x[:, f])[:-1]:
                left = x[:, f] <= cut
                if least <= left.sum() <= len(y) - least:
                    gain = y.var() * len(y) - y[left].var() * left.sum() - y[~left].var() * (~left).sum()
                    best = max(best, (gain, (f, cut)), key=lambda b: b[0])
    if best[1] is None:
        return np.full(len(y), y.mean())
    left = x[:, best[1][0]] <= best[1][1]
    out = np.empty(len(y))
    out[left], out[~left] = plain_tree(x[left], y[left], depth - 1, least), plain_tree(x[~left], y[~left], depth - 1, least)
    return out


def test_tree_equals_exhaustive_search(fitted):
    x, _, table, _ = fitted
    nodes, leaf = TR.grow(table.bins, table.edges, table.targets["cafe"], np.ones(200), 4, 3)
    values = np.column_stack([np.concatenate([e, [np.inf]])[table.bins[:, i]] for i, e in enumerate(table.edges)])
    assert np.allclose(nodes["value"][leaf], plain_tree(values, table.targets["cafe"], 4, 3))
    assert all(nodes["cover"][nodes["feature"] < 0] >= 3) and nodes["cover"][0] == 200


def test_models_learn_and_boosting_shrinks_every_tree(fitted):
    x, y, _, models = fitted
    for model in models.values():
        assert np.abs(model.predict(x) - y).mean() < np.abs(y.mean() - y).mean() * 0.6
        assert sum(model.importances(4)[:2]) > 0.9
    boosted = models["GradientBoosting"]
    assert boosted.start == pytest.approx(y.mean())
    assert np.abs(boosted.nodes["value"]).max() <= 0.05 * np.abs(y - y.mean()).max()


def test_trees_grown_from_the_whole_table(spark, fitted, scratch_dir):
    """More sites than a task may hold: the same boosted trees, and a forest as good as the other one."""
    x, y, table, models = fitted
    x = np.round(x / 2)  # few enough values for both ways to try the same cuts
    frame = spark.createDataFrame([(i, *map(float, r), float(t), i % 5 + 1) for i, (r, t) in enumerate(zip(x, y))],
                                  "site_id long, a double, b double, c double, d double, y_cafe double, fold int")
    table = TR.TrainingTable.read(frame, ["a", "b", "c", "d"], ["cafe"])
    settings = C.ModelSettings(rf_trees=12, rf_depth=4, gbt_rounds=6, gbt_depth=3)
    for model in ("GradientBoosting", "RandomForest"):
        local = TR.fit_all(spark, table, model, [2, TR.ALL_ROWS], settings).collect()
        large = TR.fit_large(frame, ["a", "b", "c", "d"], ["cafe"], model, [2, TR.ALL_ROWS], settings, f"{scratch_dir}/{model}")
        assert large.columns == TR.fit_all(spark, table, model, [2], settings).columns
        large = large.collect()
        assert sorted((r["fold"], r["tree"]) for r in large) == sorted((r["fold"], r["tree"]) for r in local)
        for fold in (2, TR.ALL_ROWS):
            a, b = (TR.Ensemble.of([r for r in rows if r["fold"] == fold]) for rows in (local, large))
            if model == "GradientBoosting":
                assert np.allclose(a.predict(x), b.predict(x)) and np.allclose(a.importances(4), b.importances(4))
            else:
                error = [np.abs(m.predict(x) - y).mean() for m in (a, b)]
                assert abs(error[0] - error[1]) < 0.25 * error[0] and min(b.nodes["cover"]) >= 3
            assert np.all(b.nodes["cover"][b.roots] == (160 if fold else 200)) or model == "RandomForest"


@pytest.mark.parametrize("model", ["RandomForest", "GradientBoosting"])
def test_trees_grown_from_small_blocks(spark, fitted, scratch_dir, monkeypatch, model):
    """Blocks of few rows, nodes handed to tasks at 40 rows, and several saves give the same kinds of models."""
    monkeypatch.setattr(TR, "BLOCK_ROWS", 64)
    monkeypatch.setattr(TR, "TREES_AT_ONCE", 9)
    monkeypatch.setattr(TR, "ROUNDS_SAVED", 4)
    x, y, _, _ = fitted
    x = np.round(x / 2)
    frame = spark.createDataFrame([(i, *map(float, r), float(t), i % 5 + 1) for i, (r, t) in enumerate(zip(x, y))],
                                  "site_id long, a double, b double, c double, d double, y_cafe double, fold int")
    columns, folds = ["a", "b", "c", "d"], [2, TR.ALL_ROWS]
    settings = C.ModelSettings(rf_trees=12, rf_depth=5, gbt_rounds=10, gbt_depth=3)
    local = TR.fit_all(spark, TR.TrainingTable.read(frame, columns, ["cafe"]), model, folds, settings).collect()
    large = TR.fit_large(frame, columns, ["cafe"], model, folds, settings, f"{scratch_dir}/{model}", 40).collect()
    assert sorted((r["fold"], r["tree"]) for r in large) == sorted((r["fold"], r["tree"]) for r in local)
    for fold in folds:
        a, b = (TR.Ensemble.of([TR.compact(r) for r in rows if r["fold"] == fold]) for rows in (local, large))
        n, inner = b.nodes, b.nodes["feature"] >= 0
        assert np.allclose(n["cover"][inner], n["cover"][n["left"][inner]] + n["cover"][n["right"][inner]])
        assert min(n["cover"]) >= 3
        if model == "GradientBoosting":
            assert np.allclose(a.predict(x), b.predict(x)) and np.allclose(a.importances(4), b.importances(4))
        else:
            error = [np.abs(m.predict(x) - y).mean() for m in (a, b)]
            assert abs(error[0] - error[1]) < 0.25 * error[0]
    monkeypatch.setattr(TR, "grow_together", None)  # saved trees are not grown again
    again = TR.fit_large(frame, columns, ["cafe"], model, folds, settings, f"{scratch_dir}/{model}", 40)
    assert sorted(again.collect()) == sorted(large)


def test_one_type_at_full_settings(fitted):
    _, _, table, _ = fitted
    settings = C.ModelSettings()
    forest = [t for k in range(0, settings.rf_trees, TR.TREES_PER_TASK)
              for t in TR.fit_trees(table, "RandomForest", "cafe", 1, k, settings)]
    boosted = list(TR.fit_trees(table, "GradientBoosting", "cafe", 1, 0, settings))
    assert [t[0] for t in forest] == [t[0] for t in boosted] == list(range(200))


def test_models_are_read_in_little_memory(spark):
    """The nodes of 10 forests never lie side by side as Python lists."""
    size, forests = 2001, 10
    inner = "transform(sequence(1, {0}), i -> {1})"
    side = [inner.format(size, f"if(i <= {size // 2}, cast(2 * i - {k} as int), -1)") for k in (1, 0)]
    nodes = {"feature": inner.format(size, f"if(i <= {size // 2}, 0, -1)"), "left": side[0], "right": side[1]}
    other = inner.format(size, "cast(id / 7 + i AS double)")
    table = spark.range(0, 40 * forests, 1, 8).selectExpr(
        f"concat('type_', id % {forests}) AS business_type", "0 AS fold", "cast(id AS int) AS tree", "0.1D AS weight", "0D AS start",
        *(f"{nodes.get(k, other)} AS {k}" for k in TR.NODES))
    tracemalloc.start()
    found = dict(MO.tree_models("RandomForest", table, 0))
    peak = tracemalloc.get_traced_memory()[1] / 1e6
    tracemalloc.stop()
    assert len(found) == forests and all(len(m.trees.nodes["value"]) == 40 * size for m in found.values())
    assert peak < 110
