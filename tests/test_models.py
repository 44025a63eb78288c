"""Folds, baseline, ridge and model selection against known values and NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from wherewise import config as C
from wherewise.operators import models as MO


def one_by_one(sizes, folds=5):
    """Fold of each zone: largest first, ties by zone descending and null last, into the lightest fold."""
    loads, out = [0] * folds, {}
    named = sorted((z for z in sizes if z is not None), reverse=True)
    for zone in sorted([*named, *[z for z in sizes if z is None]], key=lambda z: -sizes[z]):
        fold = loads.index(min(loads))
        loads[fold] += sizes[zone]
        out[zone] = fold + 1
    return out


def folds_of(spark, sizes):
    rows = [(i, z) for i, z in enumerate(z for z, n in sizes.items() for _ in range(n))]
    got = MO.assign_folds(spark.createDataFrame(rows, "site_id long, zone string"), 5)
    assert got.count() == len(rows)
    return {r["zone"]: r["fold"] for r in got.select("zone", "fold").distinct().collect()}


def test_folds_of_known_sizes(spark):
    sizes = {"a": 30, "b": 25, "c": 22, "d": 20, "e": 20, "f": 20}
    folds = folds_of(spark, sizes)
    assert [sum(n for z, n in sizes.items() if folds[z] == f) for f in range(1, 6)] == [30, 25, 22, 40, 20]


def test_folds_need_enough_zones(spark):
    with pytest.raises(ValueError):
        folds_of(spark, {"a": 3, "b": 2})


@pytest.mark.parametrize("seed", range(3))
def test_folds_equal_placing_zones_one_by_one(spark, seed):
    rng = np.random.default_rng(seed)
    sizes = {f"z{i}": int(n) for i, n in enumerate(rng.choice([1, 1, 1, 2, 3, 5, 40, 90], 120))} | {None: 2, "big": 300 * seed + 1}
    assert folds_of(spark, sizes) == one_by_one(sizes)


def test_turns_of_equal_zones_for_many_sizes():
    rng = np.random.default_rng(9)
    for _ in range(300):
        loads, plain, sizes = [0] * 5, [0] * 5, sorted(set(rng.integers(1, 60, 6).tolist()), reverse=True)
        for size in sizes:
            count = int(rng.integers(1, 40))
            turns = MO.equal_zones(loads, size, count)
            assert len(turns) <= 5
            for k in range(count):
                first, folds = [t for t in turns if t[0] <= k][-1]
                fold = plain.index(min(plain))
                assert folds[(k - first) % len(folds)] == fold + 1
                plain[fold] += size
            assert loads == plain


def _frame(spark, n=60, seed=3):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        x = rng.normal(size=len(MO.FEATURES)) * 3 + 10
        x[11] = x[10] * 0.005  # rent is a fixed multiple of the rate: collinear on purpose
        x[5] = 62.3  # a constant feature
        ys = [float(v) for v in rng.uniform(0, 100, size=len(C.BUSINESS_TYPES))]
        rows.append((i, f"z{i % 7}", *[float(v) for v in x], *ys))
    cols = ["site_id long", "zone string"] + [f"{c} double" for c in MO.FEATURES] + [f"y_{bt} double" for bt in C.BUSINESS_TYPES]
    return spark.createDataFrame(rows, ", ".join(cols)), rows


def test_ridge_matches_closed_form(spark):
    df, rows = _frame(spark)
    sums = MO.fold_sums(df.withColumn("fold", F.lit(1)))
    fits = MO.ridge_solve(sums[1], 10.0)
    x = np.array([r[2:2 + len(MO.FEATURES)] for r in rows])
    mu, sd = x.mean(0), x.std(0)
    z = np.where(sd > 0, (x - mu) / np.where(sd > 0, sd, 1), 0.0)
    for t in range(len(C.BUSINESS_TYPES)):
        y = np.array([r[2 + len(MO.FEATURES) + t] for r in rows])
        w = np.linalg.solve(z.T @ z + 10.0 * np.eye(z.shape[1]), z.T @ (y - y.mean()))
        assert np.allclose(fits[t]["coef"], w, atol=1e-8)
        assert abs(fits[t]["intercept"] - y.mean()) < 1e-9
        assert fits[t]["coef"][5] == 0.0


def test_ridge_predicts_b_plus_zw(spark):
    df, rows = _frame(spark)
    fit = MO.ridge_solve(MO.fold_sums(df.withColumn("fold", F.lit(1)))[1], 10.0)[0]
    pred = {r["site_id"]: r["prediction"] for r in MO.predict(df, [("restaurant", MO.ViabilityModel("Ridge", ridge=fit))]).collect()}
    x = np.array([r[2:2 + len(MO.FEATURES)] for r in rows])
    z = np.where(fit["std"] > 0, (x - fit["mean"]) / np.where(fit["std"] > 0, fit["std"], 1), 0.0)
    want = fit["intercept"] + z @ fit["coef"]
    assert np.allclose([pred[i] for i in range(len(rows))], want, atol=1e-9)


def test_mean_baseline_rows(spark):
    df, rows = _frame(spark)
    folds = MO.assign_folds(df, 5)
    got = {(r["business_type"], r["fold"]): r for r in MO.mean_baseline_rows(df, folds).collect()}
    fmap = {r["site_id"]: r["fold"] for r in folds.collect()}
    for t, bt in enumerate(C.BUSINESS_TYPES[:3]):
        y = {r[0]: r[2 + len(MO.FEATURES) + t] for r in rows}
        for f in range(1, 6):
            train = [v for k, v in y.items() if fmap[k] != f]
            test = [v for k, v in y.items() if fmap[k] == f]
            p = np.mean(train)
            assert abs(got[(bt, f)]["prediction"] - p) < 1e-9
            assert got[(bt, f)]["mae"] == float(np.round(np.mean(np.abs(np.array(test) - p)), 2))
            assert got[(bt, f)]["n_test"] == len(test)


def test_folds_never_split_a_zone(spark):
    df, _ = _frame(spark)
    folds = MO.assign_folds(df, 5)
    assert folds.groupBy("zone").agg(F.countDistinct("fold").alias("n")).where("n > 1").count() == 0


def test_cv_summary_and_selection_known_values(spark):
    maes = [32.66, 28.39, 16.81, 19.08, 23.36]
    rows = [("restaurant", "MeanBaseline", i + 1, m, 0.0, ["z"], 10) for i, m in enumerate(maes)]
    summary = MO.cv_summary(spark.createDataFrame(rows, "business_type string, model string, fold int, mae double, "
                                                        "r2 double, test_zones array<string>, n_test long")).first()
    assert summary["mae_mean"] == 24.06 and summary["mae_std"] == 5.84
    means = {"MeanBaseline": 17.47, "Ridge": 19.32, "RandomForest": 18.82, "GradientBoosting": 19.79}
    rows = [("gym", m, f, v, 0.0, ["z"], 10) for m, v in means.items() for f in range(1, 6)]
    sel = MO.select_models(spark.createDataFrame(rows, "business_type string, model string, fold int, mae double, "
                                                       "r2 double, test_zones array<string>, n_test long")).first()
    assert sel["best_model"] == "RandomForest" and sel["beats_baseline"] is False
    assert sel["cv_mae"] == 18.82 and sel["baseline_mae"] == 17.47


def test_baseline_merges_sites_with_their_folds(spark):
    frame = _frame(spark)[0]
    rows = MO.mean_baseline_rows(frame.drop("fold"), frame.select("site_id", (F.col("site_id") % 5 + 1).alias("fold")))
    assert "SortMergeJoin [site_id" in rows._jdf.queryExecution().executedPlan().toString()


def test_folds_do_not_broadcast_the_sites(spark):
    frame = spark.range(50).select(F.col("id").alias("site_id"), (F.col("id") % 10).cast("string").alias("zone"))
    assert "SortMergeJoin [coalesce(zone" in MO.assign_folds(frame)._jdf.queryExecution().executedPlan().toString()
