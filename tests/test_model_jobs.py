"""Model-dependent jobs on the odd tables, with small tree settings so the suite stays quick."""

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from wherewise import config as C
from wherewise.plans import market_jobs
from wherewise.plans import model_jobs as MJ
from wherewise.plans.chain import Chain

SMALL = C.ModelSettings(rf_trees=6, rf_depth=4, gbt_rounds=4, gbt_depth=3)


@pytest.fixture(scope="module")
def trained(spark):
    src = data_dir("odd")
    saved = MJ.SETTINGS
    MJ.SETTINGS = SMALL
    MJ.train_models(Chain(spark, src))
    yield src
    MJ.SETTINGS = saved


def test_cv_rows_and_selection(spark, trained):
    cv = MJ.spatial_cv(spark, trained)
    assert cv.count() == len(C.MODEL_NAMES) * len(C.BUSINESS_TYPES) * 5
    sel = MJ.select_model(spark, trained)
    assert sel.count() == len(C.BUSINESS_TYPES)
    assert sel.where(~F.col("best_model").isin(*C.LEARNED_MODELS)).count() == 0


def test_baseline_fold_rows_agree(spark, trained):
    cv = {(r["business_type"], r["fold"]): r["mae"] for r in
          MJ.spatial_cv(spark, trained).where(F.col("model") == "MeanBaseline").collect()}
    base = {(r["business_type"], r["fold"]): r["mae"] for r in MJ.mean_baseline(spark, trained).collect()}
    # The baseline predicts inside 0..100, so clipping does not change it.
    assert cv == base


def test_round_trip_is_exact(spark, trained):
    rows = MJ.model_roundtrip(spark, trained).collect()
    assert len(rows) == len(C.BUSINESS_TYPES)
    assert all(r["reloaded"] and r["max_abs_diff"] == 0.0 and r["features"] == 18 for r in rows)


def test_shap_adds_up_to_prediction(spark, trained):
    ch = Chain(spark, trained)
    shap = MJ.shap_values(spark, trained)
    tot = shap.groupBy("site_id", "business_type").agg((F.sum("shap_value") + F.first("base_value")).alias("t"))
    from wherewise.operators import models as MO
    preds = MO.predict(ch.features(), list(MJ.saved_models(ch).items()))
    bad = tot.join(preds, ["site_id", "business_type"]).where(F.abs(F.col("t") - F.col("prediction")) > 1e-6)
    assert bad.count() == 0
    assert shap.groupBy("business_type").count().count() == len(C.BUSINESS_TYPES)


def test_scores_recommendations_and_bands(spark, trained):
    sc = MJ.score_sites(spark, trained)
    assert sc.where((F.col("score") < 0) | (F.col("score") > 99)).count() == 0
    recs = MJ.batch_recommendations(spark, trained)
    assert recs.groupBy("site_id").count().where("count > 3").count() == 0
    band = MJ.score_band(spark, trained)
    wrong = band.where(((F.col("score") >= 60) & (F.col("band") != "Strong"))
                       | ((F.col("score") < 35) & (F.col("band") != "Weak")))
    assert wrong.count() == 0
    assert MJ.verdict(spark, trained).count() == band.count()


def test_importances_and_drivers(spark, trained):
    ch = Chain(spark, trained)
    order = C.MODEL_FEATURES.index
    models = MJ.saved_models(ch)
    ranked = {}
    for r in MJ.feature_importance(spark, trained).orderBy("business_type", "rank").collect():
        ranked.setdefault(r["business_type"], []).append((r["feature"], r["importance"]))
    assert ranked == {bt: sorted(zip(m.features, m.importances()), key=lambda x: (-x[1], order(x[0]))) for bt, m in models.items()}
    sites = {r["site_id"]: [r[c] or 0.0 for c in C.MODEL_FEATURES] for r in ch.features().collect()}
    means = [math.fsum(x) / len(sites) for x in zip(*sites.values())]
    drivers = MJ.driver_vs_average(spark, trained).collect()
    assert len(drivers) == 8 * len(models) * len(sites)
    for r in drivers:
        k = order(r["feature"])
        assert ranked[r["business_type"]][r["driver_rank"] - 1][0] == r["feature"] and r["site_value"] == sites[r["site_id"]][k]
        assert r["mean_value"] == pytest.approx(means[k]) and r["delta"] == pytest.approx(r["site_value"] - means[k], abs=1e-9)

    sums = {}
    for r in MJ.shap_values(spark, trained).collect():
        sums.setdefault(r["business_type"], {}).setdefault(r["feature"], []).append(abs(r["shap_value"]))
    top = {}
    for r in MJ.shap_importance(spark, trained).orderBy("business_type", "rank").collect():
        top.setdefault(r["business_type"], []).append((r["feature"], r["mean_abs_shap"]))
    assert top.keys() == sums.keys()
    for bt, found in top.items():
        want = sorted(((math.fsum(v) / len(v), -order(f)) for f, v in sums[bt].items()), reverse=True)[:10]
        assert [v for _, v in found] == pytest.approx([v for v, _ in want])

    bands = {(r["site_id"], r["business_type"]): r["band"] for r in MJ.score_band(spark, trained).collect()}
    best = {(r["site_id"], r["rank"]): (r["business_type"], r["score"]) for r in MJ.batch_recommendations(spark, trained).collect()}
    rows = MJ.score_explanations(spark, trained).collect()
    assert len(rows) == 3 * len(best)
    for r in rows:
        k = order(r["feature"])
        assert (r["business_type"], r["score"]) == best[r["site_id"], r["rank"]] and r["band"] == bands[r["site_id"], r["business_type"]]
        assert top[r["business_type"]][r["driver_rank"] - 1][0] == r["feature"] and r["site_value"] == sites[r["site_id"]][k]
        assert r["direction"] == ("above" if r["site_value"] > r["mean_value"] else "below")


def test_compared_scores_and_alternatives(spark, trained):
    ch = Chain(spark, trained)
    values = {(r["site_id"], r["business_type"]): r["score"] for r in MJ.score_sites(spark, trained).collect()}
    for r in ch.features().collect():
        values |= {(r["site_id"], f"{d}_footfall"): r[f"{d}_footfall"] for d in C.DAYPARTS}
    sites, items = {s for s, _ in values}, {i for _, i in values}
    want = {(p["pair_id"], i): (values[p["site_a"], i], values[p["site_b"], i])
            for p in ch.raw("site_pairs").collect() if {p["site_a"], p["site_b"]} <= sites for i in items}
    rows = MJ.compare_scores(spark, trained).collect()
    assert {(r["pair_id"], r["item"]): (r["value_a"], r["value_b"]) for r in rows} == want and len(rows) == len(want) > 0
    assert all(r["difference"] == r["value_a"] - r["value_b"] for r in rows)

    blue = {}
    for r in market_jobs.blue_ocean_sites(spark, trained).orderBy("rank").collect():
        blue.setdefault(r["business_type"], []).append(r["site_id"])
    want = {(r["site_id"], r["business_type"], k): alt for r in MJ.score_band(spark, trained).collect() if r["band"] != "Strong"
            for k, alt in enumerate([s for s in blue.get(r["business_type"], []) if s != r["site_id"]][:3], 1)}
    rows = MJ.alternative_sites(spark, trained).collect()
    assert {(r["site_id"], r["business_type"], r["alt_rank"]): r["alt_site_id"] for r in rows} == want and len(rows) == len(want)


def test_training_resumes_from_finished_fits(spark, trained):
    import time
    ch = Chain(spark, trained)
    before = sorted(map(tuple, MJ.select_model(spark, trained).collect()))
    t = time.time()
    MJ.train_models(ch, force=True)  # every tree fit is already stored, so only the bookkeeping reruns
    assert time.time() - t < 150
    after = sorted(map(tuple, MJ.select_model(spark, trained).collect()))
    assert before == after


def test_scoring_without_models_is_empty(spark):
    rows = spark.createDataFrame([(1, 2.0)], "site_id long, offices double")
    assert MJ.score_rows(rows, {}).count() == 0
