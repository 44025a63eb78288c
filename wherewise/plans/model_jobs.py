"""Model training, validation, scoring and explanation jobs.

Each job trains only what it reads. Reports on forests or boosted trees need
those models fitted on all sites; validation needs them per fold; everything
else loads the chosen models. Folds, fitted trees, out-of-fold predictions,
metrics, the selection and one saved model per type are steps of the store, so
a stopped training goes on with the first step it lacks.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C
from ..functions.formulas import score_band as band_of
from ..operators import models as MO
from ..operators import trees as TR
from .chain import Chain

SETTINGS = C.ModelSettings()


def _m(name: str) -> str:
    """Store name of a model artefact, in a folder keyed by the active model settings."""
    import hashlib
    key = hashlib.sha1(repr(SETTINGS).encode()).hexdigest()[:10]
    return f"models/{key}/{name}"


def _frame(ch: Chain) -> DataFrame:
    return MO.training_frame(ch.features())


def folds(ch: Chain) -> DataFrame:
    return ch.store.step(_m("folds"), lambda: MO.assign_folds(_frame(ch), SETTINGS.folds))


def _folded(ch: Chain) -> DataFrame:
    return ch.store.step(_m("frame"), lambda: _frame(ch).join(folds(ch).select("site_id", "fold").hint("merge"), "site_id"))


def fitted_trees(ch: Chain, model: str, all_rows: bool) -> DataFrame:
    """Trees of every business type, fitted on all sites or once per validation fold."""
    def build():
        frame = _folded(ch)
        numbers = [TR.ALL_ROWS] if all_rows else sorted(r["fold"] for r in frame.select("fold").distinct().collect())
        if frame.count() > TR.LOCAL_ROWS:
            return TR.fit_large(frame, MO.FEATURES, C.BUSINESS_TYPES, model, numbers, SETTINGS, ch.store.path(f"{name}_grown"))
        return TR.fit_all(ch.spark, TR.TrainingTable.read(frame, MO.FEATURES, C.BUSINESS_TYPES), model, numbers, SETTINGS)
    name = _m(f"trees/{model}/{'all' if all_rows else 'folds'}")
    return ch.store.step(name, build)


def tree_candidates() -> list[str]:
    return [m for m in SETTINGS.candidates if m in ("RandomForest", "GradientBoosting")]


def fold_metrics(ch: Chain) -> DataFrame:
    """Validation error of every candidate, type and fold; keeps the out-of-fold predictions."""
    def predictions():
        frame = _folded(ch)
        trees = {m: fitted_trees(ch, m, False) for m in tree_candidates()}
        return MO.out_of_fold(frame, MO.fold_sums(frame), trees, C.BUSINESS_TYPES, SETTINGS)
    return ch.store.step(_m("fold_metrics"), lambda: MO.fold_metrics(ch.store.step(_m("oof"), predictions), folds(ch)))


def selection(ch: Chain) -> DataFrame:
    return ch.store.step(_m("selection"), lambda: MO.select_models(fold_metrics(ch)))


def refitted(ch: Chain, name: str, types=C.BUSINESS_TYPES) -> Iterator[tuple[str, MO.ViabilityModel]]:
    """One candidate fitted on all sites, for each of the given business types in turn."""
    if name in tree_candidates():
        return MO.tree_models(name, fitted_trees(ch, name, True), TR.ALL_ROWS, types)
    fits = MO.linear_models(MO.fold_sums(_folded(ch)), name, lambda g: True, C.BUSINESS_TYPES, SETTINGS.ridge_alpha)
    return iter([(bt, m) for bt, m in fits if bt in types])


def train_models(ch: Chain, force: bool = False) -> None:
    """Validate all candidates, refit them on all sites, and save the best one of each type."""
    store = ch.store
    if store.marked(_m("trained")) and not force:
        return
    chosen = selection(ch)
    chosen.write.mode("overwrite").json(store.path("reports/confidence_json"))
    names = {r["business_type"]: r["best_model"] for r in chosen.collect()}
    best = [m for name in SETTINGS.candidates for m in refitted(ch, name, [bt for bt, own in names.items() if own == name])]
    store.overwrite(_m("before_saving"), MO.predict(ch.features(), best))
    rows = []
    for bt, model in best:
        trees = (fitted_trees(ch, model.name, True).where(F.col("business_type") == bt)
                 if model.trees is not None else None)
        MO.save_model(ch.spark, store.path(_m(f"saved/{bt}")), model, trees)
        rows += [(bt, model.name, i, f, float(v)) for i, (f, v) in enumerate(zip(model.features, model.importances()))]
    store.overwrite(_m("importances"), ch.spark.createDataFrame(
        rows, "business_type string, model_name string, position int, feature string, importance double"))
    store.mark(_m("trained"))


def saved_models(ch: Chain, types=C.BUSINESS_TYPES) -> dict[str, MO.ViabilityModel]:
    """The saved model of every business type that has one."""
    train_models(ch)
    loaded = {bt: MO.load_model(ch.spark, ch.store.path(_m(f"saved/{bt}"))) for bt in types}
    return {bt: m for bt, m in loaded.items() if m is not None}


def score_rows(rows: DataFrame, models: dict[str, MO.ViabilityModel], cap: float = 99.0, keep: tuple[str, ...] = ()) -> DataFrame:
    """(site_id, kept columns, business_type, score) for every row and saved model, clipped to 0..cap."""
    return MO.predict(rows, list(models.items()), keep).select(
        "site_id", *keep, "business_type", F.least(F.lit(cap), F.greatest(F.lit(0.0), F.col("prediction"))).alias("score"))


def scores(ch: Chain) -> DataFrame:
    return ch.store.step(_m("scores"), lambda: score_rows(ch.features(), saved_models(ch)))


# registered jobs
def group_kfold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five folds that never split a zone."""
    return folds(Chain(spark, source_dir)).select("site_id", "zone", "fold")


def mean_baseline(spark: SparkSession, source_dir: str) -> DataFrame:
    ch = Chain(spark, source_dir)
    return MO.mean_baseline_rows(_frame(ch), folds(ch))


def zone_mean_baseline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the mean of a site's zone predicts its viability better than the mean of all sites."""
    return MO.zone_mean_errors(_frame(Chain(spark, source_dir)))


def ridge_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Standardised ridge coefficients (alpha 10) per type on all rows."""
    ch = Chain(spark, source_dir)
    frame = _frame(ch).withColumn("fold", F.lit(1))
    fit_all = MO.ridge_solve(MO.fold_sums(frame)[1], SETTINGS.ridge_alpha)
    return MO.ridge_coefficients(spark, dict(zip(C.BUSINESS_TYPES, fit_all)))


def _tree_fit(spark: SparkSession, source_dir: str, model: str) -> DataFrame:
    """Feature importances of a candidate fitted on all sites."""
    ch = Chain(spark, source_dir)
    return spark.createDataFrame(
        [(bt, model, i, f, float(v), len(m.trees.roots)) for bt, m in refitted(ch, model)
         for i, (f, v) in enumerate(zip(m.features, m.importances()))],
        "business_type string, model string, position int, feature string, importance double, trees int")


def random_forest_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per type: a 200-tree forest on all rows, reported as its feature importances."""
    return _tree_fit(spark, source_dir, "RandomForest")


def gbt_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per type: 200 rounds of boosted trees on all rows, reported as feature importances."""
    return _tree_fit(spark, source_dir, "GradientBoosting")


def spatial_cv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validation error of every candidate, type and fold; all candidates are refitted on all sites as well."""
    ch = Chain(spark, source_dir)
    train_models(ch)
    return fold_metrics(ch)


def cv_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return MO.cv_summary(fold_metrics(Chain(spark, source_dir)))


def select_model(spark: SparkSession, source_dir: str) -> DataFrame:
    ch = Chain(spark, source_dir)
    train_models(ch)
    return selection(ch)


def viability_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train and save the models; report the chosen model per type with its validation error."""
    return select_model(spark, source_dir)


def feature_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 18 features per type ranked by the chosen model's importance."""
    from pyspark.sql import Window
    ch = Chain(spark, source_dir)
    train_models(ch)
    imp = ch.store.read(_m("importances"))
    w = Window.partitionBy("business_type").orderBy(F.desc("importance"), F.asc("position"))
    return imp.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "business_type", "model_name", "rank", "feature", "importance")


def score_sites(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted viability (0..99) per site and type with the saved models."""
    return scores(Chain(spark, source_dir))


def model_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every saved model and compare its predictions with those made before it was saved."""
    ch = Chain(spark, source_dir)
    models = saved_models(ch)
    before = ch.store.read(_m("before_saving")).select("site_id", "business_type", F.col("prediction").alias("before"))
    after = MO.predict(ch.features(), list(models.items()))
    apart = (after.join(before, ["site_id", "business_type"], "left").groupBy("business_type", F.col("model").alias("model_name"))
             .agg(F.max(F.abs(F.col("prediction") - F.col("before"))).alias("max_abs_diff")))
    sizes = F.create_map(*[x for bt, m in models.items() for x in (F.lit(bt), F.lit(len(m.features)))])
    return apart.select("business_type", "model_name", F.element_at(sizes, F.col("business_type")).alias("features"),
                        F.lit(True).alias("reloaded"), "max_abs_diff")


def batch_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each site's three best business types by predicted score; also written wide."""
    from ..operators.market import top_k
    from ..functions.formulas import type_order
    from ..functions.rounding import round_half_even
    ch = Chain(spark, source_dir)
    sc = scores(ch)
    top = top_k(sc.withColumn("_o", type_order(F.col("business_type"))), 3,
                [F.desc("score"), F.asc("_o")], ["site_id"])
    facts = ch.features().select("site_id", "name", "overall_footfall").join(
        ch.profiles().select("site_id", "cluster_label"), "site_id", "left")
    out = (top.join(facts, "site_id")
           .select("site_id", "name", "cluster_label", "overall_footfall", F.col("rank").cast("int").alias("rank"),
                   "business_type", round_half_even(F.col("score"), 1).alias("score")))
    wide = out.groupBy("site_id", "name", "cluster_label", "overall_footfall").agg(*[
        x for n in (1, 2, 3) for x in (
            F.max(F.when(F.col("rank") == n, F.col("business_type"))).alias(f"top_{n}_business"),
            F.max(F.when(F.col("rank") == n, F.col("score"))).alias(f"top_{n}_score"))])
    ch.store.overwrite("reports/recommendations_wide", wide)
    return out


def score_band_rows(ch: Chain) -> DataFrame:
    train_models(ch)
    sel = selection(ch).select("business_type", "cv_mae", F.col("best_model").alias("model_name"))
    tags = ch.enriched().select("site_id", "business_type", "market_tag")
    return (scores(ch).join(F.broadcast(sel), "business_type", "left")
            .join(tags.hint("merge"), ["site_id", "business_type"], "left")
            .select("site_id", "business_type", "score", band_of(F.col("score")).alias("band"),
                    F.coalesce(F.col("cv_mae"), F.lit(20.0)).alias("cv_mae"), "model_name",
                    F.coalesce(F.col("market_tag"), F.lit("Unknown")).alias("market_tag")))


# attributions
def shap_rows(ch: Chain) -> DataFrame:
    """Per site, type and feature: attribution of the chosen model's prediction."""
    from ..operators import shap as SH

    def build():
        parts = []
        feats = ch.features()
        for bt, model in saved_models(ch).items():
            if model.trees is None:
                parts.append(SH.linear_shap(feats, model.ridge, model.features, bt))
            else:
                parts.append(SH.shap_frame(feats, model.trees, model.features, bt))
        if not parts:
            return ch.spark.createDataFrame([], "site_id long, business_type string, feature string, "
                                                "shap_value double, base_value double")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
    return ch.store.step(_m("shap_values"), build)


def shap_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return shap_rows(Chain(spark, source_dir))


def shap_importance_rows(ch: Chain, k: int = 10) -> DataFrame:
    from ..operators.market import top_k
    pos = F.array_position(F.array(*[F.lit(f) for f in MO.FEATURES]), F.col("feature"))
    agg = shap_rows(ch).groupBy("business_type", "feature").agg(F.avg(F.abs("shap_value")).alias("mean_abs_shap"))
    return (top_k(agg.withColumn("_p", pos), k, [F.desc("mean_abs_shap"), F.asc("_p")], ["business_type"])
            .select("business_type", F.col("rank").cast("int").alias("rank"), "feature", "mean_abs_shap"))


def shap_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    return shap_importance_rows(Chain(spark, source_dir))


def _feature_long(ch: Chain) -> DataFrame:
    entries = [F.struct(F.lit(c).alias("feature"), F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias("site_value"))
               for c in MO.FEATURES]
    return (ch.features().select("site_id", F.explode(F.array(*entries)).alias("e"))
            .select("site_id", "e.feature", "e.site_value"))


def _feature_means(long: DataFrame) -> DataFrame:
    return long.groupBy("feature").agg(F.avg("site_value").alias("mean_value"))


def driver_vs_average(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eight strongest drivers per type: site value against the mean over sites."""
    ch = Chain(spark, source_dir)
    imp = feature_importance(spark, source_dir).where(F.col("rank") <= 8).select(
        "business_type", F.col("rank").alias("driver_rank"), "feature")
    long = _feature_long(ch)
    means = _feature_means(long)
    return (long.join(F.broadcast(imp), "feature").join(F.broadcast(means), "feature")
            .select("site_id", "business_type", F.col("driver_rank").cast("int").alias("driver_rank"), "feature",
                    "site_value", "mean_value", (F.col("site_value") - F.col("mean_value")).alias("delta")))


def score_explanations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top three types per site, each explained by its three strongest drivers."""
    ch = Chain(spark, source_dir)
    recs = batch_recommendations(spark, source_dir).select("site_id", "rank", "business_type", "score")
    drivers = shap_importance_rows(ch, 3).select("business_type", F.col("rank").alias("driver_rank"), "feature")
    long = _feature_long(ch)
    means = _feature_means(long)
    bands = score_band_rows(ch).select("site_id", "business_type", "band")
    rows = (recs.join(bands, ["site_id", "business_type"]).join(F.broadcast(drivers), "business_type")
            .join(long, ["site_id", "feature"]).join(F.broadcast(means), "feature"))
    return rows.select("site_id", "rank", "business_type", "score", "band",
                       F.col("driver_rank").cast("int").alias("driver_rank"), "feature", "site_value", "mean_value",
                       F.when(F.col("site_value") > F.col("mean_value"), "above").otherwise("below").alias("direction"))


def reliability_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    from ..operators import peers as P
    ch = Chain(spark, source_dir)
    train_models(ch)
    sel = selection(ch).agg(
        F.avg("cv_mae").alias("mean_cv_mae"), F.count_if(F.col("beats_baseline")).alias("models_beating_baseline"))
    val = P.gap_validation(ch.peer_means()).agg(
        F.count_if(F.col("beats_baseline")).alias("peer_types_beating_baseline"), F.count(F.lit(1)).alias("types"))
    a, b = sel.first(), val.first()
    return spark.createDataFrame(
        [(a["mean_cv_mae"], int(a["models_beating_baseline"]), int(b["peer_types_beating_baseline"]), int(b["types"]))],
        "mean_cv_mae double, models_beating_baseline bigint, peer_types_beating_baseline bigint, types bigint")


def score_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strong / Moderate / Weak per site and type, with validation error and market tag."""
    return score_band_rows(Chain(spark, source_dir))


def verdict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Worth pursuing / Viable, but crowded / Proceed with caution / Reconsider."""
    from ..functions.formulas import verdict as verdict_expr
    from ..operators import peers as P
    ch = Chain(spark, source_dir)
    gaps = P.supply_gaps(ch.peer_means()).select("site_id", "business_type", "gap")
    rows = score_band_rows(ch).join(gaps.hint("merge"), ["site_id", "business_type"], "left").withColumn(
        "gap", F.coalesce(F.col("gap"), F.lit(0.0)))
    return rows.select("site_id", "business_type", "band", "gap", verdict_expr(F.col("band"), F.col("gap")).alias("verdict"))


def top_insight(spark: SparkSession, source_dir: str) -> DataFrame:
    from ..functions.formulas import insight
    recs = batch_recommendations(spark, source_dir).where(F.col("rank") == 1)
    return recs.select("site_id", F.col("business_type").alias("top_business_type"),
                       insight(F.col("business_type")).alias("insight"))


def alternative_sites(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to three stronger Blue Ocean sites of the type for every non-Strong pair.

    Only the best four Blue Ocean sites per type can ever be suggested (three
    plus the site itself), so that ten-by-four table is what gets broadcast.
    """
    from ..operators.market import top_k
    ch = Chain(spark, source_dir)
    blue = ch.enriched().where(F.col("market_tag") == "Blue Ocean")
    best4 = top_k(blue, 4, [F.desc("viability_norm"), F.asc("site_id")], ["business_type"]).select(
        "business_type", F.col("rank").alias("_r"), F.col("site_id").alias("alt_site_id"),
        F.col("name").alias("alt_name"), F.col("viability_norm").alias("alt_viability_norm"))
    weak = score_band_rows(ch).where(F.col("band") != "Strong").select("site_id", "business_type")
    cand = weak.join(F.broadcast(best4), "business_type").where(F.col("alt_site_id") != F.col("site_id"))
    return (top_k(cand, 3, [F.asc("_r")], ["site_id", "business_type"], "alt_rank")
            .select("site_id", "business_type", F.col("alt_rank").cast("int").alias("alt_rank"), "alt_site_id",
                    "alt_name", "alt_viability_norm"))


def compare_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted scores per type and four daypart scores of both sites of each pair."""
    ch = Chain(spark, source_dir)
    sc = scores(ch).select("site_id", F.col("business_type").alias("item"), F.col("score").alias("value"))
    parts = [F.struct(F.lit(f"{d}_footfall").alias("item"), F.col(f"{d}_footfall").alias("value")) for d in C.DAYPARTS]
    day = (ch.features().select("site_id", F.explode(F.array(*parts)).alias("e"))
           .select("site_id", "e.item", "e.value"))
    long = sc.unionByName(day)
    a = long.select(F.col("site_id").alias("site_a"), "item", F.col("value").alias("value_a")).hint("merge")
    b = long.select(F.col("site_id").alias("site_b"), "item", F.col("value").alias("value_b")).hint("merge")
    return (ch.raw("site_pairs").join(a, "site_a").join(b, ["site_b", "item"])
            .select("pair_id", "item", "value_a", "value_b", (F.col("value_a") - F.col("value_b")).alias("difference")))
