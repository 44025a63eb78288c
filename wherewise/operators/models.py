"""Viability models: zone-grouped folds, candidate fits, validation, selection.

* Folds never split a zone: zones go, largest first, to the lightest fold.
  The driver places all zones of one size at once.
* MeanBaseline and Ridge are solved exactly from one aggregate: per fold,
  the sums of x, x x^T, y and x y over the rows of that fold. Any training
  set (all folds but one, or all rows) is a difference of those sums, so
  every fold of every business type costs one scan in total.
* Forests and boosted trees of all types and folds are fitted side by side as
  Spark tasks (``trees``).
* A fitted model of any kind is a ``ViabilityModel``. It is saved as a manifest
  with its ordered features, and its trees as Parquet.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C
from ..functions.rounding import round_half_even
from . import trees as TR
from .market import rank_within

FEATURES = C.MODEL_FEATURES


def training_frame(features: DataFrame, types=C.BUSINESS_TYPES, rows_per_partition: int = 100_000) -> DataFrame:
    """site_id, zone, the 18 features (nulls as 0) and one target y_{type} per type."""
    cols = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES]
    ys = [F.coalesce(F.col(f"{bt}_viability_norm").cast("double"), F.lit(0.0)).alias(f"y_{bt}") for bt in types]
    df = features.select("site_id", "zone", *cols, *ys)
    n = df.count()
    return df.repartition(max(1, math.ceil(n / rows_per_partition)))


# folds
def equal_zones(loads: list[int], size: int, count: int) -> list[tuple[int, list[int]]]:
    """Where ``count`` zones of one size go: from which zone on, and the folds that take turns. Adds to ``loads``.

    The lightest folds take turns until they have caught up with the next one,
    so there is at most one entry for each fold.
    """
    turns, placed = [], 0
    while placed < count:
        low = min(loads)
        active = sorted((f for f in range(len(loads)) if loads[f] < low + size), key=lambda f: (loads[f], f))
        others = [load for f, load in enumerate(loads) if f not in active]
        n = min(count - placed, len(active) * ((min(others) - low) // size)) if others else count - placed
        turns.append((placed, [f + 1 for f in active]))
        for k, f in enumerate(active):
            loads[f] += size * ((n - k + len(active) - 1) // len(active))
        placed += n
    return turns


def assign_folds(frame: DataFrame, folds: int = 5) -> DataFrame:
    """(site_id, zone, fold) with whole zones per fold.

    Zones go one by one, largest first (ties by zone descending, null last), each
    into the lightest fold (ties: the lower one). The driver goes through the distinct zone sizes only. Zones of one size are
    numbered in Spark and take the folds of their size in turn.
    """
    spark = frame.sparkSession
    sizes = frame.groupBy("zone").agg(F.count(F.lit(1)).alias("n"))
    counts = sizes.groupBy("n").agg(F.count(F.lit(1)).alias("zones")).orderBy(F.desc("n")).collect()
    zones, loads, turns = sum(r["zones"] for r in counts), [0] * folds, []
    if zones < folds:
        raise ValueError(f"{zones} zones cannot fill {folds} folds without splitting a zone")
    for r in counts:
        found = equal_zones(loads, r["n"], r["zones"])
        ends = [first for first, _ in found[1:]] + [r["zones"]]
        turns += [(r["n"], first, end, active) for (first, active), end in zip(found, ends)]
    table = spark.createDataFrame(turns, "n long, first int, end int, folds array<int>")
    numbered = rank_within(sizes, ["n"], [F.col("zone").desc_nulls_last()], "place").withColumn("place", F.col("place") - 1)
    placed = numbered.join(F.broadcast(table), "n").where("place >= first and place < end").select(
        F.col("zone").alias("_zone"), F.expr("folds[pmod(place - first, size(folds))]").alias("fold"))
    return frame.select("site_id", "zone").join(placed.hint("merge"), F.col("zone").eqNullSafe(F.col("_zone"))).select("site_id", "zone", "fold")


# exact linear fits from fold sums
def fold_sums(frame: DataFrame, types=C.BUSINESS_TYPES) -> dict[int, dict]:
    """Per fold: n, sums of x, x x^T, y, y^2 and x y, as NumPy arrays (one aggregate).

    Features are taken from each column's minimum, so that a constant column
    sums to exactly 0; ``shift`` holds the minima.
    """
    p = len(FEATURES)
    low = frame.agg(*[F.min(c).alias(c) for c in FEATURES]).first()
    shift = np.array([low[c] or 0.0 for c in FEATURES], float)
    frame = frame.select("fold", *[f"y_{bt}" for bt in types],
                         *[(F.col(c) - F.lit(float(m))).alias(c) for c, m in zip(FEATURES, shift)])
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(c).alias(f"sx_{i}") for i, c in enumerate(FEATURES)]
    aggs += [F.sum(F.col(a) * F.col(b)).alias(f"sxx_{i}_{j}")
             for i, a in enumerate(FEATURES) for j, b in enumerate(FEATURES) if j >= i]
    for t, bt in enumerate(types):
        y = F.col(f"y_{bt}")
        aggs += [F.sum(y).alias(f"sy_{t}"), F.sum(y * y).alias(f"syy_{t}")]
        aggs += [F.sum(F.col(c) * y).alias(f"sxy_{t}_{i}") for i, c in enumerate(FEATURES)]
    out = {}
    for r in frame.groupBy("fold").agg(*aggs).collect():
        sxx = np.zeros((p, p))
        for i in range(p):
            for j in range(i, p):
                sxx[i, j] = sxx[j, i] = r[f"sxx_{i}_{j}"]
        out[int(r["fold"])] = {
            "shift": shift, "n": float(r["n"]), "sx": np.array([r[f"sx_{i}"] for i in range(p)], float), "sxx": sxx,
            "sy": np.array([r[f"sy_{t}"] for t in range(len(types))], float),
            "syy": np.array([r[f"syy_{t}"] for t in range(len(types))], float),
            "sxy": np.array([[r[f"sxy_{t}_{i}"] for i in range(p)] for t in range(len(types))], float)}
    return out


def _combine(sums: dict[int, dict], keep) -> dict:
    parts = [v for f, v in sums.items() if keep(f)]
    return {k: parts[0][k] if k == "shift" else sum(p[k] for p in parts) for k in parts[0]}


def ridge_solve(s: dict, alpha: float) -> list[dict]:
    """Per type: mean, std, standardised coefficients and intercept of the ridge optimum."""
    n = s["n"]
    mu = s["sx"] / n
    scatter = s["sxx"] - n * np.outer(mu, mu)
    var = np.clip(np.diag(scatter) / n, 0.0, None)
    sd = np.sqrt(var)
    active = sd > 1e-12 * np.maximum(1.0, np.abs(mu))
    out = []
    for t in range(len(s["sy"])):
        ybar = s["sy"][t] / n
        w = np.zeros(len(mu))
        if active.any():
            d = sd[active]
            ztz = scatter[np.ix_(active, active)] / np.outer(d, d)
            zty = (s["sxy"][t][active] - n * mu[active] * ybar) / d
            w[active] = np.linalg.solve(ztz + alpha * np.eye(len(d)), zty)
        out.append({"mean": mu + s["shift"], "std": np.where(active, sd, 0.0), "coef": w, "intercept": ybar})
    return out


@dataclass
class ViabilityModel:
    """A fitted model of one business type: linear terms or trees over ordered features."""

    name: str
    features: list[str] = field(default_factory=lambda: list(FEATURES))
    ridge: dict | None = None
    trees: TR.Ensemble | None = None

    def predict(self, x: np.ndarray) -> np.ndarray:
        if self.trees is not None:
            return self.trees.predict(x)
        mean, std, coef = (np.asarray(self.ridge[k], float) for k in ("mean", "std", "coef"))
        return self.ridge["intercept"] + np.where(std > 0, (x - mean) / np.where(std > 0, std, 1), 0.0) @ coef

    def importances(self) -> list[float]:
        """Share of removed error for trees, absolute coefficients for linear models."""
        if self.trees is not None:
            return self.trees.importances(len(self.features))
        return [abs(float(w)) for w in self.ridge["coef"]]


def predict(rows: DataFrame, models: list[tuple[str, ViabilityModel]], keep: tuple[str, ...] = ()) -> DataFrame:
    """(site_id, business_type, model, prediction) and kept columns, for every row and model in one pass.

    Features are taken in each model's order; null and missing ones count as 0.
    """
    names = sorted({f for _, m in models for f in m.features})
    shared = rows.sparkSession.sparkContext.broadcast(models)
    kinds = "".join(f", `{c}` {rows.schema[c].dataType.simpleString()}" for c in keep)

    def apply(batches):
        for b in batches:
            columns = {c: b.column(c).to_numpy(zero_copy_only=False) for c in names}
            rest = [b.column(c) for c in ("site_id", *keep)]
            for business_type, m in shared.value:
                x = np.column_stack([columns[f] for f in m.features])
                yield pa.record_batch([*rest, pa.array([business_type] * len(x), pa.string()),
                                       pa.array([m.name] * len(x), pa.string()), pa.array(m.predict(x), pa.float64())],
                                      ["site_id", *keep, "business_type", "model", "prediction"])

    values = [(F.coalesce(F.col(c).cast("double"), F.lit(0.0)) if c in rows.columns else F.lit(0.0)).alias(c) for c in names]
    return rows.select(F.col("site_id").cast("long").alias("site_id"), *keep, *values).mapInArrow(
        apply, f"site_id long{kinds}, business_type string, model string, prediction double")


def linear_models(sums: dict[int, dict], model: str, keep, types, alpha: float) -> list[tuple[str, ViabilityModel]]:
    """Baseline or ridge models of all types on the folds that keep accepts."""
    s = _combine(sums, keep)
    fits = ridge_solve(s, alpha)
    if model == "MeanBaseline":
        fits = [{**fit, "coef": np.zeros(len(FEATURES))} for fit in fits]
    return [(bt, ViabilityModel(model, ridge=fit)) for bt, fit in zip(types, fits)]


def tree_models(model: str, table: DataFrame, fold: int, types=None) -> Iterator[tuple[str, ViabilityModel]]:
    """The fitted trees of one fold as models, of all business types or of some; their size is set by the model settings."""
    some = table.where(F.col("fold") == fold)
    rows: dict[str, list] = {}
    for r in (some if types is None else some.where(F.col("business_type").isin(*types))).toLocalIterator():
        rows.setdefault(r["business_type"], []).append(TR.compact(r))
    for bt in sorted(rows):
        yield bt, ViabilityModel(model, trees=TR.Ensemble.of(rows.pop(bt)))


def out_of_fold(frame: DataFrame, sums: dict[int, dict], trees: dict[str, DataFrame], types,
                settings: C.ModelSettings) -> DataFrame:
    """(site_id, business_type, model, fold, prediction unclipped, y): every site predicted by models that never saw its fold."""
    ys = tuple(f"y_{bt}" for bt in types)

    def of_fold(fold: int) -> DataFrame:
        # The models of a fold leave the driver with this call.
        models = [m for name in settings.candidates if name not in trees
                  for m in linear_models(sums, name, lambda g: g != fold, types, settings.ridge_alpha)]
        models += [m for name, table in trees.items() for m in tree_models(name, table, fold)]
        return predict(frame.where(F.col("fold") == fold), models, ("fold", *ys))

    parts = [of_fold(fold) for fold in sorted(sums)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    y = F.element_at(F.create_map(*[x for bt in types for x in (F.lit(bt), F.col(f"y_{bt}"))]), F.col("business_type"))
    return out.select("site_id", "business_type", "model", "fold", "prediction", y.alias("y"))


def fold_metrics(oof: DataFrame, folds: DataFrame) -> DataFrame:
    """Per type, model and fold: MAE (2 dp), R^2 (3 dp), test zones and size; predictions clipped 0..100."""
    p = F.least(F.lit(100.0), F.greatest(F.lit(0.0), F.col("prediction")))
    zones = folds.groupBy("fold").agg(F.array_sort(F.collect_set("zone")).alias("test_zones"))
    m = oof.groupBy("business_type", "model", "fold").agg(
        F.avg(F.abs(p - F.col("y"))).alias("_mae"),
        F.sum(F.pow(p - F.col("y"), 2)).alias("_sse"),
        (F.var_pop("y") * F.count(F.lit(1))).alias("_sst"),
        F.count(F.lit(1)).alias("n_test"))
    r2 = F.when((F.col("n_test") <= 1) | (F.col("_sst") <= 0), F.lit(0.0)).otherwise(
        F.lit(1.0) - F.col("_sse") / F.col("_sst"))
    return (m.join(zones, "fold")
            .select("business_type", "model", F.col("fold").cast("int").alias("fold"),
                    round_half_even(F.col("_mae"), 2).alias("mae"), round_half_even(r2, 3).alias("r2"),
                    "test_zones", F.col("n_test").cast("bigint").alias("n_test")))


def cv_summary(metrics: DataFrame) -> DataFrame:
    return metrics.groupBy("business_type", "model").agg(
        round_half_even(F.avg("mae"), 2).alias("mae_mean"), round_half_even(F.stddev_pop("mae"), 2).alias("mae_std"),
        round_half_even(F.avg("r2"), 3).alias("r2_mean"), round_half_even(F.stddev_pop("r2"), 3).alias("r2_std"))


def select_models(metrics: DataFrame) -> DataFrame:
    """Per type: learned model with the lowest mean fold MAE (ties Ridge, RF, GBT)."""
    order = F.array_position(F.array(*[F.lit(m) for m in C.LEARNED_MODELS]), F.col("model"))
    per = metrics.groupBy("business_type", "model").agg(F.avg("mae").alias("e"), F.stddev_pop("mae").alias("sd"))
    learned = per.where(F.col("model").isin(*C.LEARNED_MODELS)).withColumn("_o", order)
    best = learned.groupBy("business_type").agg(
        F.min_by(F.struct("model", "e", "sd"), F.struct(F.col("e"), F.col("_o"))).alias("b"))
    base = per.where(F.col("model") == "MeanBaseline").select("business_type", F.col("e").alias("be"))
    return (best.join(base, "business_type", "left")
            .select("business_type", F.col("b.model").alias("best_model"),
                    round_half_even(F.col("b.e"), 2).alias("cv_mae"), round_half_even(F.col("b.sd"), 2).alias("cv_mae_std"),
                    round_half_even(F.col("be"), 2).alias("baseline_mae"),
                    F.coalesce(F.col("b.e") < F.col("be"), F.lit(False)).alias("beats_baseline")))


def mean_baseline_rows(frame: DataFrame, folds: DataFrame, types=C.BUSINESS_TYPES) -> DataFrame:
    """Per type and fold: training-mean prediction, MAE, R^2 and test size (one aggregate)."""
    df = frame.join(folds.select("site_id", "fold").hint("merge"), "site_id")
    entries = [F.struct(F.lit(bt).alias("business_type"), F.col(f"y_{bt}").alias("y")) for bt in types]
    long = df.select("fold", F.explode(F.array(*entries)).alias("e")).select("fold", "e.business_type", "e.y")
    per = long.groupBy("business_type", "fold").agg(F.sum("y").alias("s"), F.count(F.lit(1)).alias("c"))
    tot = per.groupBy("business_type").agg(F.sum("s").alias("ts"), F.sum("c").alias("tc"))
    pred = (per.join(tot, "business_type")
            .select("business_type", "fold", ((F.col("ts") - F.col("s")) / (F.col("tc") - F.col("c"))).alias("prediction")))
    rows = long.join(F.broadcast(pred), ["business_type", "fold"])
    m = rows.groupBy("business_type", "fold", "prediction").agg(
        F.avg(F.abs(F.col("prediction") - F.col("y"))).alias("_mae"),
        F.sum(F.pow(F.col("prediction") - F.col("y"), 2)).alias("_sse"),
        (F.var_pop("y") * F.count(F.lit(1))).alias("_sst"), F.count(F.lit(1)).alias("n_test"))
    r2 = F.when((F.col("n_test") <= 1) | (F.col("_sst") <= 0), F.lit(0.0)).otherwise(
        F.lit(1.0) - F.col("_sse") / F.col("_sst"))
    return m.select("business_type", F.col("fold").cast("int").alias("fold"), "prediction",
                    round_half_even(F.col("_mae"), 2).alias("mae"), round_half_even(r2, 3).alias("r2"),
                    F.col("n_test").cast("bigint").alias("n_test"))


def zone_mean_errors(frame: DataFrame, types=C.BUSINESS_TYPES) -> DataFrame:
    """Per type: mean error of predicting each site by the other sites of its zone, and by all other sites.

    Sites without a zone or alone in it fall back to all other sites. Everything
    comes from a histogram of values per zone and type, so a zone of any size is
    a bounded number of rows.
    """
    entries = [F.struct(F.lit(bt).alias("business_type"), F.col(f"y_{bt}").alias("y")) for bt in types]
    values = (frame.select("zone", F.explode(F.array(*entries)).alias("e")).groupBy("zone", "e.business_type", "e.y")
              .agg(F.count("*").alias("n")))

    def total(*by: str, prefix: str) -> DataFrame:
        return values.groupBy(*by).agg(F.sum(F.col("y") * F.col("n")).alias(f"{prefix}_sum"), F.sum("n").alias(f"{prefix}_n"))

    rows = (values.join(total("zone", "business_type", prefix="zone"), ["zone", "business_type"], "left")
            .join(F.broadcast(total("business_type", prefix="all")), "business_type").where("all_n > 1"))
    everywhere = (F.col("all_sum") - F.col("y")) / (F.col("all_n") - 1)
    alone = F.coalesce(F.col("zone_n") < 2, F.lit(True))
    in_zone = F.when(alone, everywhere).otherwise((F.col("zone_sum") - F.col("y")) / F.greatest(F.col("zone_n") - 1, F.lit(1)))
    error = [(F.sum(F.abs(p - F.col("y")) * F.col("n")) / F.sum("n")).alias(c)
             for p, c in ((in_zone, "zone_mae"), (everywhere, "global_mae"))]
    return rows.groupBy("business_type").agg(
        F.sum("n").alias("sites"), F.sum(F.when(alone, F.col("n")).otherwise(0)).alias("fallback_sites"), *error).select(
        "*", (F.col("zone_mae") < F.col("global_mae") - 1e-9).alias("beats_global"))


def ridge_coefficients(spark: SparkSession, fits: dict[str, dict]) -> DataFrame:
    rows = []
    for bt, fit in fits.items():
        for c, w in zip(FEATURES, fit["coef"]):
            rows.append((bt, c, float(w)))
        rows.append((bt, "intercept", float(fit["intercept"])))
    return spark.createDataFrame(rows, "business_type string, feature string, coefficient double")


def save_model(spark: SparkSession, path: str, model: ViabilityModel, trees: DataFrame | None) -> None:
    """Save a model with its ordered features, replacing an older one; trees is its part of the fitted table."""
    from ..sources.store import write_text
    if trees is not None:
        trees.coalesce(1).write.mode("overwrite").parquet(f"{path}/trees")
    ridge = model.ridge and {k: v.tolist() if isinstance(v, np.ndarray) else float(v) for k, v in model.ridge.items()}
    write_text(spark, f"{path}/manifest.json", json.dumps(
        {"model_name": model.name, "features": model.features, "ridge": ridge}))


def load_model(spark: SparkSession, path: str) -> ViabilityModel | None:
    from ..sources.store import read_text
    text = read_text(spark, f"{path}/manifest.json")
    if text is None:
        return None
    meta = json.loads(text)
    trees = None if meta["ridge"] else TR.Ensemble.of([TR.compact(r) for r in spark.read.parquet(f"{path}/trees").toLocalIterator()])
    return ViabilityModel(meta["model_name"], meta["features"], meta["ridge"], trees)
