"""Market enrichment: saturation, unit economics and market tags.

Works on the long table keyed (site_id, business_type), so every per-type
statistic is one grouped aggregate over ten groups and joins back as a
ten-row broadcast. Quantiles are exact, from value histograms (see
``quantiles``); ``approx_tag_statistics`` is the sketch-based variant for
very many sites.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config as C
from ..functions.rounding import round_half_even
from ..sources.store import checkpoint_dir
from .quantiles import approx_quantiles, exact_quantiles

TAG_ORDER = ("Blue Ocean", "Saturated", "Growing", "Low Demand")


def _param(mapping: dict, key: Column) -> Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(float(v))]
    return F.element_at(F.create_map(*pairs), key)


def site_types(features: DataFrame, types=C.BUSINESS_TYPES, extra: tuple[str, ...] = ()) -> DataFrame:
    """Unpivot the per-type count and viability_norm columns (nulls as 0)."""
    entries = [F.struct(F.lit(bt).alias("business_type"),
                        F.coalesce(F.col(f"{bt}_count"), F.lit(0.0)).cast("double").alias("count"),
                        F.coalesce(F.col(f"{bt}_viability_norm"), F.lit(0.0)).cast("double").alias("viability_norm"))
               for bt in types]
    return (features.select("site_id", *extra, F.explode(F.array(*entries)).alias("e"))
            .select("site_id", *extra, "e.*"))


def footfall_range(features: DataFrame) -> tuple[float | None, float | None]:
    """Least and greatest overall footfall, nulls as 0; None without sites."""
    foot = F.coalesce(F.col("overall_footfall"), F.lit(0.0))
    return tuple(features.agg(F.min(foot), F.max(foot)).first())


def enrich(features: DataFrame, types=C.BUSINESS_TYPES, revenue=None, area=None,
           footfall: tuple[float | None, float | None] | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per site and type: count, viability_norm, saturation and unit economics (no tag).

    ``footfall`` is the range that footfall is measured against, by default that of ``features``.
    """
    revenue = C.REVENUE_LAKHS if revenue is None else revenue
    area = C.AREA_SQFT if area is None else area
    lo, hi = footfall or footfall_range(features)
    if lo is None or hi is None or hi <= lo:
        mult = F.lit(1.0)
    else:
        mult = F.least(F.lit(1.5), F.greatest(F.lit(0.5), F.lit(0.5) + (F.col("_f") - F.lit(float(lo))) / F.lit(float(hi - lo))))
    rows = (site_types(features.withColumn("_f", F.coalesce(F.col("overall_footfall"), F.lit(0.0)))
                       .withColumn("_rent", F.coalesce(F.col("est_rent_sqft"), F.lit(0.0))),
                       types, extra=("_f", "_rent", *keep))
            .withColumn("saturation", round_half_even(F.col("count") / (F.col("_f") + F.lit(1.0)), 3))
            .withColumn("footfall_multiplier", mult)
            .withColumn("est_revenue_lakhs", round_half_even(
                F.col("viability_norm") / F.lit(100.0) * _param(revenue, F.col("business_type"))
                * F.col("footfall_multiplier"), 2))
            .withColumn("est_rent_cost_lakhs", round_half_even(
                F.col("_rent") * _param(area, F.col("business_type")) / F.lit(100000.0), 2)))
    roi = F.when(F.col("est_rent_cost_lakhs") > 0, round_half_even(
        (F.col("est_revenue_lakhs") - F.col("est_rent_cost_lakhs")) / F.col("est_rent_cost_lakhs")
        * F.lit(100.0), 1)).otherwise(F.lit(0.0))
    return (rows.withColumn("est_roi_pct", roi)
            .withColumnRenamed("_f", "overall_footfall").drop("_rent"))


def tag_statistics(rows: DataFrame) -> DataFrame:
    """Per type: n, median viability_norm, q25 and q75 of saturation (exact)."""
    med = exact_quantiles(rows, ["business_type"], "viability_norm", {"median_viability": 0.5})
    sat = exact_quantiles(rows, ["business_type"], "saturation",
                          {"q25_saturation": 0.25, "q75_saturation": 0.75})
    return (med.select("business_type", F.col("n").alias("sites"), "median_viability")
            .join(sat.drop("n"), "business_type", "full"))


def approx_tag_statistics(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per type: the same statistics from percentile sketches."""
    med = approx_quantiles(rows, ["business_type"], "viability_norm", {"median_viability": 0.5}, accuracy)
    sat = approx_quantiles(rows, ["business_type"], "saturation",
                           {"q25_saturation": 0.25, "q75_saturation": 0.75}, accuracy)
    return (med.select("business_type", F.col("n").alias("sites"), "median_viability")
            .join(sat.drop("n"), "business_type", "full"))


def market_tag(v: Column, s: Column, med: Column, q25: Column, q75: Column) -> Column:
    return (F.when(med.isNull() | q25.isNull(), "Unknown")
            .when((v >= med) & (s <= q25), "Blue Ocean")
            .when((v < med) & (s >= q75), "Saturated")
            .when((v >= med) & (s > q25), "Growing")
            .otherwise("Low Demand"))


def add_tags(rows: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    stats = tag_statistics(rows) if stats is None else stats
    return (rows.join(F.broadcast(stats.drop("sites")), "business_type", "left")
            .withColumn("market_tag", market_tag(F.col("viability_norm"), F.col("saturation"),
                                                 F.col("median_viability"), F.col("q25_saturation"),
                                                 F.col("q75_saturation")))
            .drop("median_viability", "q25_saturation", "q75_saturation"))


def tag_counts(tagged: DataFrame) -> DataFrame:
    return tagged.groupBy("business_type", "market_tag").agg(F.count(F.lit(1)).alias("sites"))


def top_k(df: DataFrame, k: int, order: list[Column], part: list[str], rank_col: str = "rank") -> DataFrame:
    """First k rows per group by ``order`` (planned as a window group limit)."""
    w = Window.partitionBy(*part).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def saturation_extremes(enriched: DataFrame, k: int = 3) -> DataFrame:
    most = top_k(enriched, k, [F.desc("saturation"), F.asc("site_id")], ["business_type"]).withColumn("end", F.lit("most"))
    least = top_k(enriched, k, [F.asc("saturation"), F.asc("site_id")], ["business_type"]).withColumn("end", F.lit("least"))
    cols = ["business_type", "end", F.col("rank").cast("int").alias("rank"), "site_id", "name", "saturation"]
    return most.select(*cols).unionByName(least.select(*cols))


def top_roi(enriched: DataFrame, k: int = 10) -> DataFrame:
    return (top_k(enriched, k, [F.desc("est_roi_pct"), F.asc("site_id")], ["business_type"])
            .select("business_type", F.col("rank").cast("int").alias("rank"), "site_id", "name",
                    "est_revenue_lakhs", "est_rent_cost_lakhs", "est_roi_pct"))


def rank_within(df: DataFrame, part: list[str], order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Number every row 1.. within its group in ``order``, without one task per group.

    Rows are range partitioned on (group, order), so partitions hold
    consecutive runs of each group; each partition numbers its rows locally
    and adds the count of the group's rows in earlier partitions, taken from
    a table of (partition, group) counts that has partitions x groups rows.
    The partitioned rows are checkpointed with their partition's number, as
    counts and rows must see the same partitions.
    """
    checkpoint_dir(df.sparkSession)
    keys = [F.col(c) for c in part] + list(order)
    ranged = df.repartitionByRange(*keys).withColumn("_pid", F.spark_partition_id()).checkpoint()
    local = Window.partitionBy("_pid", *part).orderBy(*order)
    counts = ranged.groupBy("_pid", *part).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*part).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"o.{c}")) for c in ("_pid", *part)]
    return (ranged.withColumn("_local", F.row_number().over(local)).alias("r").join(F.broadcast(offsets.alias("o")), same)
            .select(*[F.col(f"r.`{c}`") for c in df.columns], (F.col("_off") + F.col("_local")).cast("int").alias(rank_col)))


def blue_ocean(enriched: DataFrame, types=None) -> DataFrame:
    rows = enriched.where(F.col("market_tag") == "Blue Ocean")
    if types:
        rows = rows.where(F.col("business_type").isin(*types))
    return (rank_within(rows, ["business_type"], [F.desc("viability_norm"), F.asc("site_id")])
            .select("business_type", "rank", "site_id", "name", "zone", "viability_norm",
                    "saturation", "overall_footfall"))


def market_position(enriched: DataFrame) -> DataFrame:
    means = enriched.groupBy("business_type").agg(
        F.avg("overall_footfall").alias("mean_footfall"), F.avg("saturation").alias("mean_saturation"))
    return (enriched.join(F.broadcast(means), "business_type")
            .select("site_id", "business_type", "overall_footfall", "saturation", "market_tag",
                    "mean_footfall", "mean_saturation"))
