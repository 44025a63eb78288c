"""Market, peer, profile and view jobs, each a function of (spark, source_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C
from ..functions.formulas import gap_class
from ..operators import market as MK
from ..operators import matching, peers as P, profiles as PR, quality, views as V
from ..operators.rollout import spaced_sites
from ..functions.rounding import round_half_even
from .chain import Chain

ENRICHED_OUT = ("site_id", "business_type", "saturation", "footfall_multiplier", "est_revenue_lakhs",
                "est_rent_cost_lakhs", "est_roi_pct", "market_tag")


def market_enrichment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Saturation, unit economics and market tag per site and type; writes the summaries too."""
    ch = Chain(spark, source_dir)
    enriched = ch.enriched()
    ch.store.overwrite("reports/market_tag_counts", MK.tag_counts(enriched))
    ch.store.overwrite("reports/saturation_extremes", MK.saturation_extremes(enriched))
    ch.store.overwrite("reports/top_roi", MK.top_roi(enriched))
    return enriched.select(*ENRICHED_OUT)


def market_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Blue Ocean / Saturated / Growing / Low Demand per site and type."""
    return Chain(spark, source_dir).enriched().select(
        "site_id", "business_type", "viability_norm", "saturation", "market_tag")


def market_tag_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return MK.tag_counts(Chain(spark, source_dir).enriched())


def saturation_extremes(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    return MK.saturation_extremes(Chain(spark, source_dir).enriched(), k)


def top_roi(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return MK.top_roi(Chain(spark, source_dir).enriched(), k)


def blue_ocean_sites(spark: SparkSession, source_dir: str, types=None) -> DataFrame:
    return MK.blue_ocean(Chain(spark, source_dir).enriched(), types)


def rollout_plan(spark: SparkSession, source_dir: str, distance_m: float = 2 * C.SUPPLY_RADIUS_M) -> DataFrame:
    """A chain's expansion per type: the most viable Blue Ocean sites whose catchments don't overlap."""
    ch = Chain(spark, source_dir)
    ranked = MK.blue_ocean(ch.enriched()).join(ch.sites().select("site_id", "lat", "lng"), "site_id")
    settled = spaced_sites(ranked, distance_m)
    covered = settled.groupBy("business_type", F.col("taken_rank").alias("rank")).agg(
        (F.count("*") - 1).alias("covered_sites"))
    plan = ranked.join(covered, ["business_type", "rank"])
    return MK.rank_within(plan, ["business_type"], [F.asc("rank")], "pick").select(
        "business_type", "pick", "site_id", "name", "zone", "viability_norm", "covered_sites")


def supply_source_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per type, how map elements and rated places differ as supply source, and the market tags that change with it."""
    by_map, by_places = (Chain(spark, source_dir, supply_source=s) for s in ("map", "rated"))
    m, p = F.col("map_count").cast("double"), F.col("places_count").cast("double")
    counts = (by_map.supply().select("site_id", "business_type", F.col("count").alias("map_count"))
              .join(by_places.supply().select("site_id", "business_type", F.col("count").alias("places_count")),
                    ["site_id", "business_type"]))
    varied = (F.min("map_count") < F.max("map_count")) & (F.min("places_count") < F.max("places_count"))
    per_type = counts.groupBy("business_type").agg(
        F.count("*").alias("sites"), F.avg(m).alias("map_mean"), F.avg(p).alias("places_mean"),
        F.avg(F.abs(m - p)).alias("mean_difference"), F.when(varied, F.corr(m, p)).alias("correlation"))
    tags = by_map.enriched().select("site_id", "business_type", F.col("market_tag").alias("map_tag")).join(
        by_places.enriched().select("site_id", "business_type", "market_tag"), ["site_id", "business_type"])
    changed = tags.groupBy("business_type").agg(F.count_if(F.col("map_tag") != F.col("market_tag")).alias("changed_tags"))
    return per_type.join(changed, "business_type", "left").withColumn("changed_tags", F.coalesce("changed_tags", F.lit(0)))


def market_position(spark: SparkSession, source_dir: str) -> DataFrame:
    return MK.market_position(Chain(spark, source_dir).enriched())


def approx_market_quartiles(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per-type tag statistics from percentile sketches, for very many sites."""
    rows = MK.enrich(Chain(spark, source_dir).features())
    return MK.approx_tag_statistics(rows, accuracy).select(
        "business_type", "sites", "median_viability", "q25_saturation", "q75_saturation")


def approx_market_tags(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Market tags computed from the sketch statistics."""
    rows = MK.enrich(Chain(spark, source_dir).features())
    return MK.add_tags(rows, MK.approx_tag_statistics(rows, accuracy)).select(
        "site_id", "business_type", "viability_norm", "saturation", "market_tag")


# peers
def knn_peers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eight nearest other sites on eleven standardised features."""
    ch = Chain(spark, source_dir)
    zones = ch.features().select(F.col("site_id").alias("peer_id"), F.col("zone").alias("peer_zone"))
    return (ch.peer_edges().join(zones.hint("merge"), "peer_id", "left")
            .select("site_id", "rank", "peer_id", "peer_zone", round_half_even(F.col("distance"), 2).alias("distance")))


def peer_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    ch = Chain(spark, source_dir)
    f = ch.features().select(F.col("site_id").alias("peer_id"), F.col("name").alias("peer_name"),
                             F.col("zone").alias("peer_zone"),
                             F.coalesce(F.col("overall_footfall"), F.lit(0.0)).alias("peer_overall_footfall"),
                             F.coalesce(F.col("est_rent_sqft"), F.lit(0.0)).alias("peer_est_rent_sqft"))
    return (ch.peer_edges().join(f.hint("merge"), "peer_id", "left")
            .select("site_id", "rank", "peer_id", "peer_name", "peer_zone", "peer_overall_footfall",
                    "peer_est_rent_sqft", round_half_even(F.col("distance"), 2).alias("distance")))


def peer_supply_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per site and type: own count, peer mean (expected) and gap; writes peer reports."""
    ch = Chain(spark, source_dir)
    gaps = P.supply_gaps(ch.peer_means())
    ch.store.overwrite("reports/peer_lists", knn_peers(spark, source_dir))
    ch.store.overwrite("reports/peer_gap_validation", P.gap_validation(ch.peer_means()))
    stored = ch.store.overwrite("peer_gaps", gaps)
    # The enriched table, widened with expected counts and gaps.
    ch.store.overwrite("enriched_with_gaps", ch.enriched().join(
        stored.select("site_id", "business_type", "expected_count", "gap").hint("merge"), ["site_id", "business_type"], "left"))
    return stored


def peer_gap_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.gap_validation(Chain(spark, source_dir).peer_means())


def gap_insights(spark: SparkSession, source_dir: str) -> DataFrame:
    ch = Chain(spark, source_dir)
    gaps = P.supply_gaps(ch.peer_means())
    val = P.gap_validation(ch.peer_means()).select("business_type", "beats_baseline")
    top = MK.top_k(gaps, 5, [F.desc("gap"), F.desc("business_type")], ["site_id"])
    return (top.join(F.broadcast(val), "business_type", "left")
            .select("site_id", F.col("rank").cast("int").alias("rank"), "business_type", "count",
                    "expected_count", "gap", gap_class(F.col("gap")).alias("class"),
                    F.coalesce(F.col("beats_baseline"), F.lit(False)).alias("reliable")))


def underserved_sites(spark: SparkSession, source_dir: str, types=None) -> DataFrame:
    """Blue Ocean sites with fewer businesses of the type than their peers (gap >= 1)."""
    ch = Chain(spark, source_dir)
    gaps = P.supply_gaps(ch.peer_means()).drop("count")
    rows = ch.enriched().where(F.col("market_tag") == "Blue Ocean").join(gaps.hint("merge"), ["site_id", "business_type"])
    rows = rows.where(F.col("gap") >= 1)
    if types:
        rows = rows.where(F.col("business_type").isin(*types))
    ranked = MK.rank_within(rows, ["business_type"], [F.desc("gap"), F.desc("viability_norm"), F.asc("site_id")])
    return (ranked
            .select("business_type", "rank", "site_id", "name", "zone", "count", "expected_count", "gap",
                    "viability_norm", "saturation", "rent_tier"))


def zone_market_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    ch = Chain(spark, source_dir)
    gaps = P.supply_gaps(ch.peer_means()).select("site_id", "business_type", "gap")
    rows = ch.enriched().join(gaps.hint("merge"), ["site_id", "business_type"], "left")
    return rows.groupBy("zone", "business_type").agg(
        F.count(F.lit(1)).alias("sites"), F.sum("count").alias("businesses"),
        F.avg("viability_norm").alias("mean_viability"), F.avg("saturation").alias("mean_saturation"),
        F.count_if(F.col("market_tag") == "Blue Ocean").alias("blue_ocean_sites"),
        F.count_if(F.col("gap") >= 1).alias("room_sites"), F.avg("gap").alias("mean_gap"))


# profiles
def cluster_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return Chain(spark, source_dir).cluster_features()


def site_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five k-means profiles per site with rank-rule names."""
    return Chain(spark, source_dir).profiles()


def cluster_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    ch = Chain(spark, source_dir)
    clusters = ch.profiles().select("site_id", "cluster_id")
    return PR.label_sites(ch.cluster_features(), clusters)


def cluster_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    ch = Chain(spark, source_dir)
    return PR.cluster_summary(ch.cluster_features(), ch.profiles())


def kmeans_elbow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clustering cost for k = 2..10 (best of ten seeds each)."""
    ch = Chain(spark, source_dir)
    return ch.store.step("reports/kmeans_elbow", lambda: PR.elbow(ch.cluster_features()))


# views
def peak_dayparts(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.peak_dayparts(Chain(spark, source_dir).features())


def infra_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.infra_profile(Chain(spark, source_dir).infrastructure())


def top_footfall(spark: SparkSession, source_dir: str, k: int = 25) -> DataFrame:
    ch = Chain(spark, source_dir)
    return V.top_footfall(ch.features(), ch.profiles(), k)


def compare_sites(spark: SparkSession, source_dir: str) -> DataFrame:
    ch = Chain(spark, source_dir)
    return V.compare_sites(ch.raw("site_pairs"), ch.features())


def site_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    ch = Chain(spark, source_dir)
    facts = (ch.features().join(ch.profiles().select("site_id", "cluster_label").hint("merge"), "site_id", "left")
             .select("site_id", "name", "zone", "cluster_label", "overall_footfall", "est_rent_sqft",
                     "rent_tier", "offices"))
    return V.site_lookup(ch.raw("name_queries"), facts)


def fuzzy_name_join(spark: SparkSession, source_dir: str, threshold: float = 90.0) -> DataFrame:
    ch = Chain(spark, source_dir)
    return matching.fuzzy_match(ch.raw("name_queries"), ch.sites().select("site_id", "name"), threshold)


def quality_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    ch = Chain(spark, source_dir)
    return quality.quality_checks(ch.raw("localities"), ch.sites(), ch.raw("site_rates"), ch.raw("zone_rates"),
                                  ch.raw("scenarios"), ch.raw("site_pairs"), ch.box)


def approx_knn_peers(spark: SparkSession, source_dir: str) -> DataFrame:
    """About eight similar sites per site by projection windows and neighbour refinement."""
    ch = Chain(spark, source_dir)
    edges = ch.store.step("approx_peer_edges", lambda: P.approx_knn_edges(ch.features()))
    return edges.select("site_id", "rank", "peer_id", round_half_even(F.col("distance"), 2).alias("distance"))
