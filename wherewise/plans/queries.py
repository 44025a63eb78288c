"""Ingest and feature jobs, each a function of (spark, source_dir).

``source_dir`` holds the raw tables as ``<name>.parquet``. Every job reads
the step store of that data set (see ``Chain``), builds what it needs and
returns its result as a DataFrame.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import config as C
from ..functions.formulas import rent_tier
from ..functions.rounding import round_half_even
from ..operators import merge as M
from ..operators import sites as S
from ..operators import snapshot
from ..operators import supply as SU
from ..operators.classify import classify_elements
from ..sources.tables import SCHEMAS, read_csv, wide_supply_schema, write_csv
from .chain import Chain

FOOTFALL_OUT = ("site_id",) + C.FOOTFALL_SCORES


def ingest_localities(spark: SparkSession, source_dir: str, box: C.CoordinateBox = C.CoordinateBox()) -> DataFrame:
    """Clean site catalog: one row per site with coordinates inside the box (sites table)."""
    return Chain(spark, source_dir, box=box, force=True).sites()


def quarantined_sites(spark: SparkSession, source_dir: str) -> DataFrame:
    """Site ids rejected by the ingest, with the reason."""
    return Chain(spark, source_dir).quarantine()


def zone_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid sites per zone (null zone as one group)."""
    return S.zone_counts(Chain(spark, source_dir).sites())


def poi_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the map change log into the point-of-interest table; return the live rows."""
    return snapshot.live_elements(Chain(spark, source_dir).element_state())


def place_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert rated-place fetches into the places table; return the current listings."""
    return Chain(spark, source_dir).places()


def poi_classify(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every (live element, category) whose tag tests pass."""
    live = Chain(spark, source_dir).live_elements()
    return classify_elements(live).select("element_type", "element_id", "category", "kind")


def infrastructure_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Thirteen radius counts of live map elements per valid site."""
    return Chain(spark, source_dir).infrastructure()


def supply_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Business counts within 800 m from live map elements, with stand-in ratings."""
    return Chain(spark, source_dir, supply_source="map").supply()


def rated_supply_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Business counts and mean ratings within 800 m from current rated places."""
    return Chain(spark, source_dir, supply_source="rated").supply()


def synthetic_supply(spark: SparkSession, source_dir: str, seed: int = 42,
                     zone_multiplier: dict[str, float] | None = None) -> DataFrame:
    """Hash-seeded stand-in supply per valid site and business type, scaled by zone."""
    return Chain(spark, source_dir, supply_source="synthetic", seed=seed, zone_multiplier=zone_multiplier).supply()


def rent_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Property rate, rent per square foot and rent tier per valid site."""
    return Chain(spark, source_dir).rent()


def merge_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The merged, filled feature table with footfall scores."""
    return Chain(spark, source_dir).features()


def footfall_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Six daypart footfall scores per kept site."""
    return Chain(spark, source_dir).features().select(*FOOTFALL_OUT)


def dropped_sites(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sites dropped by the merge because more than 40% of features are missing."""
    return Chain(spark, source_dir).dropped()


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per merged feature: nulls after the joins and after filling."""
    ch = Chain(spark, source_dir)
    return M.null_profile(ch.merged(), ch.filled())


def approx_zone_medians(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per zone and feature, approximate medians (exact up to 100 values)."""
    ch = Chain(spark, source_dir)
    kept = ch.merged().where(~F.col("_sparse"))
    return M.zone_medians_approx(kept)


def wide_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """The long supply table as one wide row per site, also written as headed CSV."""
    ch = Chain(spark, source_dir)
    wide = SU.supply_wide(ch.supply()).select("site_id", *C.SUPPLY_COLUMNS)
    path = ch.store.path("exports/supply_wide_csv")
    write_csv(wide, path)
    return wide


def supply_change(spark: SparkSession, source_dir: str, start: datetime = datetime(2021, 1, 1, tzinfo=timezone.utc),
                  end: datetime | None = None) -> DataFrame:
    """Businesses of each type around every site at two instants, with those that appeared and vanished.

    Without ``end`` the second instant is after the last edit.
    """
    ch = Chain(spark, source_dir)
    states = snapshot.states_at(ch.raw("map_elements"), {"start": start, "end": end})
    return SU.supply_change(ch.sites(), states)


def swapped_sites(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog sites whose latitude and longitude look swapped, judged by the other sites of their zone."""
    return S.swapped_sites(Chain(spark, source_dir).raw("localities"))


def merge_text_files(spark: SparkSession, source_dir: str, target_dir: str) -> DataFrame:
    """The merged features built from headed comma-separated text, and where each value comes from.

    ``source_dir`` holds localities.csv, infrastructure.csv, supply.csv (one wide row per site) and site_rates.csv.
    A rate is found by exactly equal name; a null or 0 rate is missing. ``target_dir`` receives the merged
    table as text in ``merged.csv`` and the sites dropped for missing features in ``dropped``.
    """
    infra = T.StructType([T.StructField("site_id", T.LongType()), *[T.StructField(c, T.LongType()) for c in C.INFRA_FEATURES]])
    sites, infrastructure, supply, rates = (read_csv(spark, f"{source_dir}/{name}.csv", schema) for name, schema in (
        ("localities", SCHEMAS["localities"]), ("infrastructure", infra), ("supply", wide_supply_schema()),
        ("site_rates", SCHEMAS["site_rates"])))
    rate = F.when(F.col("reckoner_rate") != 0, F.col("reckoner_rate"))
    rent = round_half_even(F.col("reckoner_rate") * F.lit(C.RENT_FACTOR), 1)
    rents = (sites.select("site_id", "name").join(rates.hint("merge"), "name").withColumn("reckoner_rate", rate).withColumn("est_rent_sqft", rent)
             .withColumn("rent_tier", F.when(F.col("est_rent_sqft").isNotNull(), rent_tier(F.col("est_rent_sqft")))))
    M.mark_sparse(M.join_sources(sites, infrastructure, supply, rents)).write.mode("overwrite").parquet(f"{target_dir}/joined")
    joined = spark.read.parquet(f"{target_dir}/joined")
    M.dropped_sites(joined).write.mode("overwrite").parquet(f"{target_dir}/dropped")
    kept = joined.where("not _sparse").drop("_sparse", "missing")
    M.impute_medians(kept).write.mode("overwrite").parquet(f"{target_dir}/filled")
    filled = spark.read.parquet(f"{target_dir}/filled")
    write_csv(filled, f"{target_dir}/merged.csv")
    return M.value_origins(kept, filled)
