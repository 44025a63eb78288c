"""Feature merge: join sources to sites, drop sparse sites, fill gaps.

The merged table has one row per valid site and 55 features: 13
infrastructure counts, 40 supply columns and the property rate and rent.
A site missing more than 40% of them is dropped; remaining gaps are filled
with the zone median, then with the median of the zone-filled column over
all kept sites.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config as C
from ..functions.rounding import round_half_even
from .quantiles import approx_quantiles, exact_quantiles

SITE_COLUMNS = ("site_id", "name", "ward", "lat", "lng", "zone")


def join_sources(sites: DataFrame, infrastructure: DataFrame, supply_wide: DataFrame,
                 rent: DataFrame) -> DataFrame:
    """Left-join the three sources to the valid sites on site_id.

    All have a row per site and compress well, so they are merged rather than
    broadcast on the strength of their file sizes.
    """
    merged = (sites.select(*SITE_COLUMNS)
              .join(infrastructure.hint("merge"), "site_id", "left")
              .join(supply_wide.hint("merge"), "site_id", "left")
              .join(rent.drop("name").hint("merge"), "site_id", "left"))
    feats = [F.col(c).cast("double").alias(c) for c in C.MERGED_FEATURES]
    return merged.select(*SITE_COLUMNS, *feats, "rent_tier")


def missing_count(features=C.MERGED_FEATURES):
    return reduce(lambda a, b: a + b, [F.col(c).isNull().cast("int") for c in features])


def mark_sparse(joined: DataFrame, fraction: float = C.SPARSE_FRACTION) -> DataFrame:
    n = len(C.MERGED_FEATURES)
    return (joined.withColumn("missing", missing_count().cast("bigint"))
            .withColumn("_sparse", F.col("missing") > F.lit(fraction * n)))


def dropped_sites(marked: DataFrame) -> DataFrame:
    n = len(C.MERGED_FEATURES)
    return (marked.where(F.col("_sparse"))
            .select("site_id", "name", "zone", "missing",
                    round_half_even(F.col("missing") / F.lit(float(n)), 3).alias("missing_fraction")))


def _long(df: DataFrame, features, keys=("site_id", "zone")) -> DataFrame:
    entries = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in features]
    return df.select(*keys, F.explode(F.array(*entries)).alias("e")).select(*keys, "e.feature", "e.value")


def null_counts(df: DataFrame, features=C.MERGED_FEATURES) -> dict[str, int]:
    """Nulls per feature (one aggregate; a result of one row per feature)."""
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in features]).first()
    return {c: int(row[c]) for c in features}


def impute_medians(kept: DataFrame, features=C.MERGED_FEATURES,
                   nulls: dict[str, int] | None = None) -> DataFrame:
    """Fill nulls by the zone median, then by the global median of the zone-filled column.

    Only features that have nulls are touched. The zone medians have one row
    per (zone, feature) and grow with the zones, so the join is left to
    adaptive planning; the global medians (one row per feature) are broadcast.
    """
    nulls = null_counts(kept, features) if nulls is None else nulls
    gaps = [c for c in features if nulls.get(c, 0) > 0]
    if not gaps:
        return kept
    longf = _long(kept, gaps)
    zmed = (exact_quantiles(longf.where(F.col("zone").isNotNull()), ["zone", "feature"], "value",
                            {"median": 0.5}).select("zone", "feature", "median"))
    zfill = (longf.join(zmed, ["zone", "feature"], "left")
             .withColumn("value", F.coalesce(F.col("value"), F.col("median"))).drop("median"))
    gmed = exact_quantiles(zfill, ["feature"], "value", {"median": 0.5}).select(
        "feature", F.col("median").alias("gmedian"))
    filled = (zfill.join(F.broadcast(gmed), "feature", "left")
              .withColumn("value", F.coalesce(F.col("value"), F.col("gmedian"))))
    wide = filled.groupBy("site_id").agg(*[
        F.max(F.when(F.col("feature") == c, F.col("value"))).alias(c) for c in gaps])
    rest = [c for c in kept.columns if c not in gaps]
    return kept.select(*rest).join(wide.hint("merge"), "site_id", "left").select(*kept.columns)


def value_origins(kept: DataFrame, filled: DataFrame, features=C.MERGED_FEATURES) -> DataFrame:
    """(site_id, name, zone, feature, value, origin) of the filled table.

    ``origin`` is file for a value that the kept rows had, zone for one filled with its zone's median, else global.
    """
    had = kept.select("site_id", *[F.col(c).isNotNull().alias(f"_had_{c}") for c in features])
    zones = kept.where("zone is not null").groupBy("zone").agg(*[(F.count(c) > 0).alias(f"_zone_{c}") for c in features])
    entries = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"),
                        F.when(F.col(f"_had_{c}"), "file").when(F.col(f"_zone_{c}"), "zone").otherwise("global").alias("origin"))
               for c in features]
    # Flags take next to no room in files, so tables of them are merged rather than broadcast.
    rows = filled.join(had.hint("merge"), "site_id").join(zones.hint("merge"), "zone", "left")
    return rows.select("site_id", "name", "zone", F.explode(F.array(*entries)).alias("e")).select("site_id", "name", "zone", "e.*")


def zone_medians_approx(kept: DataFrame, features=C.MERGED_FEATURES, accuracy: int = 10_000,
                        exact_upto: int = 100) -> DataFrame:
    """Per (zone, feature) median: exact for up to ``exact_upto`` values, else approximate."""
    longf = _long(kept.where(F.col("zone").isNotNull()), features)
    sizes = longf.groupBy("zone", "feature").agg(F.count("value").alias("non_null"))
    tagged = longf.join(sizes, ["zone", "feature"])
    small = exact_quantiles(tagged.where(F.col("non_null") <= exact_upto), ["zone", "feature"], "value",
                            {"median": 0.5}).select("zone", "feature", "median")
    large = approx_quantiles(tagged.where(F.col("non_null") > exact_upto), ["zone", "feature"], "value",
                             {"median": 0.5}, accuracy).select("zone", "feature", "median")
    return (sizes.join(small.unionByName(large), ["zone", "feature"], "left")
            .select("zone", "feature", "non_null", "median"))


def null_profile(joined_marked: DataFrame, filled: DataFrame, features=C.MERGED_FEATURES) -> DataFrame:
    """Per feature: sites, kept sites, nulls after the joins and after filling."""
    spark = joined_marked.sparkSession
    before = joined_marked.agg(F.count(F.lit(1)).alias("n"),
                               *[F.count_if(F.col(c).isNull()).alias(c) for c in features]).first()
    after = filled.agg(F.count(F.lit(1)).alias("n"),
                       *[F.count_if(F.col(c).isNull()).alias(c) for c in features]).first()
    rows = [(c, int(before["n"]), int(after["n"]), int(before[c]), int(after[c])) for c in features]
    return spark.createDataFrame(
        rows, "feature string, sites_joined bigint, sites_kept bigint, nulls_joined bigint, nulls_filled bigint")
