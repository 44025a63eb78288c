"""Radius counts around sites: infrastructure, map supply, rated supply.

All three share the grid join of ``radius``; the counts are conditional
aggregates over the joined pairs, partially aggregated before the shuffle
on site_id, then attached to every valid site so that a site with nothing
near gets 0 rather than no row.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config as C
from ..functions.formulas import density_rating, safe_ratio, viability
from ..functions.rounding import round_half_even
from .classify import category_rules, classify_elements
from .radius import pairs_within

SUPPLY_COLUMNS = ("site_id", "business_type", "count", "rating", "viability", "viability_norm")


def infrastructure_counts(sites: DataFrame, live: DataFrame,
                          categories: dict | None = None) -> DataFrame:
    """One row per site with a count column per infrastructure category."""
    categories = C.INFRA_CATEGORIES if categories is None else categories
    rules = category_rules(categories, {})
    points = classify_elements(live.where(F.col("lat").isNotNull() & F.col("lng").isNotNull()),
                               rules, keep=("lat", "lng"))
    radii = sorted({r for r, _ in categories.values()})
    pairs = pairs_within(sites, points, radii, ["element_type", "element_id"])
    counts = pairs.groupBy("site_id").agg(*[
        F.count_if(F.col("category") == name).alias(name) for name in categories])
    return (sites.select("site_id").join(counts.hint("merge"), "site_id", "left")
            .select("site_id", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n)
                                 for n in categories]))


def _all_site_types(sites: DataFrame, types) -> DataFrame:
    return sites.select("site_id", F.explode(F.array(*[F.lit(t) for t in types])).alias("business_type"))


def normalise_viability(rows: DataFrame) -> DataFrame:
    """Add viability_norm = 100 x viability / max of the type (0 when max is 0)."""
    tops = rows.groupBy("business_type").agg(F.max("viability").alias("_top"))
    norm = F.coalesce(round_half_even(safe_ratio(F.lit(100.0) * F.col("viability"), F.col("_top")), 1),
                      F.lit(0.0))
    return (rows.join(F.broadcast(tops), "business_type")
            .withColumn("viability_norm", norm).select(*SUPPLY_COLUMNS))


def map_businesses(elements: DataFrame, business: dict, radius_m: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """The map elements (nodes and ways with a position) that are businesses, a row for each of their types."""
    rules = [(bt, "business", radius_m, tests) for bt, tests in business.items()]
    placed = elements.where(F.col("element_type").isin("node", "way")
                            & F.col("lat").isNotNull() & F.col("lng").isNotNull())
    return classify_elements(placed, rules, keep=("lat", "lng", *keep))


def supply_change(sites: DataFrame, states: DataFrame, start: str = "start", end: str = "end",
                  business: dict | None = None, radius_m: int = C.SUPPLY_RADIUS_M) -> DataFrame:
    """Businesses near each site at two instants, and how many appeared and vanished in between.

    ``states`` holds the elements live at either instant, each with boolean columns
    for both (``snapshot.states_at``), so both are counted by one radius join. An
    element near a site in two versions is still one business.
    """
    business = C.BUSINESS_TAGS if business is None else business
    points = map_businesses(states, business, radius_m, (start, end))
    pairs = pairs_within(sites, points, [radius_m], ["element_type", "element_id"])
    # Elements with one version at both instants are counted at once; only the others are told apart.
    same = F.col(start) & F.col(end)
    element = F.when(~same, F.struct("element_type", "element_id")).alias("element")
    near = pairs.groupBy("site_id", F.col("category").alias("business_type"), element).agg(
        F.count_if(same).alias("kept"), F.max(start).cast("long").alias("was"), F.max(end).cast("long").alias("now"))
    changed = F.col("element").isNotNull()
    counts = near.groupBy("site_id", "business_type").agg(
        F.sum(F.when(changed, F.col("was")).otherwise(F.col("kept"))).alias("count_start"),
        F.sum(F.when(changed, F.col("now")).otherwise(F.col("kept"))).alias("count_end"),
        F.count_if(changed & (F.col("now") > F.col("was"))).alias("appeared"),
        F.count_if(changed & (F.col("now") < F.col("was"))).alias("vanished"))
    return _all_site_types(sites, business).join(counts.hint("merge"), ["site_id", "business_type"], "left").select(
        "site_id", "business_type",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("count_start", "count_end", "appeared", "vanished")])


def map_supply(sites: DataFrame, live: DataFrame, business: dict | None = None,
               radius_m: int = C.SUPPLY_RADIUS_M) -> DataFrame:
    """Business counts from live map elements (nodes and ways) with stand-in ratings."""
    business = C.BUSINESS_TAGS if business is None else business
    points = map_businesses(live, business, radius_m)
    pairs = pairs_within(sites, points, [radius_m], ["element_type", "element_id"])
    counts = pairs.groupBy("site_id", F.col("category").alias("business_type")).agg(
        F.count(F.lit(1)).alias("count"))
    rows = (_all_site_types(sites, business).join(counts.hint("merge"), ["site_id", "business_type"], "left")
            .withColumn("count", F.coalesce(F.col("count"), F.lit(0)).cast("bigint"))
            .withColumn("rating", density_rating(F.col("count")))
            .withColumn("viability", viability(F.col("count"), F.col("rating"))))
    return normalise_viability(rows)


def rated_supply(sites: DataFrame, places: DataFrame, types=C.BUSINESS_TYPES,
                 radius_m: int = C.SUPPLY_RADIUS_M) -> DataFrame:
    """Business counts and mean ratings from current rated places."""
    pts = (places.where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
           .select("place_id", "lat", "lng", "rating",
                   F.explode(F.array_distinct(F.filter(F.col("types"), lambda t: t.isin(*types))))
                   .alias("business_type"))
           .withColumn("radius_m", F.lit(int(radius_m))))
    pairs = pairs_within(sites, pts, [radius_m], ["place_id"])
    # Ratings are summed as exact decimals so the mean does not depend on
    # the order in which partitions are added up.
    mean = (F.sum(F.col("rating").cast("decimal(20,9)")).cast("double")
            / F.count("rating").cast("double"))
    agg = pairs.groupBy("site_id", "business_type").agg(
        F.count(F.lit(1)).alias("count"), mean.alias("_mean"))
    r = (F.when(F.col("count") == 0, F.lit(0.0))
         .otherwise(F.coalesce(F.col("_mean"), F.lit(C.UNRATED_DEFAULT))))
    rows = (_all_site_types(sites, types).join(agg.hint("merge"), ["site_id", "business_type"], "left")
            .withColumn("count", F.coalesce(F.col("count"), F.lit(0)).cast("bigint"))
            .withColumn("_r", r)
            .withColumn("rating", round_half_even(F.col("_r"), 2))
            .withColumn("viability", viability(F.col("count"), F.col("_r"))))
    return normalise_viability(rows)


def _hash_unit(seed: int, salt: str):
    """Uniform draw in [0, 1) from (seed, site_id, business_type, salt)."""
    h = F.xxhash64(F.lit(int(seed)), F.col("site_id"), F.col("business_type"), F.lit(salt))
    return (F.pmod(h, F.lit(1 << 52)).cast("double") / F.lit(float(1 << 52)))


def synthetic_supply(sites: DataFrame, seed: int = 42, zone_multiplier: dict | None = None,
                     ranges: dict | None = None) -> DataFrame:
    """Stand-in counts and ratings per site and type, drawn from a hash of the key.

    Draws depend only on (seed, site_id, business_type), never on row order,
    so reruns and repartitioning give identical rows.
    """
    ranges = C.SYNTHETIC_COUNT_RANGE if ranges is None else ranges
    zone_multiplier = zone_multiplier or {}
    lo = F.element_at(F.create_map(*[x for t, (a, _) in ranges.items() for x in (F.lit(t), F.lit(a))]),
                      F.col("business_type"))
    hi = F.element_at(F.create_map(*[x for t, (_, b) in ranges.items() for x in (F.lit(t), F.lit(b))]),
                      F.col("business_type"))
    mult = F.lit(1.0)
    for zone, m in zone_multiplier.items():
        mult = F.when(F.col("zone") == zone, F.lit(float(m))).otherwise(mult)
    u = lo + F.floor(_hash_unit(seed, "count") * (hi - lo + 1))
    count = F.floor(u * mult).cast("bigint")
    r_lo, r_hi = C.SYNTHETIC_RATING_RANGE
    rating = round_half_even(F.lit(r_lo) + _hash_unit(seed, "rating") * F.lit(r_hi - r_lo), 1)
    rows = (sites.select("site_id", "zone", F.explode(F.array(*[F.lit(t) for t in ranges])).alias("business_type"))
            .withColumn("count", count)
            .withColumn("rating", F.when(F.col("count") == 0, F.lit(0.0)).otherwise(rating))
            .withColumn("viability", viability(F.col("count"), F.col("rating"))))
    return normalise_viability(rows)


def supply_wide(supply: DataFrame, types=C.BUSINESS_TYPES) -> DataFrame:
    """Long supply rows -> one row per site with {type}_{measure} columns."""
    aggs = []
    for bt in types:
        for m in C.SUPPLY_MEASURES:
            aggs.append(F.max(F.when(F.col("business_type") == bt, F.col(m))).alias(f"{bt}_{m}"))
    return supply.groupBy("site_id").agg(*aggs)


def supply_long(wide: DataFrame, types=C.BUSINESS_TYPES) -> DataFrame:
    """Inverse of ``supply_wide``."""
    entries = [F.struct(F.lit(bt).alias("business_type"),
                        *[F.col(f"{bt}_{m}").alias(m) for m in C.SUPPLY_MEASURES]) for bt in types]
    return wide.select("site_id", F.explode(F.array(*entries)).alias("e")).select("site_id", "e.*")
