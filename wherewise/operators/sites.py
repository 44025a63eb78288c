"""Site catalog: collapse repeats, quarantine bad coordinates, zone counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import CoordinateBox
from .quantiles import exact_quantiles

SITE_COLUMNS = ("site_id", "name", "ward", "lat", "lng", "zone")


def collapse_sites(localities: DataFrame) -> DataFrame:
    """One row per site_id; repeated rows are copies, so any one serves.

    The smallest row wins so the choice is deterministic even if a bad feed
    ever carried two different rows for one id.
    """
    rest = [c for c in SITE_COLUMNS if c != "site_id"]
    return (localities.groupBy("site_id")
            .agg(F.min(F.struct(*rest)).alias("r"))
            .select("site_id", *[F.col(f"r.{c}").alias(c) for c in rest]))


def _in_box(box: CoordinateBox):
    return (F.col("lat").between(box.lat_min, box.lat_max)
            & F.col("lng").between(box.lng_min, box.lng_max))


def coordinate_problem(box: CoordinateBox):
    """NULL for a usable position, else the quarantine reason."""
    return (F.when(F.col("lat").isNull() | F.col("lng").isNull(), "missing_coordinates")
            .when(~_in_box(box), "out_of_box"))


def split_sites(localities: DataFrame, box: CoordinateBox = CoordinateBox()
                ) -> tuple[DataFrame, DataFrame]:
    """(valid sites, quarantined site ids with a reason)."""
    sites = collapse_sites(localities).withColumn("_problem", coordinate_problem(box))
    valid = sites.where(F.col("_problem").isNull()).select(*SITE_COLUMNS)
    quarantine = (sites.where(F.col("_problem").isNotNull())
                  .select("site_id", "name", F.col("_problem").alias("reason")))
    return valid, quarantine


def swapped_sites(localities: DataFrame, least: int = 3) -> DataFrame:
    """Sites that lie nearer to their zone's centre with latitude and longitude exchanged.

    The centre is the median of each coordinate. Zones of fewer than ``least`` sites are not judged.
    """
    sites = localities.where("lat is not null and lng is not null and zone is not null").select(*SITE_COLUMNS).distinct()
    lat, lng = (exact_quantiles(sites, ["zone"], c, {f"_{c}": 0.5}) for c in ("lat", "lng"))
    rows = sites.join(lat.where(F.col("n") >= least).drop("n"), "zone").join(lng.drop("n"), "zone")

    def offset(a, b):
        return F.abs(F.col(a) - F.col("_lat")) + F.abs(F.col(b) - F.col("_lng"))

    return (rows.select("site_id", "name", "zone", "lat", "lng", offset("lat", "lng").alias("offset"),
                        offset("lng", "lat").alias("swapped_offset")).where("swapped_offset < offset"))


def zone_counts(sites: DataFrame) -> DataFrame:
    """Valid sites per zone; a null zone is one group."""
    return sites.groupBy("zone").agg(F.count(F.lit(1)).alias("sites"))
