"""Expansion plans: the best-ranked sites that keep a distance from each other.

Going through ranked sites one by one, a site is taken unless a taken one is too
near. The same choice is made here in rounds over all sites together: a site is
settled once all better sites near it are. The map is cut into cells in which all
sites are too near each other, so only the best open site of a cell can be taken
next, and sites are compared with such leaders of nearby cells, never with all
others around them. A crowded cell costs no more than its number of sites.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import EARTH_RADIUS_M
from ..functions.geo import haversine_m
from ..sources.store import checkpoint_dir

CELL = ["_row", "_cell"]


def _row_cells(row: Column, height: float) -> Column:
    """Number of cells in a row of the map, each at most as wide as it is high."""
    edge = F.least(F.abs(row * height - 90.0), F.abs((row + 1) * height - 90.0))
    # A row across the equator is widest there.
    widest = F.when((row * height < 90.0) & ((row + 1) * height > 90.0), F.lit(0.0)).otherwise(edge)
    return F.greatest(F.lit(1), F.ceil(F.cos(F.radians(widest)) * (360.0 / height))).cast("long")


def _cell(lng: Column, cells: Column) -> Column:
    return F.floor((lng + 180.0) / 360.0 * cells)


def in_cells(sites: DataFrame, distance_m: float) -> DataFrame:
    """Sites with their cell; two sites of one cell are always within the distance."""
    height = _height(distance_m)
    rows = sites.withColumn("_row", F.floor((F.col("lat") + 90.0) / height))
    cells = _row_cells(F.col("_row"), height)
    return rows.withColumn("_cell", F.pmod(_cell(F.col("lng"), cells), cells))


def _height(distance_m: float) -> float:
    """Height of a cell in degrees, so that its diagonal is just below the distance."""
    return 0.999 * math.degrees(distance_m / EARTH_RADIUS_M) / math.sqrt(2)


def around(sites: DataFrame, distance_m: float) -> DataFrame:
    """Sites repeated for every cell that the circle around them can touch."""
    height, reach = _height(distance_m), math.degrees(distance_m / EARTH_RADIUS_M) + 1e-9
    low, high = F.col("lat") - reach, F.col("lat") + reach
    ratio = F.sin(F.radians(F.lit(reach / 2))) / F.cos(F.radians(F.least(F.lit(90.0), F.abs(F.col("lat")) + reach)))
    wide = F.when(F.coalesce((ratio >= 1) | (ratio <= 0), F.lit(True)) | (low <= -90) | (high >= 90), F.lit(360.0)).otherwise(
        F.degrees(2 * F.asin(ratio)) + 1e-9)
    rows = sites.withColumn("_wide", wide).withColumn("_row", F.explode(F.sequence(
        F.floor((F.greatest(low, F.lit(-90.0)) + 90.0) / height), F.floor((F.least(high, F.lit(90.0)) + 90.0) / height))))
    cells = _row_cells(F.col("_row"), height)
    first, last = _cell(F.col("lng") - F.col("_wide"), cells), _cell(F.col("lng") + F.col("_wide"), cells)
    touched = F.array_distinct(F.transform(F.sequence(first, F.least(last, first + cells - 1)), lambda j: F.pmod(j, cells)))
    return rows.withColumn("_cell", F.explode(touched)).drop("_wide")


def near(left: DataFrame, right: DataFrame, group: str, distance_m: float) -> DataFrame:
    """Rows l and r of one group within the distance; ``left`` lies in cells, ``right`` reaches around."""
    same = [F.col(f"l.{c}") == F.col(f"r.{c}") for c in (group, *CELL)]
    apart = haversine_m(F.col("l.lat"), F.col("l.lng"), F.col("r.lat"), F.col("r.lng"))
    return left.alias("l").join(right.alias("r"), same).where(apart <= distance_m)


def spaced_sites(ranked: DataFrame, distance_m: float, group: str = "business_type") -> DataFrame:
    """Per group, the site that takes or covers each site: (group, site_id, rank, taken_rank).

    ``ranked`` has the group, site_id, lat, lng and a ``rank`` without ties. A taken
    site has its own rank as ``taken_rank``, a covered one that of the best taken
    site within the distance.
    """
    checkpoint_dir(ranked.sparkSession)
    every = in_cells(ranked.select(group, "site_id", "rank", "lat", "lng"), distance_m).checkpoint()
    left, taken = every, None
    while not left.isEmpty():
        leaders = around(left.groupBy(group, *CELL).agg(F.min_by(F.struct("rank", "lat", "lng"), "rank").alias("s"))
                         .select(group, "s.*"), distance_m)
        better = near(left, leaders, group, distance_m).where("l.rank < r.rank").select(f"r.{group}", "r.rank").distinct()
        new = (leaders.select(group, "rank", "lat", "lng").distinct().join(better, [group, "rank"], "left_anti")).checkpoint()
        settled = near(left, around(new, distance_m), group, distance_m).select(f"l.{group}", "l.rank").distinct()
        left = left.join(settled, [group, "rank"], "left_anti").checkpoint()
        taken = new if taken is None else taken.unionByName(new)
    if taken is None:
        return every.select(group, "site_id", "rank", F.col("rank").alias("taken_rank"))
    by = near(every, around(taken, distance_m), group, distance_m).groupBy(f"l.{group}", "l.site_id", "l.rank").agg(
        F.min("r.rank").alias("first"), F.max(F.col("l.rank") == F.col("r.rank")).alias("own"))
    return by.select(group, "site_id", "rank", F.when(F.col("own"), F.col("rank")).otherwise(F.col("first")).alias("taken_rank"))
