"""Spatial range join: points within a per-row radius of each site.

Spark has no spatial index, and a bare distance predicate plans as a nested
loop. Instead both sides are keyed by grid cells: each point falls in one
cell of a grid whose cell is at least one radius wide, and each site lists
the cells its circle can touch (exact latitude bound, longitude bound
widened by 1/cos of the highest latitude of the circle, wrapped at ±180°).
The equi-join on (radius, cell) is then filtered by exact haversine
distance. Each (site, point) pair is produced at most once because a point
has one cell and a site lists each cell once.

Hot cells (a bulk import packed into one block, or many sites downtown) are
split on both sides: a cell with more than ``cell_target`` points spreads them
over ceil(n/target) buckets in which its sites are repeated, and likewise for
its sites beyond ``site_target``. So no task compares more than the two targets'
product. The lists of hot cells have at most a row per target.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import EARTH_RADIUS_M
from ..functions.geo import haversine_m

CELL = ["radius_m", "_ci", "_cj"]
DEG_M = EARTH_RADIUS_M * math.pi / 180.0
DEFAULT_CELL_TARGET = 200_000
DEFAULT_SITE_TARGET = 2_000


def grid_cells(radius_m: int) -> int:
    """Number of cells around a circle of latitude for one radius."""
    return max(1, int(math.floor(360.0 * DEG_M / radius_m)))


def _cell_deg(radius_col):
    n = F.greatest(F.lit(1), F.floor(F.lit(360.0 * DEG_M) / radius_col.cast("double")))
    return n, F.lit(360.0) / n


def point_cells(points: DataFrame) -> DataFrame:
    n, size = _cell_deg(F.col("radius_m"))
    return (points
            .withColumn("_ci", F.floor((F.col("lat") + 90.0) / size))
            .withColumn("_cj", F.pmod(F.floor((F.col("lng") + 180.0) / size), n)))


def site_cells(sites: DataFrame, radii: list[int]) -> DataFrame:
    """Sites exploded to every (radius, cell) their circle can touch."""
    s = sites.select("site_id", F.col("lat").alias("_slat"), F.col("lng").alias("_slng"),
                     F.explode(F.array(*[F.lit(int(r)) for r in sorted(set(radii))])).alias("radius_m"))
    n, size = _cell_deg(F.col("radius_m"))
    ang = F.col("radius_m").cast("double") / F.lit(EARTH_RADIUS_M)
    dlat = F.degrees(ang) + F.lit(1e-9)
    top = F.least(F.lit(90.0), F.abs(F.col("_slat")) + dlat)
    ratio = F.sin(ang / 2) / F.cos(F.radians(top))
    dlng = F.when((top >= 89.999999) | (ratio >= 1.0), F.lit(360.0)).otherwise(
        F.degrees(2 * F.asin(ratio)) + F.lit(1e-9))
    i0 = F.floor((F.col("_slat") - dlat + 90.0) / size)
    i1 = F.floor((F.col("_slat") + dlat + 90.0) / size)
    j0 = F.floor((F.col("_slng") - dlng + 180.0) / size)
    j1 = F.floor((F.col("_slng") + dlng + 180.0) / size)
    j1 = F.least(j1, j0 + n - 1)
    return (s
            .withColumn("_ci", F.explode(F.sequence(i0, i1)))
            .withColumn("_cj", F.explode(F.array_distinct(
                F.transform(F.sequence(j0, j1), lambda j: F.pmod(j, n))))))


def hot_cells(rows: DataFrame, target: int, name: str) -> DataFrame:
    """Cells with more than ``target`` rows, and in how many buckets these are to be dealt."""
    return (rows.groupBy(*CELL).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > target)
            .select(*CELL, F.ceil(F.col("_n") / F.lit(float(target))).cast("int").alias(name)))


def pairs_within(sites: DataFrame, points: DataFrame, radii: list[int],
                 point_key: list[str], cell_target: int = DEFAULT_CELL_TARGET,
                 site_target: int = DEFAULT_SITE_TARGET) -> DataFrame:
    """(site_id, point columns) for every point within its radius_m of a site.

    ``points`` needs lat, lng, radius_m and the key columns; rows with a null
    position are ignored. ``radii`` lists every radius value present.
    """
    pts = point_cells(points.where(F.col("lat").isNotNull() & F.col("lng").isNotNull()))
    near = site_cells(sites, radii)
    hot = [F.broadcast(hot_cells(pts, cell_target, "_points")), F.broadcast(hot_cells(near, site_target, "_sites"))]

    def dealt(rows: DataFrame, key: list[str], own: str, other: str) -> DataFrame:
        """Rows in one bucket of their own side and in every bucket of the other side."""
        for h in hot:
            rows = rows.join(h, CELL, "left")
        bucket = F.pmod(F.xxhash64(*key), F.coalesce(F.col(own), F.lit(1)))
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce(F.col(other), F.lit(1)).cast("long") - 1))
        return rows.withColumn(f"_b{own}", bucket).withColumn(f"_b{other}", every).drop("_points", "_sites")

    # Sites are many times larger once they list their cells, which size estimates
    # don't see, so the join is told to sort and merge rather than broadcast them.
    joined = dealt(near, ["site_id"], "_sites", "_points").join(
        dealt(pts, point_key, "_points", "_sites").hint("merge"), [*CELL, "_b_sites", "_b_points"])
    dist = haversine_m(F.col("_slat"), F.col("_slng"), F.col("lat"), F.col("lng"))
    return (joined.where(dist <= F.col("radius_m").cast("double"))
            .drop("_ci", "_cj", "_b_sites", "_b_points", "_slat", "_slng"))
