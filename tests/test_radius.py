"""Grid radius join against a brute-force distance check, with edge rows."""

import math

from pyspark.sql import functions as F

from wherewise.operators.radius import pairs_within

R = 6_371_000.0


def hav(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    x = math.sin(math.radians(c - a) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * R * math.asin(math.sqrt(min(1.0, x)))


def _offset(lat, lng, metres_north=0.0, metres_east=0.0):
    dlat = metres_north / (R * math.pi / 180)
    dlng = metres_east / (R * math.pi / 180 * math.cos(math.radians(lat)))
    lng2 = lng + dlng
    if lng2 > 180:
        lng2 -= 360
    return lat + dlat, lng2


def test_grid_join_equals_brute_force(spark):
    sites = [(1, 19.0, 72.8), (2, 19.0, 179.9995), (3, 60.0, 10.0), (4, -33.9, 151.2), (5, 0.0, 0.0)]
    points = []
    pid = 0
    for sid, lat, lng in sites[:4]:
        for metres in (499.0, 500.0, 501.0, 999.0, 1001.0, 1999.0, 2001.0):
            for north, east in ((metres, 0.0), (0.0, metres), (-metres * 0.7071, metres * 0.7071)):
                a, b = _offset(lat, lng, north, east)
                for radius in (500, 1000, 2000):
                    pid += 1
                    points.append((pid, a, b, radius))
    # A point across the antimeridian from site 2, and one with no position.
    points.append((10_000, 19.0, -179.9995, 1000))
    points.append((10_001, None, None, 1000))
    sdf = spark.createDataFrame(sites, "site_id long, lat double, lng double")
    pdf = spark.createDataFrame(points, "pid long, lat double, lng double, radius_m int")
    got = sorted((r["site_id"], r["pid"]) for r in pairs_within(sdf, pdf, [500, 1000, 2000], ["pid"], cell_target=5).collect())
    want = sorted((s, p) for s, a, b in sites for p, c, d, r in points
                  if c is not None and hav(a, b, c, d) <= r)
    assert got == want
    assert (2, 10_000) in got


def test_hot_cell_salting_keeps_every_pair_once(spark):
    sites = spark.createDataFrame([(1, 19.0, 72.8), (2, 19.001, 72.801)], "site_id long, lat double, lng double")
    pts = spark.range(3000).select(F.col("id").alias("pid"), (F.lit(19.0) + F.col("id") * 1e-7).alias("lat"),
                                   F.lit(72.8).alias("lng"), F.lit(500).alias("radius_m"))
    out = pairs_within(sites, pts, [500], ["pid"], cell_target=100)
    assert out.count() == 6000
    assert out.select("site_id", "pid").distinct().count() == 6000


def test_crowded_cells_are_split_on_both_sides(spark):
    sites = spark.range(500).select(F.col("id").alias("site_id"), (F.lit(19.0) + F.col("id") * 1e-7).alias("lat"), F.lit(72.8).alias("lng"))
    pts = spark.range(700).select(F.col("id").alias("pid"), (F.lit(19.0) + F.col("id") * 1e-5).alias("lat"),
                                  F.lit(72.8).alias("lng"), F.lit(500).alias("radius_m"))
    one, split = (pairs_within(sites, pts, [500], ["pid"], cell_target=c, site_target=s) for c, s in ((10**6, 10**6), (50, 40)))
    a, b = (sorted((r["site_id"], r["pid"]) for r in d.select("site_id", "pid").collect()) for d in (one, split))
    assert a == b and len(set(a)) == len(a) > 100_000


def test_counts_do_not_change_under_repartition(spark):
    from conftest import data_dir
    from wherewise.operators.supply import infrastructure_counts
    from wherewise.plans.chain import Chain
    ch = Chain(spark, data_dir("odd"))
    a = infrastructure_counts(ch.sites(), ch.live_elements())
    b = infrastructure_counts(ch.sites().repartition(7), ch.live_elements().repartition(11, "element_id"))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_sites_are_not_broadcast_with_their_cells(spark):
    sites = spark.createDataFrame([(1, 19.0, 72.8)], "site_id long, lat double, lng double")
    points = spark.createDataFrame([(1, 19.0, 72.8, 500)], "pid long, lat double, lng double, radius_m int")
    plan = pairs_within(sites, points, [500], ["pid"])._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [radius_m" in plan
