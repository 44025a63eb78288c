"""Wide CSV export round trip and the supply pivot laws."""

from pyspark.sql import functions as F

from conftest import data_dir
from wherewise.operators import supply as SU
from wherewise.plans import queries as Q
from wherewise.plans.chain import Chain
from wherewise.sources.tables import read_csv, wide_supply_schema


def test_wide_export_round_trip(spark):
    src = data_dir("odd")
    wide = Q.wide_export(spark, src)
    ch = Chain(spark, src)
    back = read_csv(spark, ch.store.path("exports/supply_wide_csv"), wide_supply_schema())
    assert back.columns == wide.columns
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, wide.collect()))
    long = SU.supply_long(back).select("site_id", "business_type", F.col("count").cast("bigint"), "rating",
                                       "viability", "viability_norm")
    orig = ch.supply()
    assert sorted(map(tuple, long.collect())) == sorted(map(tuple, orig.select(*long.columns).collect()))


def test_synthetic_supply_is_deterministic(spark):
    from wherewise.operators.supply import synthetic_supply
    sites = Chain(spark, data_dir("odd")).sites()
    a = synthetic_supply(sites, seed=7)
    b = synthetic_supply(sites.repartition(5), seed=7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    c = synthetic_supply(sites, seed=8)
    assert sorted(map(tuple, a.collect())) != sorted(map(tuple, c.collect()))
    bad = a.where((F.col("count") == 0) & (F.col("rating") != 0))
    assert bad.count() == 0
    assert a.where((F.col("business_type") == "store") & ((F.col("count") < 10) | (F.col("count") > 60))).count() == 0


def test_synthetic_zone_multiplier(spark):
    from wherewise.operators.supply import synthetic_supply
    sites = spark.createDataFrame([(i, "Z1" if i % 2 else None) for i in range(200)], "site_id long, zone string")
    out = synthetic_supply(sites, seed=3, zone_multiplier={"Z1": 1.5})
    rows = out.where(F.col("business_type") == "store").join(sites, "site_id").collect()
    for r in rows:
        lo, hi = (15, 90) if r["zone"] == "Z1" else (10, 60)
        assert lo <= r["count"] <= hi
    assert any(r["count"] > 60 for r in rows if r["zone"] == "Z1")
