"""Histogram quantiles against NumPy, and the market-tag edge cases."""

import numpy as np
from pyspark.sql import functions as F

from wherewise import config as C
from wherewise.operators import market as MK
from wherewise.operators.quantiles import exact_quantiles


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(1)
    rows = [("a", float(v)) for v in rng.integers(0, 20, 101)] + [("b", float(v)) for v in rng.normal(size=40)]
    rows += [("c", 5.0)] + [("a", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", {"q25": 0.25, "med": 0.5, "q75": 0.75}).collect()}
    for g in "abc":
        vals = np.array([v for k, v in rows if k == g and v is not None])
        for name, p in (("q25", 0.25), ("med", 0.5), ("q75", 0.75)):
            assert abs(got[g][name] - np.quantile(vals, p)) < 1e-12


def test_all_zero_counts_are_blue_ocean(spark):
    rows = [(i, 10.0 * i, 50.0, *([0.0] * (2 * len(C.BUSINESS_TYPES)))) for i in range(12)]
    cols = ["site_id long", "overall_footfall double", "est_rent_sqft double"]
    for bt in C.BUSINESS_TYPES:
        cols += [f"{bt}_count double", f"{bt}_viability_norm double"]
    # Column order of the rows above: counts and norms alternate per type.
    df = spark.createDataFrame(rows, ", ".join(cols))
    tagged = MK.add_tags(MK.enrich(df))
    assert tagged.where(F.col("market_tag") != "Blue Ocean").count() == 0
    assert tagged.where(F.col("est_rent_cost_lakhs") <= 0).count() == 0


def test_zero_rent_cost_gives_zero_roi(spark):
    rows = [(1, 10.0, 0.0, *([1.0, 50.0] * len(C.BUSINESS_TYPES))), (2, 20.0, 0.0, *([2.0, 40.0] * len(C.BUSINESS_TYPES)))]
    cols = ["site_id long", "overall_footfall double", "est_rent_sqft double"]
    for bt in C.BUSINESS_TYPES:
        cols += [f"{bt}_count double", f"{bt}_viability_norm double"]
    out = MK.enrich(spark.createDataFrame(rows, ", ".join(cols)))
    assert out.where(F.col("est_roi_pct") != 0).count() == 0
    mult = {r["site_id"]: r["footfall_multiplier"] for r in out.select("site_id", "footfall_multiplier").distinct().collect()}
    assert mult == {1: 0.5, 2: 1.5}


def test_rank_within_equals_row_number(spark):
    from pyspark.sql import Window
    rows = [("hot" if i % 10 < 7 else f"g{i % 3}", float(i % 37), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v double, id long")
    order = [F.desc("v"), F.asc("id")]
    got = {(r["g"], r["id"]): r["rank"] for r in MK.rank_within(df, ["g"], order).collect()}
    w = Window.partitionBy("g").orderBy(*order)
    want = {(r["g"], r["id"]): r["rank"] for r in df.withColumn("rank", F.row_number().over(w)).collect()}
    assert got == want


def test_rank_within_keeps_all_wide_rows(spark):
    from pyspark.sql import Window
    pad = F.concat(*[F.sha2((F.col("id") + k).cast("string"), 256) for k in range(2)])
    df = spark.range(200_000).select("id", (F.col("id") % 997).alias("v"), (F.col("id") % 3).alias("g"), pad.alias("pad"),
                                     pad.alias("more"))
    order = [F.desc("v"), F.asc("id")]
    got = MK.rank_within(df, ["g"], order).select("id", F.col("rank").alias("r"))
    want = df.select("id", F.row_number().over(Window.partitionBy("g").orderBy(*order)).alias("w"))
    assert got.count() == 200_000 and got.join(want, "id").where("r = w").count() == 200_000
