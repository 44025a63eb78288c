"""Scalar formulas: known values and edge cases."""

import math

from pyspark.sql import functions as F

from wherewise.functions import formulas as FM
from wherewise.functions.rounding import round_half_even


def _one(spark, expr):
    return spark.range(1).select(expr.alias("v")).first()["v"]


def test_viability_known_values(spark):
    assert _one(spark, FM.viability(F.lit(0), F.lit(4.5))) == 0.0
    assert _one(spark, FM.viability(F.lit(10), F.lit(4.0))) == round(40 * math.log(11), 2)


def test_viability_grows_with_count_and_rating(spark):
    a = _one(spark, FM.viability(F.lit(5), F.lit(4.0)))
    b = _one(spark, FM.viability(F.lit(6), F.lit(4.0)))
    c = _one(spark, FM.viability(F.lit(6), F.lit(4.5)))
    assert a < b < c


def test_density_rating_lookup_and_cap(spark):
    got = [_one(spark, FM.density_rating(F.lit(n))) for n in (0, 1, 2, 9, 26, 27, 500)]
    assert got == [0.0, 3.5, 3.6, 4.0, 4.8, 4.8, 4.8]


def test_rent_tier_bounds(spark):
    cases = {60.0: "budget", 79.9: "budget", 80.0: "moderate", 150.0: "moderate", 150.1: "premium",
             280.0: "premium", 280.1: "luxury", 325.0: "luxury"}
    for rent, tier in cases.items():
        assert _one(spark, FM.rent_tier(F.lit(rent))) == tier


def test_score_band_and_verdict_edges(spark):
    assert [_one(spark, FM.score_band(F.lit(v))) for v in (34.99, 35.0, 59.99, 60.0)] == [
        "Weak", "Moderate", "Moderate", "Strong"]
    assert _one(spark, FM.verdict(F.lit("Strong"), F.lit(1.0))) == "Worth pursuing"
    assert _one(spark, FM.verdict(F.lit("Strong"), F.lit(-1.0))) == "Viable, but crowded"
    # A strong score with a gap strictly between -1 and 1 falls through.
    assert _one(spark, FM.verdict(F.lit("Strong"), F.lit(0.0))) == "Reconsider"
    assert _one(spark, FM.verdict(F.lit("Moderate"), F.lit(5.0))) == "Proceed with caution"
    assert _one(spark, FM.verdict(F.lit("Weak"), F.lit(5.0))) == "Reconsider"


def test_insight_and_gap_class(spark):
    assert _one(spark, FM.insight(F.lit("cafe"))).startswith("High food demand")
    assert _one(spark, FM.insight(F.lit("pharmacy"))).startswith("Strong retail")
    assert _one(spark, FM.insight(F.lit("gym"))).startswith("Good residential")
    assert _one(spark, FM.insight(F.lit("bar"))) == "Balanced demographic profile."
    assert [_one(spark, FM.gap_class(F.lit(g))) for g in (-1.0, 0.0, 1.0)] == ["crowded", "in_line", "room"]


def test_round_half_even_matches_numpy(spark):
    import numpy as np
    vals = [0.125, 0.375, 2.675, 1.005, -0.5, 2.5, 3.5, 4.275, -0.0]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), 2)).collect()]
    assert got == [float(np.round(v, 2)) + 0.0 for v in vals]
