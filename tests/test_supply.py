"""Rated supply on hand-built places: unrated, untyped, closed and far places."""

import datetime as dt
import math

from wherewise.operators.supply import rated_supply
from wherewise.sources.tables import SCHEMAS

T0 = dt.datetime(2025, 1, 1)


def test_rated_supply_edge_cases(spark):
    sites = spark.createDataFrame([(1, 19.0, 72.8), (2, 25.0, 80.0)], "site_id long, lat double, lng double")
    # Made-up listings around site 1; site 2 has nothing near.
    places = [
        ("a", "A", ["cafe", "restaurant"], 19.001, 72.8, 4.0, 10, "OPERATIONAL", T0),
        ("b", "B", ["cafe", "cafe"], 19.002, 72.8, None, None, "CLOSED_PERMANENTLY", T0),
        ("c", "C", None, 19.001, 72.8, 5.0, 3, None, T0),
        ("d", "D", [], 19.001, 72.8, 5.0, 3, None, T0),
        ("e", "E", ["bar"], 19.001, 72.8, None, None, "OPERATIONAL", T0),
        ("f", "F", ["cafe"], 19.5, 72.8, 1.0, 1, "OPERATIONAL", T0),
    ]
    df = spark.createDataFrame(places, SCHEMAS["rated_places"])
    got = {(r["site_id"], r["business_type"]): r for r in rated_supply(sites, df).collect()}
    cafe = got[(1, "cafe")]
    assert cafe["count"] == 2 and cafe["rating"] == 4.0
    assert cafe["viability"] == round(2 * 4.0 * math.log(3), 2)
    bar = got[(1, "bar")]
    assert bar["count"] == 1 and bar["rating"] == 3.5
    assert got[(1, "restaurant")]["count"] == 1
    assert all(got[(2, t)]["count"] == 0 and got[(2, t)]["rating"] == 0.0 and got[(2, t)]["viability_norm"] == 0.0
               for t in ("cafe", "bar", "store"))
    assert got[(1, "cafe")]["viability_norm"] == 100.0
    assert len(got) == 20
