"""Spaced site choices against a plain loop over ranked sites."""

import math
import random

from wherewise.operators.rollout import spaced_sites

METRE = math.degrees(1 / 6_371_000)


def apart(a, b):
    h = (math.sin(math.radians(b[0] - a[0]) / 2) ** 2
         + math.cos(math.radians(a[0])) * math.cos(math.radians(b[0])) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2)
    return 2 * 6_371_000 * math.asin(min(1.0, math.sqrt(h)))


def one_by_one(rows, distance):
    taken, out = [], {}
    for t, i, rank, lat, lng in sorted(rows, key=lambda r: (r[0], r[2])):
        by = min((k for s, k, at in taken if s == t and apart(at, (lat, lng)) <= distance), default=None)
        if by is None:
            taken.append((t, rank, (lat, lng)))
        out[t, i] = by or rank
    return out


def check(spark, rows, distance=1600.0):
    table = spark.createDataFrame(rows, "business_type string, site_id long, rank int, lat double, lng double")
    found = spaced_sites(table, distance).collect()
    assert len(found) == len(rows)
    assert {(r["business_type"], r["site_id"]): r["taken_rank"] for r in found} == one_by_one(rows, distance)


def ranked(places, t="gym", seed=1):
    ranks = list(range(1, len(places) + 1))
    random.Random(seed).shuffle(ranks)
    return [(t, i, r, *p) for i, (r, p) in enumerate(zip(ranks, places))]


def test_random_and_crowded_sites(spark):
    draw = random.Random(7)
    spread = [(19 + draw.random() * 0.1, 72.8 + draw.random() * 0.1) for _ in range(250)]
    crowd = [(19.05 + draw.random() * 0.002, 72.85 + draw.random() * 0.002) for _ in range(250)]
    check(spark, ranked(spread + crowd) + ranked(spread[:80], "bar", 2))


def test_chains_and_equal_places(spark):
    line = [("cafe", i, i + 1, 19.0, 72.0 + i * 1000 * METRE / math.cos(math.radians(19))) for i in range(9)]
    same = [("gym", i, i + 1, 10.0, 10.0) for i in range(5)]
    check(spark, line + same)


def test_poles_equator_and_date_line(spark):
    draw = random.Random(3)
    places = [(a + draw.uniform(-0.03, 0.03), float(b)) for a in (89.96, -89.96) for b in range(-180, 180, 9)]
    places += [(draw.uniform(-0.02, 0.02), (180 + draw.uniform(-0.02, 0.02) + 180) % 360 - 180) for _ in range(60)]
    places += [(90.0, 12.0), (-90.0, 100.0)]
    check(spark, ranked(places))


def test_no_sites(spark):
    check(spark, [])
