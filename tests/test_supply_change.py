"""Businesses near sites at two instants, from a change log with moves, new tags, deletions and late rows."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from wherewise import config as C
from wherewise.operators import snapshot
from wherewise.operators.supply import map_supply, supply_change
from wherewise.plans import queries
from wherewise.plans.chain import Chain


def day(n):
    return datetime(2020, 1, n, tzinfo=timezone.utc)


GYM, CAFE = {"leisure": "fitness_centre"}, {"amenity": "cafe"}
HERE, FAR = (19.0, 72.0), (19.5, 72.5)


def row(key, version, when, place=HERE, tags=GYM, visible=True, kind="node"):
    return kind, key, version, 1, day(when), visible, *(place if visible else (None, None)), tags if visible else {}


@pytest.fixture
def change(spark):
    from wherewise.sources.tables import SCHEMAS
    sites = spark.createDataFrame([(1, *HERE), (2, *FAR), (3, 0.0, 0.0)], "site_id long, lat double, lng double")

    def run(rows, start, end=None):
        log = spark.createDataFrame(rows, SCHEMAS["map_elements"])
        found = supply_change(sites, snapshot.states_at(log, {"start": start, "end": end})).collect()
        assert len(found) == 3 * len(C.BUSINESS_TYPES)
        return {(r["site_id"], r["business_type"]): tuple(r[2:]) for r in found if any(r[2:])}
    return run


def test_each_kind_of_change(change):
    assert change([row(1, 1, 1)], day(2)) == {(1, "gym"): (1, 1, 0, 0)}
    assert change([row(1, 1, 3), row(1, 1, 3)], day(2)) == {(1, "gym"): (0, 1, 1, 0)}
    assert change([row(1, 2, 3, visible=False), row(1, 1, 1)], day(2)) == {(1, "gym"): (1, 0, 0, 1)}
    assert change([row(1, 1, 1), row(1, 2, 3, FAR)], day(2)) == {(1, "gym"): (1, 0, 0, 1), (2, "gym"): (0, 1, 1, 0)}
    assert change([row(1, 1, 1), row(1, 2, 3, tags=CAFE)], day(2)) == {(1, "gym"): (1, 0, 0, 1), (1, "cafe"): (0, 1, 1, 0)}
    # Edited without a change that matters: still the same business.
    assert change([row(1, 1, 1), row(1, 2, 3, tags={**GYM, "name": "x"})], day(2)) == {(1, "gym"): (1, 1, 0, 0)}
    # A newer version that was edited earlier decides from then on.
    assert change([row(1, 3, 1, FAR), row(1, 2, 4)], day(2)) == {(2, "gym"): (1, 1, 0, 0)}
    assert change([row(1, 1, 5)], day(2), day(4)) == {} and change([], day(1)) == {}
    assert change([row(1, 1, 1, kind="relation"), row(2, 1, 1, (None, None))], day(2)) == {}
    assert change([row(1, 1, 1), row(1, 1, 1, kind="way"), row(2, 1, 2)], day(2), day(2)) == {(1, "gym"): (3, 3, 0, 0)}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_laws_on_whole_tables(spark, folder):
    source = data_dir(folder)
    rows = queries.supply_change(spark, source).cache()
    assert rows.where("count_end != count_start + appeared - vanished").isEmpty()
    now = queries.supply_features(spark, source).select("site_id", "business_type", "count")
    assert rows.join(now, ["site_id", "business_type"]).where("count = count_end").count() == rows.count() == now.count()
    before = Chain(spark, source).raw("map_elements").where(F.col("edited_at") <= F.lit(datetime(2021, 1, 1, tzinfo=timezone.utc)))
    then = map_supply(Chain(spark, source).sites(), snapshot.live_elements(snapshot.latest_versions(before)))
    assert rows.join(then, ["site_id", "business_type"]).where("count = count_start").count() == rows.count()
    assert rows.agg(F.sum("appeared")).first()[0] > 0
