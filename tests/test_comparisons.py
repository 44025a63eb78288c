"""What scenarios do to a site's economics, and what the supply source does to counts and tags."""

import math

import numpy as np
import pytest

from conftest import data_dir
from wherewise import config as C
from wherewise.plans import market_jobs as MJ
from wherewise.plans import queries as Q
from wherewise.plans.chain import Chain


def test_supply_sources_compared_by_hand(spark):
    source = data_dir("odd")
    counts = [{(r["site_id"], r["business_type"]): r["count"] for r in q(spark, source).collect()}
              for q in (Q.supply_features, Q.rated_supply_features)]
    tags = [{(r["site_id"], r["business_type"]): r["market_tag"] for r in Chain(spark, source, supply_source=s).enriched().collect()}
            for s in ("map", "rated")]
    rows = {r["business_type"]: r for r in MJ.supply_source_impact(spark, source).collect()}
    assert rows.keys() == set(C.BUSINESS_TYPES)
    for t, r in rows.items():
        a, b = (np.array([c[k] for k in sorted(counts[0]) if k[1] == t], float) for c in counts)
        assert r["sites"] == len(a) and (r["map_mean"], r["places_mean"]) == pytest.approx((a.mean(), b.mean()))
        assert r["mean_difference"] == pytest.approx(np.abs(a - b).mean())
        if a.std() and b.std():
            assert r["correlation"] == pytest.approx(np.corrcoef(a, b)[0, 1])
        else:
            assert r["correlation"] is None
        assert r["changed_tags"] == sum(tags[0][k] != tags[1][k] for k in tags[0] if k[1] == t)
    assert not any(math.isnan(r["mean_difference"]) for r in rows.values())
