"""Clusters, their names and summaries, against counts and searches by hand."""

from itertools import product

import numpy as np
import pytest

from conftest import data_dir
from wherewise import config as C
from wherewise.operators import profiles as P
from wherewise.plans import market_jobs as MJ
from wherewise.plans.chain import Chain

COLUMNS = "site_id long, " + ", ".join(f"{c} double" for c in C.CLUSTER_FEATURES)


def table(spark, rows):
    return spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(rows)], COLUMNS)


def cost(x, groups):
    return sum(((x[groups == g] - x[groups == g].mean(axis=0)) ** 2).sum() for g in np.unique(groups))


def test_clusters_reach_the_least_cost_of_all_partitions(spark):
    draw = np.random.default_rng(4)
    x = draw.uniform(0, 100, (8, 6))
    found = {r["k"]: r["cost"] for r in P.elbow(table(spark, x), ks=(2, 3), starts=10).collect()}
    for k in (2, 3):
        best = min(cost(x, np.array(g)) for g in product(range(k), repeat=8) if len(set(g)) == k)
        assert found[k] == pytest.approx(best, rel=1e-9)


def test_cost_falls_with_more_clusters_on_whole_table(spark):
    costs = [r["cost"] for r in MJ.kmeans_elbow(spark, data_dir("odd")).orderBy("k").collect()]
    assert len(costs) == 9 and all(b <= a * 1.02 for a, b in zip(costs, costs[1:])) and costs[-1] < costs[0] / 2


def test_clear_groups_are_found_and_numbered_by_centroid(spark):
    draw = np.random.default_rng(2)
    centres = np.arange(5)[:, None] * 20.0 + np.zeros(6)
    x = np.vstack([c + draw.normal(0, 0.5, (30, 6)) for c in centres[::-1]])
    got = {r["site_id"]: r["cluster_id"] for r in P.assign_clusters(table(spark, x)).collect()}
    assert got == {i: 4 - i // 30 for i in range(150)}


def names_by_hand(centroids):
    def rank(feature, k):
        values = [c[feature] for c in centroids.values()]
        lower, equal = sum(v < centroids[k][feature] for v in values), sum(v == centroids[k][feature] for v in values)
        return lower + (equal + 1) / 2
    out = {}
    for k in centroids:
        r = {f: rank(f, k) for f in C.CLUSTER_FEATURES}
        if r["office_hr_footfall"] >= 4:
            out[k] = "Corporate Hub"
        elif r["norm_colleges"] >= 4 and r["norm_rent"] <= 2:
            out[k] = "Student Zone"
        elif r["weekend_footfall"] >= 4:
            out[k] = "Commercial Market"
        elif r["overall_footfall"] >= 3 and r["norm_rent"] <= 3:
            out[k] = "Residential Area"
        else:
            out[k] = "Mixed-Use Locality"
    return out


@pytest.mark.parametrize("seed", range(4))
def test_names_follow_centroid_ranks_with_ties(spark, seed):
    x = np.random.default_rng(seed).integers(0, 4, (5, 6)) * 10.0  # few values, so many ties
    clusters = spark.createDataFrame([(i, i) for i in range(5)], "site_id long, cluster_id int")
    got = {r["cluster_id"]: r["cluster_label"] for r in P.label_sites(table(spark, x), clusters).collect()}
    assert got == names_by_hand({i: dict(zip(C.CLUSTER_FEATURES, r)) for i, r in enumerate(x)})


def test_labels_summary_and_busiest_sites_on_whole_table(spark):
    source = data_dir("odd")
    features = {r["site_id"]: r for r in MJ.cluster_features(spark, source).collect()}
    labels = {r["site_id"]: (r["cluster_id"], r["cluster_label"]) for r in MJ.site_profiles(spark, source).collect()}
    assert labels == {r["site_id"]: (r["cluster_id"], r["cluster_label"]) for r in MJ.cluster_labels(spark, source).collect()}
    assert labels.keys() == features.keys() and len({k for k, _ in labels.values()}) == 5

    def means(key):
        groups = {}
        for i, r in features.items():
            groups.setdefault(key(labels[i]), []).append([r[c] for c in C.CLUSTER_FEATURES])
        return {g: (len(v), np.mean(v, axis=0)) for g, v in groups.items()}

    by_cluster = means(lambda x: x[0])
    assert dict(labels.values()) == names_by_hand({k: dict(zip(C.CLUSTER_FEATURES, m)) for k, (_, m) in by_cluster.items()})
    want = {("cluster", str(k)): v for k, v in by_cluster.items()} | {("label", k): v for k, v in means(lambda x: x[1]).items()}
    found = {(r["level"], r["group"]): r for r in MJ.cluster_summary(spark, source).collect()}
    assert found.keys() == want.keys()
    for key, (n, mean) in want.items():
        assert found[key]["sites"] == n
        assert np.allclose([found[key][c] for c in C.CLUSTER_FEATURES], mean, atol=0.0501 if key[0] == "label" else 1e-9)

    sites = sorted(Chain(spark, source).features().collect(), key=lambda r: (-r["overall_footfall"], r["site_id"]))[:25]
    assert [tuple(r) for r in MJ.top_footfall(spark, source).orderBy("rank").collect()] == [
        (k, r["site_id"], r["name"], r["zone"], labels[r["site_id"]][1], r["overall_footfall"], r["est_rent_sqft"])
        for k, r in enumerate(sites, 1)]


def test_approximate_quartiles_and_tags_keep_their_bounds(spark):
    for folder in ("odd", "sf0.01"):
        source = data_dir(folder)
        exact = {(r["site_id"], r["business_type"]): r for r in MJ.market_tags(spark, source).collect()}
        about = {(r["site_id"], r["business_type"]): r["market_tag"] for r in MJ.approx_market_tags(spark, source).collect()}
        assert about.keys() == exact.keys()
        for r in MJ.approx_market_quartiles(spark, source).collect():
            rows = [x for (_, t), x in exact.items() if t == r["business_type"]]
            assert r["sites"] == len(rows)
            for column, value, p in (("viability_norm", r["median_viability"], 0.5), ("saturation", r["q25_saturation"], 0.25),
                                     ("saturation", r["q75_saturation"], 0.75)):
                values = sorted(x[column] for x in rows)
                first, last = values.index(value), len(values) - 1 - values[::-1].index(value)
                assert first - 1 - 0.005 * len(values) <= p * (len(values) - 1) <= last + 1 + 0.005 * len(values)
            wrong = sum(about[x["site_id"], r["business_type"]] != x["market_tag"] for x in rows)
            assert wrong <= max(1, 0.02 * len(rows))


def test_summary_merges_sites_with_their_profiles(spark):
    sites = spark.createDataFrame([(1, *range(6)), (2, *range(6))], "site_id long, " + ", ".join(f"{c} long" for c in C.CLUSTER_FEATURES))
    found = P.cluster_summary(sites, spark.createDataFrame([(1, 0, "a"), (2, 0, "a")], "site_id long, cluster_id int, cluster_label string"))
    assert "BroadcastExchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert {(r["level"], r["group"], r["sites"]) for r in found.collect()} == {("cluster", "0", 2), ("label", "a", 2)}
