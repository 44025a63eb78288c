"""Blocked exact k-NN against brute force, ties and small inputs included."""

import numpy as np
from pyspark.sql import functions as F

from wherewise import config as C
from wherewise.operators import peers as P


def _features(spark, n, seed=5, dup=12):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        v = rng.integers(0, 6, size=len(C.PEER_FEATURES)).astype(float)
        if i < dup:
            v = np.ones(len(C.PEER_FEATURES))  # identical vectors tie
        rows.append((i + 100, f"z{i % 4}", *[float(a) for a in v]))
    schema = "site_id long, zone string, " + ", ".join(f"{c} double" for c in C.PEER_FEATURES)
    return spark.createDataFrame(rows, schema), rows


def _brute(rows, k):
    ids = np.array([r[0] for r in rows])
    x = np.array([r[2:] for r in rows], float)
    sd = x.std(0)
    z = np.where(sd > 0, (x - x.mean(0)) / np.where(sd > 0, sd, 1), 0.0)
    out = {}
    for i, sid in enumerate(ids):
        d = np.sqrt(((z - z[i]) ** 2).sum(1))
        cand = sorted((np.rint(d[j] * 1e9), ids[j], d[j]) for j in range(len(ids)) if j != i)
        out[sid] = [(c[1], c[2]) for c in cand[:k]]
    return out


def test_blocked_knn_equals_brute_force(spark):
    df, rows = _features(spark, 90)
    got = {}
    for r in P.knn_edges(df, C.PEER_FEATURES, k=8, block_size=16).collect():
        got.setdefault(r["site_id"], []).append((r["rank"], r["peer_id"], r["distance"]))
    want = _brute(rows, 8)
    for sid, peers in want.items():
        mine = [(p, d) for _r, p, d in sorted(got[sid])]
        assert [p for p, _ in mine] == [p for p, _ in peers]
        assert np.allclose([d for _, d in mine], [d for _, d in peers], atol=1e-9)
        assert sid not in [p for p, _ in mine]


def test_far_blocks_are_skipped(spark):
    """Groups of similar sites far apart: still the peers of a full search, from a small part of the blocks."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, len(C.PEER_FEATURES))) * 100
    rows = [(i, "z", *map(float, centres[i % 12] + rng.normal(size=len(C.PEER_FEATURES)))) for i in range(600)]
    rows += [(1000 + i, "z", *rows[0][2:]) for i in range(100)]  # many equal sites in one block
    df = spark.createDataFrame(rows, "site_id long, zone string, " + ", ".join(f"{c} double" for c in C.PEER_FEATURES))
    want = {(s, p) for s, peers in _brute(rows, 8).items() for p, _ in peers}
    assert {(r["site_id"], r["peer_id"]) for r in P.knn_edges(df, C.PEER_FEATURES, k=8, block_size=20).collect()} == want
    z = P.standardize(df, C.PEER_FEATURES).select("site_id", "z")
    sites, middle, radius = P.site_blocks(z, 20)
    kth = P.knn_edges(df, C.PEER_FEATURES, k=8).where("rank = 8").select("site_id", F.col("distance").alias("bound"))
    asked = P.blocks_in_reach(sites.join(kth, "site_id"), middle, radius).count()
    assert len(middle) >= 35 and asked < 0.35 * len(rows) * len(middle)


def test_fewer_than_nine_sites(spark):
    df, rows = _features(spark, 5, dup=0)
    edges = P.knn_edges(df, C.PEER_FEATURES, k=8)
    assert edges.count() == 5 * 4
    assert edges.where(F.col("site_id") == F.col("peer_id")).count() == 0


def test_identical_peers_give_zero_gap(spark):
    df, rows = _features(spark, 30, dup=30)
    for bt in C.BUSINESS_TYPES:
        df = df.withColumn(f"{bt}_count", F.lit(3.0))
    pm = P.peer_means(df, P.knn_edges(df, C.PEER_FEATURES, k=8))
    gaps = P.supply_gaps(pm)
    assert gaps.where(F.col("gap") != 0).count() == 0
    assert gaps.where(F.col("expected_count") < 0).count() == 0


def test_approximate_peers_meet_error_bound(spark):
    from conftest import data_dir
    from wherewise.plans.chain import Chain
    feats = Chain(spark, data_dir("odd")).features()
    exact = P.knn_edges(feats, C.PEER_FEATURES, k=8)
    approx = P.approx_knn_edges(feats, C.PEER_FEATURES, k=8)
    kth = exact.where(F.col("rank") == 8).select("site_id", F.col("distance").alias("kth"))
    hits = (approx.join(kth, "site_id", "left")
            .join(exact.select("site_id", "peer_id", F.lit(1).alias("hit")), ["site_id", "peer_id"], "left")
            .select(((F.col("hit") == 1) | (F.col("distance") <= F.col("kth") + 1e-9)).cast("double").alias("ok")))
    assert hits.agg(F.avg("ok")).first()[0] >= 0.9
    full = approx.groupBy("site_id").count().where("count = 8").count()
    assert full >= 0.99 * feats.count()
    assert approx.where(F.col("site_id") == F.col("peer_id")).count() == 0


def test_peer_counts_are_not_broadcast(spark):
    sites = spark.createDataFrame([(1, 2.0), (2, 4.0)], "site_id long, cafe_count double")
    means = P.peer_means(sites, spark.createDataFrame([(1, 2), (2, 1)], "site_id long, peer_id long"), ["cafe"])
    assert "BroadcastExchange" not in means._jdf.queryExecution().executedPlan().toString()
    assert {r["site_id"]: (r["count"], r["peer_mean"]) for r in means.collect()} == {1: (2.0, 4.0), 2: (4.0, 2.0)}


def test_zones_of_peers_are_not_broadcast(spark):
    sites = _features(spark, 40)[0]
    assert "SortMergeJoin [peer_id" in P.knn_peers(sites)._jdf.queryExecution().executedPlan().toString()


def test_peer_facts_are_not_broadcast(spark):
    from conftest import data_dir
    from wherewise.plans.market_jobs import peer_profile
    assert "SortMergeJoin [peer_id" in peer_profile(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
