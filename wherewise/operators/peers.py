"""Nearest-peer search on standardised site features, and supply gaps.

Exact search compares each site with the sites of blocks near it. A block is a
group of similar sites, with a centre and the distance of its farthest site. Every
site is first compared with its own block. The k-th distance found there bounds
its peers, so a block is skipped if its centre is farther away than that bound and
the block's own extent together. Pairs are never materialised as rows; tasks
compute distances in NumPy and pass on k rows per site and block.

Ordering: distances equal within 1e-9 tie, and the smaller peer id wins.
"""

from __future__ import annotations

import sys

import math

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config as C
from ..functions.rounding import round_half_even
from ..sources.store import checkpoint_dir

TIE_SCALE = 1e9


def standardize(df: DataFrame, features, out: str = "z") -> DataFrame:
    """Add an array column of population z-scores (0 for a constant feature)."""
    vals = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in features}
    stats = df.agg(*[x for c in features for x in (F.avg(vals[c]).alias(f"m_{c}"),
                                                     F.stddev_pop(vals[c]).alias(f"s_{c}"))]).first()
    zs = []
    for c in features:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        if m is None or s is None or s == 0:
            zs.append(F.lit(0.0))
        else:
            zs.append((vals[c] - F.lit(float(m))) / F.lit(float(s)))
    return df.withColumn(out, F.array(*zs))


EDGES = "site_id long, peer_id long, distance double, dkey long"


def _nearest(k: int):
    """The k nearest members of a block for each of the sites asked about, from two frames with site_id and z."""
    def run(asked: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(members):
            members = members.sort_values("site_id")
            cid, cv = members["site_id"].to_numpy(np.int64), np.stack(members["z"].to_numpy())
            qid, qv = asked["site_id"].to_numpy(np.int64), np.stack(asked["z"].to_numpy())
            step = max(1, 4_000_000 // len(cid))
            for lo in range(0, len(qid), step):
                diff = qv[lo:lo + step, None, :] - cv[None, :, :]
                d = np.sqrt(np.einsum("ijk,ijk->ij", diff, diff))
                ids = qid[lo:lo + step]
                d[ids[:, None] == cid[None, :]] = np.inf
                key = np.where(np.isfinite(d), np.rint(d * TIE_SCALE), np.inf)
                # Everything up to the k-th distance, ties included; members are in order of their ids.
                last = np.partition(key, min(k, len(cid)) - 1, axis=1)[:, min(k, len(cid)) - 1]
                row, col = np.nonzero((key <= last[:, None]) & np.isfinite(key))
                order = np.lexsort((col, key[row, col], row))
                row, col = row[order], col[order]
                place = np.arange(len(row)) - np.searchsorted(row, row)
                row, col = row[place < k], col[place < k]
                out.append(pd.DataFrame({"site_id": ids[row], "peer_id": cid[col], "distance": d[row, col],
                                         "dkey": key[row, col].astype(np.int64)}))
        return pd.concat(out) if out else pd.DataFrame({c: pd.Series([], dtype=t) for c, t in (
            ("site_id", "int64"), ("peer_id", "int64"), ("distance", "float64"), ("dkey", "int64"))})
    return run


def site_blocks(z: DataFrame, block_size: int) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Sites with the number of their ``block``, and each block's centre and radius.

    Centres are sites drawn by a hash of their id, one for every ``block_size``
    sites; each site joins the nearest. Larger blocks are cut into parts.
    """
    count = max(1, math.ceil(z.count() / block_size))
    drawn = z.orderBy(F.xxhash64("site_id"), "site_id").limit(count).select("z").collect()
    centres = np.array([r["z"] for r in drawn]).reshape(len(drawn), -1)

    def assign(frames):
        for f in frames:
            if len(f):
                d = np.sqrt(((np.stack(f["z"].to_numpy())[:, None, :] - centres[None]) ** 2).sum(axis=2))
                yield f.assign(centre=d.argmin(axis=1), away=d.min(axis=1))

    near = z.mapInPandas(assign, "site_id long, z array<double>, centre long, away double").checkpoint()
    sizes = {r["centre"]: (r["n"], r["away"]) for r in near.groupBy("centre").agg(F.count("*").alias("n"), F.max("away").alias("away")).collect()}
    parts = [max(1, math.ceil(sizes.get(i, (0, 0.0))[0] / (2 * block_size))) for i in range(len(centres))]
    first = np.cumsum([0, *parts[:-1]]).tolist()
    at = F.col("centre").cast("int") + 1
    block = F.element_at(F.lit(first), at) + F.pmod(F.xxhash64("site_id"), F.element_at(F.lit(parts), at))
    radius = np.repeat([sizes.get(i, (0, 0.0))[1] for i in range(len(centres))], parts)
    return near.select("site_id", "z", block.cast("long").alias("block")), np.repeat(centres, parts, axis=0), radius


def blocks_in_reach(sites: DataFrame, centres: np.ndarray, radius: np.ndarray) -> DataFrame:
    """Sites repeated for every other ``block`` that may hold a peer within their ``bound``."""
    def find(frames):
        for f in frames:
            if len(f):
                d = np.sqrt(((np.stack(f["z"].to_numpy())[:, None, :] - centres[None]) ** 2).sum(axis=2))
                reach = d - radius[None] <= f["bound"].to_numpy()[:, None] + 1e-6
                reach[np.arange(len(f)), f["block"]] = False
                row, block = np.nonzero(reach)
                yield pd.DataFrame({"site_id": f["site_id"].to_numpy()[row], "z": f["z"].to_numpy()[row], "block": block})

    return sites.mapInPandas(find, "site_id long, z array<double>, block long")


def knn_edges(df: DataFrame, features=C.PEER_FEATURES, k: int = 8, block_size: int = 2048) -> DataFrame:
    """(site_id, rank, peer_id, distance unrounded) for the k nearest other sites."""
    checkpoint_dir(df.sparkSession)
    z = standardize(df.select("site_id", *features), features).select("site_id", "z")
    sites, centres, radius = site_blocks(z, block_size)
    nearest = _nearest(k)
    edges = sites.groupBy("block").applyInPandas(lambda block: nearest(block, block), EDGES)
    if len(centres) > 1:
        edges = edges.checkpoint()
        bounds = edges.groupBy("site_id").agg(F.when(F.count("*") == k, F.max("distance")).alias("bound"))
        bounded = sites.join(bounds.hint("merge"), "site_id", "left").withColumn("bound", F.coalesce("bound", F.lit(math.inf)))
        asked = blocks_in_reach(bounded, centres, radius)
        # A block that many sites ask about is compared in several tasks.
        busy = asked.groupBy("block").agg(F.ceil(F.count("*") / (16 * block_size)).alias("tasks"))
        asked = asked.join(F.broadcast(busy), "block").withColumn("task", F.pmod(F.xxhash64("site_id"), F.col("tasks")))
        members = sites.join(F.broadcast(busy), "block").withColumn("task", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tasks") - 1)))
        edges = edges.unionByName(asked.select("block", "task", "site_id", "z").groupBy("block", "task").cogroup(
            members.select("block", "task", "site_id", "z").groupBy("block", "task")).applyInPandas(nearest, EDGES))
    w = Window.partitionBy("site_id").orderBy("dkey", "peer_id")
    return (edges.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("site_id", F.col("rank").cast("int").alias("rank"), "peer_id", "distance"))


def knn_peers(features: DataFrame, k: int = 8, block_size: int = 2048) -> DataFrame:
    edges = knn_edges(features, C.PEER_FEATURES, k, block_size)
    zones = features.select(F.col("site_id").alias("peer_id"), F.col("zone").alias("peer_zone"))
    return (edges.join(zones.hint("merge"), "peer_id", "left")
            .select("site_id", "rank", "peer_id", "peer_zone", round_half_even(F.col("distance"), 2).alias("distance")))


def _counts_wide(features: DataFrame, types) -> DataFrame:
    return features.select("site_id", *[F.coalesce(F.col(f"{bt}_count"), F.lit(0.0)).cast("double").alias(bt)
                                        for bt in types])


def peer_means(features: DataFrame, edges: DataFrame, types=C.BUSINESS_TYPES) -> DataFrame:
    """Per site and type: own count and the unrounded mean count of its peers."""
    counts = _counts_wide(features, types)
    peer_counts = counts.withColumnRenamed("site_id", "peer_id")
    means = (edges.select("site_id", "peer_id").join(peer_counts.hint("merge"), "peer_id")
             .groupBy("site_id").agg(*[F.avg(bt).alias(bt) for bt in types]))
    entries_own = [F.struct(F.lit(bt).alias("business_type"), F.col(f"o.{bt}").alias("count"),
                            F.col(f"m.{bt}").alias("peer_mean")) for bt in types]
    return (counts.alias("o").join(means.alias("m").hint("merge"), "site_id")
            .select("site_id", F.explode(F.array(*entries_own)).alias("e"))
            .select("site_id", "e.business_type", "e.count", "e.peer_mean"))


def supply_gaps(pm: DataFrame) -> DataFrame:
    return pm.select("site_id", "business_type", "count",
                     round_half_even(F.col("peer_mean"), 1).alias("expected_count"),
                     round_half_even(F.col("peer_mean") - F.col("count"), 1).alias("gap"))


def gap_validation(pm: DataFrame) -> DataFrame:
    """Leave-one-out error of the peer mean against the global-mean baseline."""
    gm = pm.groupBy("business_type").agg(F.avg("count").alias("_gm"))
    rows = pm.join(F.broadcast(gm), "business_type")
    agg = rows.groupBy("business_type").agg(
        F.avg(F.abs(F.col("peer_mean") - F.col("count"))).alias("_loo"),
        F.avg(F.abs(F.col("_gm") - F.col("count"))).alias("_base"))
    return agg.select("business_type", round_half_even(F.col("_loo"), 2).alias("loo_mae"),
                      round_half_even(F.col("_base"), 2).alias("baseline_mae"),
                      (F.col("_loo") < F.col("_base")).alias("beats_baseline"))


def _distance_sql(a: str, b: str) -> str:
    return f"sqrt(aggregate(zip_with({a}, {b}, (x, y) -> (x - y) * (x - y)), 0D, (s, v) -> s + v))"


def _window_top_k(k: int, window: int):
    def run(batches):
        frames = list(batches)
        if not frames:
            return
        pdf = pd.concat(frames, ignore_index=True)
        for _t, g in pdf.groupby("_t", sort=False):
            g = g.sort_values(["_p", "site_id"], kind="stable")
            ids = g["site_id"].to_numpy(np.int64)
            z = np.stack(g["z"].to_numpy())
            n = len(ids)
            if n < 2:
                continue
            w = min(window, n - 1)
            dist = np.full((n, 2 * w), np.inf)
            cand = np.full((n, 2 * w), -1, dtype=np.int64)
            for o in range(1, w + 1):
                d = np.sqrt(((z[o:] - z[:-o]) ** 2).sum(1))
                dist[:-o, o - 1] = d
                cand[:-o, o - 1] = ids[o:]
                dist[o:, w + o - 1] = d
                cand[o:, w + o - 1] = ids[:-o]
            kk = min(k, 2 * w)
            part = np.argpartition(dist, kk - 1, axis=1)[:, :kk]
            rows = np.repeat(ids, kk)
            peers = np.take_along_axis(cand, part, 1).reshape(-1)
            ok = peers >= 0
            yield pd.DataFrame({"site_id": rows[ok], "peer_id": peers[ok]})
    return run


def approx_knn_edges(df: DataFrame, features=C.PEER_FEATURES, k: int = 8, tables: int = 16, window: int = 64,
                     rounds: int = 2, seed: int = 42, rows_per_partition: int = 50_000) -> DataFrame:
    """About k nearest other sites per site, each with its exact distance.

    Candidates come from ``tables`` random projections: sites are range
    partitioned by (projection, value) in one shuffle and each site is
    compared with the ``window`` sites on either side in projected order.
    ``rounds`` neighbour-of-neighbour joins then refine the lists. Every
    step keeps k rows per site, so nothing grows quadratically.
    """
    z = standardize(df.select("site_id", *features), features).select("site_id", "z")
    n = z.count()
    rng = np.random.default_rng(seed)
    dirs = rng.normal(size=(tables, len(features)))
    proj = F.array(*[F.struct(F.lit(t).alias("t"),
                              sum((F.col("z")[i] * F.lit(float(dirs[t, i])) for i in range(len(features))),
                                  F.lit(0.0)).alias("p"))
                     for t in range(tables)])
    parts = max(1, math.ceil(n * tables / rows_per_partition))
    exploded = (z.select("site_id", "z", F.explode(proj).alias("e"))
                .select("site_id", "z", F.col("e.t").alias("_t"), F.col("e.p").alias("_p")))
    ranged = exploded.repartitionByRange(parts, "_t", "_p", "site_id").sortWithinPartitions("_t", "_p", "site_id")
    cand = ranged.mapInPandas(_window_top_k(k, window), "site_id long, peer_id long")
    zs = z.select(F.col("site_id").alias("_a"), F.col("z").alias("_za"))
    zp = z.select(F.col("site_id").alias("_b"), F.col("z").alias("_zb"))

    def best(pairs: DataFrame) -> DataFrame:
        scored = (pairs.distinct().where(F.col("site_id") != F.col("peer_id"))
                  .join(zs, F.col("site_id") == F.col("_a")).join(zp, F.col("peer_id") == F.col("_b"))
                  .withColumn("distance", F.expr(_distance_sql("_za", "_zb")))
                  .withColumn("dkey", F.rint(F.col("distance") * F.lit(TIE_SCALE))))
        w = Window.partitionBy("site_id").orderBy("dkey", "peer_id")
        return (scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
                .select("site_id", "rank", "peer_id", "distance"))

    edges = best(cand)
    for _ in range(rounds):
        hop = edges.select(F.col("site_id").alias("_via"), F.col("peer_id").alias("_next"))
        two = (edges.select("site_id", "peer_id").join(hop, F.col("peer_id") == F.col("_via"))
               .select("site_id", F.col("_next").alias("peer_id")))
        edges = best(edges.select("site_id", "peer_id").unionByName(two)).checkpoint(eager=True)
    return edges.select("site_id", F.col("rank").cast("int").alias("rank"), "peer_id", "distance")


# Functions of this module run inside Python tasks; pickling them by value
# means executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
