"""Site profiles: k-means clusters on six footfall and density features,
named by ranking the cluster centroids.

MLlib's k-means has no multi-start option, so the best of several seeds (by
training cost) is kept; the seeds are fitted from a small thread pool on one
cached input. Cluster ids are renumbered by centroid order so that labels do
not depend on the seed that won.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config as C
from ..functions.rounding import round_half_even

LABEL_RULES = (
    "Corporate Hub", "Student Zone", "Commercial Market", "Residential Area", "Mixed-Use Locality")


def cluster_features(features: DataFrame) -> DataFrame:
    """Three footfall scores and offices, colleges and rent as % of their maxima."""
    src = {"norm_offices": "offices", "norm_colleges": "colleges", "norm_rent": "est_rent_sqft"}
    tops = features.agg(*[F.max(c).alias(c) for c in src.values()]).first()
    cols = [F.col("site_id")]
    for c in ("overall_footfall", "office_hr_footfall", "weekend_footfall"):
        cols.append(F.coalesce(F.col(c), F.lit(0.0)).alias(c))
    for out, c in src.items():
        top = tops[c]
        if top is None or top == 0:
            cols.append(F.lit(0.0).alias(out))
        else:
            cols.append(F.coalesce(F.col(c).cast("double") / F.lit(float(top)) * F.lit(100.0), F.lit(0.0)).alias(out))
    return features.select(*cols)


def _assemble(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(C.CLUSTER_FEATURES), outputCol="features").transform(df)


def fit_best_kmeans(vectors: DataFrame, k: int, starts: int = 10, seed: int = 42,
                    max_iter: int = 300, parallelism: int = 4):
    """Fit ``starts`` seeds and keep the model with the lowest training cost."""
    def fit(i):
        return KMeans(k=k, seed=seed + i, maxIter=max_iter, featuresCol="features").fit(vectors)
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, starts))) as pool:
        models = list(pool.map(fit, range(starts)))
    return min(models, key=lambda m: (m.summary.trainingCost, models.index(m)))


def assign_clusters(cf: DataFrame, k: int = 5, starts: int = 10, seed: int = 42) -> DataFrame:
    """(site_id, cluster_id) with ids renumbered by centroid order."""
    vectors = _assemble(cf).select("site_id", "features").cache()
    model = fit_best_kmeans(vectors, k, starts, seed)
    centers = sorted(range(len(model.clusterCenters())), key=lambda i: tuple(model.clusterCenters()[i]))
    renumber = {old: new for new, old in enumerate(centers)}
    mapping = F.create_map(*[x for o, n in renumber.items() for x in (F.lit(o), F.lit(n))])
    out = model.transform(vectors).select("site_id", F.element_at(mapping, F.col("prediction")).cast("int").alias("cluster_id"))
    return out


def centroid_labels(cf: DataFrame, clusters: DataFrame) -> DataFrame:
    """(cluster_id, cluster_label) from centroid ranks (ascending, ties averaged)."""
    cents = (cf.join(clusters.hint("merge"), "site_id").groupBy("cluster_id")
             .agg(*[F.avg(c).alias(c) for c in C.CLUSTER_FEATURES]))
    ranked = cents
    for c in ("overall_footfall", "office_hr_footfall", "weekend_footfall", "norm_colleges", "norm_rent"):
        w = Window.orderBy(c)
        tie = Window.partitionBy(c)
        # Average rank of tied values = first rank + (ties - 1) / 2.  The window
        # spans the k centroid rows only.
        ranked = ranked.withColumn(f"r_{c}", F.rank().over(w) + (F.count(F.lit(1)).over(tie) - 1) / 2.0)
    label = (F.when(F.col("r_office_hr_footfall") >= 4, LABEL_RULES[0])
             .when((F.col("r_norm_colleges") >= 4) & (F.col("r_norm_rent") <= 2), LABEL_RULES[1])
             .when(F.col("r_weekend_footfall") >= 4, LABEL_RULES[2])
             .when((F.col("r_overall_footfall") >= 3) & (F.col("r_norm_rent") <= 3), LABEL_RULES[3])
             .otherwise(LABEL_RULES[4]))
    return ranked.select("cluster_id", label.alias("cluster_label"))


def label_sites(cf: DataFrame, clusters: DataFrame) -> DataFrame:
    labels = centroid_labels(cf, clusters)
    return clusters.join(F.broadcast(labels), "cluster_id").select("site_id", "cluster_id", "cluster_label")


def cluster_summary(cf: DataFrame, profiles: DataFrame) -> DataFrame:
    rows = cf.join(profiles.hint("merge"), "site_id")
    by_cluster = rows.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("sites"), *[F.avg(c).alias(c) for c in C.CLUSTER_FEATURES])
    by_label = rows.groupBy("cluster_label").agg(
        F.count(F.lit(1)).alias("sites"), *[round_half_even(F.avg(c), 1).alias(c) for c in C.CLUSTER_FEATURES])
    a = by_cluster.select(F.lit("cluster").alias("level"), F.col("cluster_id").cast("string").alias("group"),
                          "sites", *C.CLUSTER_FEATURES)
    b = by_label.select(F.lit("label").alias("level"), F.col("cluster_label").alias("group"),
                        "sites", *C.CLUSTER_FEATURES)
    return a.unionByName(b)


def elbow(cf: DataFrame, ks=range(2, 11), starts: int = 10, seed: int = 42, parallelism: int = 4) -> DataFrame:
    """Training cost of the best of ``starts`` seeds for each k."""
    vectors = _assemble(cf).select("features").cache()
    rows = []
    for k in ks:
        m = fit_best_kmeans(vectors, k, starts, seed, parallelism=parallelism)
        rows.append((int(k), float(m.summary.trainingCost)))
    vectors.unpersist()
    return cf.sparkSession.createDataFrame(rows, "k int, cost double")
