"""Change-log streams kept as current tables.

Each stream reads its raw table as an unbounded file source and applies
every micro-batch with ``foreachBatch``:

* The state table is partitioned by a hash bucket of the key. A batch only
  reads the buckets it touches, merges them with its rows (newest version, or
  latest fetch, wins) and writes them to a folder of its own.
* A manifest then names the folder of every bucket and the batch's number, and
  appears whole or not at all. A job stopped at any point finds either the old
  or the new state, and a batch that is replayed after its manifest is skipped.
* Infrastructure counts are maintained by retraction: for every element
  whose newest version changes, the old version's contributions are
  subtracted and the new one's added, through the same grid join as the
  batch job. The same manifest names the counts, the elements they reflect and
  the sites they cover. Sites that are new or have moved since are counted from
  the current elements when the job starts.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C
from ..operators import snapshot
from ..operators.classify import category_rules, classify_elements
from ..operators.radius import pairs_within
from ..sources.store import Store, is_dir, latest_number, read_text, write_once
from ..sources.tables import SCHEMAS

DEFAULT_BUCKETS = 64


def change_stream(spark: SparkSession, source_dir: str, table: str, max_files_per_trigger: int | None = None
                  ) -> DataFrame:
    """Stream the files of one raw table (``<table>.parquet`` or a folder of parts)."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    path = f"{source_dir.rstrip('/')}/{table}.parquet"
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(source_dir)


class BucketedTable:
    """A keyed table partitioned by hash bucket, updated bucket by bucket."""

    def __init__(self, spark: SparkSession, path: str, key: list[str], columns: list[str],
                 merge: Callable[[DataFrame | None, DataFrame], DataFrame], buckets: int = DEFAULT_BUCKETS):
        self.spark, self.path, self.key, self.columns = spark, path, key, columns
        self.merge, self.buckets = merge, buckets

    def manifest(self) -> dict:
        """The last committed batch, the folder of each bucket, and what the batch stored besides."""
        n = latest_number(self.spark, f"{self.path}/manifests")
        return json.loads(read_text(self.spark, f"{self.path}/manifests/{n}")) if n is not None else {
            "batch": -1, "buckets": {}, "extra": {}}

    def read(self, buckets: list[int] | None = None) -> DataFrame | None:
        """The whole table or some buckets of it; None if it has none of them."""
        folders = self.manifest()["buckets"]
        paths = [f"{self.path}/batch={v}/_bucket={b}" for b, v in folders.items() if buckets is None or int(b) in buckets]
        return self.spark.read.parquet(*paths).select(*self.columns) if paths else None

    def bucket(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_bucket", F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int"))

    def touched(self, batch: DataFrame) -> list[int]:
        return [int(r[0]) for r in self.bucket(batch).select("_bucket").distinct().collect()]

    def upsert(self, batch: DataFrame, number: int, extra: dict | None = None) -> None:
        """Merge a batch; extra is committed with it. A batch that was committed before is skipped."""
        before = self.manifest()
        if number <= before["batch"]:
            return
        buckets = self.touched(batch)
        if buckets:
            merged = self.bucket(self.merge(self.read(buckets), batch.select(*self.columns)))
            # One task per bucket keeps one file per rewritten bucket.
            (merged.repartition(self.buckets, "_bucket").write.mode("overwrite").partitionBy("_bucket")
             .parquet(f"{self.path}/batch={number}"))
        self.commit({"batch": number, "buckets": {**before["buckets"], **{str(b): number for b in buckets}}, "extra": extra or {}})

    def next_number(self) -> int:
        n = latest_number(self.spark, f"{self.path}/manifests")
        return 0 if n is None else n + 1

    def commit(self, manifest: dict) -> None:
        write_once(self.spark, f"{self.path}/manifests/{self.next_number()}", json.dumps(manifest))


def element_table(spark: SparkSession, path: str, buckets: int = DEFAULT_BUCKETS) -> BucketedTable:
    return BucketedTable(spark, path, list(snapshot.ELEMENT_KEY), list(snapshot.ELEMENT_COLUMNS),
                         snapshot.merge_element_state, buckets)


def place_table(spark: SparkSession, path: str, buckets: int = DEFAULT_BUCKETS) -> BucketedTable:
    return BucketedTable(spark, path, ["place_id"], list(snapshot.PLACE_COLUMNS), snapshot.merge_places, buckets)


def _run(stream: DataFrame, apply: Callable[[DataFrame, int], None], checkpoint: str,
         available_now: bool = True):
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def run_element_stream(spark: SparkSession, source_dir: str, store: Store, name: str = "poi",
                       max_files_per_trigger: int | None = None, available_now: bool = True):
    """Keep the live point-of-interest table current from the map change log."""
    table = element_table(spark, f"{store.maintained('map_elements')}/{name}/state")
    return _run(change_stream(spark, source_dir, "map_elements", max_files_per_trigger),
                table.upsert, f"{store.maintained('map_elements')}/{name}/checkpoint", available_now)


def run_place_stream(spark: SparkSession, source_dir: str, store: Store, name: str = "places",
                     max_files_per_trigger: int | None = None, available_now: bool = True):
    """Keep the current place listings up to date from place fetches."""
    table = place_table(spark, f"{store.maintained('rated_places')}/{name}/state")
    return _run(change_stream(spark, source_dir, "rated_places", max_files_per_trigger),
                table.upsert, f"{store.maintained('rated_places')}/{name}/checkpoint", available_now)


def count_delta(sites: DataFrame, old: DataFrame, new: DataFrame, categories=None) -> DataFrame:
    """(site_id, category, delta): -1 for each old contribution, +1 for each new one."""
    categories = C.INFRA_CATEGORIES if categories is None else categories
    rules = category_rules(categories, {})
    live_old = snapshot.live_elements(old).withColumn("_w", F.lit(-1))
    live_new = snapshot.live_elements(new).withColumn("_w", F.lit(1))
    both = live_old.unionByName(live_new).where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    points = classify_elements(both.withColumn("_v", F.col("version")), rules, keep=("lat", "lng", "_w", "_v"))
    radii = sorted({r for r, _ in categories.values()})
    pairs = pairs_within(sites, points, radii, ["element_type", "element_id", "_v"])
    return pairs.groupBy("site_id", "category").agg(F.sum("_w").alias("delta"))


def count_table(spark: SparkSession, store: Store, name: str) -> BucketedTable:
    """The elements that the infrastructure counts reflect. Other categories or radii start anew."""
    rules = hashlib.sha1(repr(sorted(C.INFRA_CATEGORIES.items())).encode()).hexdigest()[:10]
    return element_table(spark, f"{store.maintained('map_elements')}/{name}-{rules}/state")


def cover_sites(state: BucketedTable, sites: DataFrame) -> None:
    """Make the kept counts those of ``sites``: count new and moved ones from the current elements, drop others."""
    spark, before = state.spark, state.manifest()
    if "sites" not in before["extra"]:
        return
    covered = spark.read.parquet(before["extra"]["sites"])
    new, gone = sites.subtract(covered), covered.subtract(sites)
    if new.isEmpty() and gone.isEmpty():
        return
    elements = state.read()
    counts = spark.read.parquet(before["extra"]["counts"]).join(gone, "site_id", "left_anti")
    if elements is not None:
        counts = counts.unionByName(count_delta(new, elements.limit(0), elements))
    extra = {k: f"{state.path}/{k}/sites-{state.next_number()}" for k in ("counts", "sites")}
    counts.write.mode("overwrite").parquet(extra["counts"])
    sites.write.mode("overwrite").parquet(extra["sites"])
    state.commit({**before, "extra": extra})


def run_infra_count_stream(spark: SparkSession, source_dir: str, store: Store, sites: DataFrame,
                           name: str = "infra", max_files_per_trigger: int | None = None,
                           available_now: bool = True):
    """Maintain per-site infrastructure counts from the map change log."""
    state = count_table(spark, store, name)
    sites = sites.select("site_id", "lat", "lng").cache()
    cover_sites(state, sites)

    def apply(batch: DataFrame, epoch: int) -> None:
        before = state.manifest()
        if epoch <= before["batch"]:
            return
        newest = snapshot.latest_versions(batch.select(*snapshot.ELEMENT_COLUMNS))
        key = list(snapshot.ELEMENT_KEY)
        prev = state.read(state.touched(newest))
        if prev is None:
            changed, old = newest, newest.limit(0)
        else:
            p = prev.select(*key, F.col("version").alias("_pv"))
            changed = (newest.join(p, key, "left")
                       .where(F.col("_pv").isNull() | (F.col("version") > F.col("_pv"))).drop("_pv"))
            old = prev.join(changed.select(*key), key, "left_semi")
        merged = count_delta(sites, old, changed)
        if "counts" in before["extra"]:
            merged = merged.unionByName(spark.read.parquet(before["extra"]["counts"]))
        path = f"{state.path}/counts/{epoch}"
        (merged.groupBy("site_id", "category").agg(F.sum("delta").alias("delta")).where("delta != 0")
         .write.mode("overwrite").parquet(path))
        covered = before["extra"].get("sites", f"{state.path}/sites/{epoch}")
        if "sites" not in before["extra"]:
            sites.write.mode("overwrite").parquet(covered)
        state.upsert(batch, epoch, {"counts": path, "sites": covered})

    return _run(change_stream(spark, source_dir, "map_elements", max_files_per_trigger), apply,
                f"{state.path.removesuffix('/state')}/checkpoint", available_now)


def counts_table(store: Store, sites: DataFrame, name: str = "infra", categories=C.INFRA_FEATURES) -> DataFrame:
    """The maintained counts as one row per site with 13 columns (0 where nothing is near)."""
    spark = sites.sparkSession
    path = count_table(spark, store, name).manifest()["extra"].get("counts")
    base = sites.select("site_id")
    if path is None:
        return base.select("site_id", *[F.lit(0).cast("bigint").alias(c) for c in categories])
    wide = spark.read.parquet(path).groupBy("site_id").agg(*[
        F.sum(F.when(F.col("category") == c, F.col("delta"))).alias(c) for c in categories])
    return base.join(wide, "site_id", "left").select(
        "site_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in categories])
