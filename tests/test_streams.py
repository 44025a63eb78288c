"""Change streams: many batches, out-of-order versions and a restart give the snapshot."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from wherewise.operators import snapshot
from wherewise.operators.supply import infrastructure_counts
from wherewise.plans.chain import Chain
from wherewise.sources.store import Store
from wherewise.sources.tables import read_table
from wherewise.streaming import changes as S


def _source(spark, scratch, table, parts, half):
    src = read_table(spark, data_dir("odd"), table)
    shuffled = src.withColumn("_k", F.xxhash64(*src.columns[:2])).withColumn("_half", F.pmod("_k", F.lit(2)))
    out = os.path.join(scratch, "src")
    for h in ((0,) if half else (0, 1)):
        (shuffled.where(F.col("_half") == h).drop("_k", "_half").repartition(parts, "_k" if False else src.columns[1])
         .write.mode("append").parquet(os.path.join(out, f"{table}.parquet")))
    return out, src


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_poi_stream_with_restart_equals_snapshot(spark, scratch_dir):
    out, src = _source(spark, scratch_dir, "map_elements", 4, half=True)
    store = Store(spark, out, root=os.path.join(scratch_dir, "store"))
    S.run_element_stream(spark, out, store, max_files_per_trigger=1)
    # Restart after more change files arrive: the second half of the log.
    rest = src.withColumn("_k", F.xxhash64(*src.columns[:2])).where(F.pmod("_k", F.lit(2)) == 1).drop("_k")
    rest.repartition(3).write.mode("append").parquet(os.path.join(out, "map_elements.parquet"))
    S.run_element_stream(spark, out, store, max_files_per_trigger=2)
    state = S.element_table(spark, f"{store.maintained('map_elements')}/poi/state").read()
    want = snapshot.live_elements(snapshot.latest_versions(src))
    got = snapshot.live_elements(state)
    assert got.count() == want.count()
    assert _rows(got.select("element_type", "element_id", "version")) == _rows(want.select("element_type", "element_id", "version"))


def test_infra_stream_equals_batch_counts(spark, scratch_dir):
    out, src = _source(spark, scratch_dir, "map_elements", 5, half=False)
    store = Store(spark, out, root=os.path.join(scratch_dir, "store"))
    sites = Chain(spark, data_dir("odd")).sites()
    S.run_infra_count_stream(spark, out, store, sites, max_files_per_trigger=2)
    got = S.counts_table(store, sites)
    want = Chain(spark, data_dir("odd")).infrastructure()
    assert _rows(got) == _rows(want.select(*got.columns))


def test_place_stream_equals_snapshot(spark, scratch_dir):
    out, src = _source(spark, scratch_dir, "rated_places", 3, half=False)
    store = Store(spark, out, root=os.path.join(scratch_dir, "store"))
    S.run_place_stream(spark, out, store, max_files_per_trigger=1)
    got = S.place_table(spark, f"{store.maintained('rated_places')}/places/state").read()
    want = snapshot.latest_fetches(src)
    assert _rows(got.select("place_id", "fetched_at", "rating")) == _rows(want.select("place_id", "fetched_at", "rating"))


def test_infra_stream_stopped_after_each_write_counts_once(spark, scratch_dir, monkeypatch):
    out, _ = _source(spark, scratch_dir, "map_elements", 2, half=False)
    store = Store(spark, out, root=os.path.join(scratch_dir, "store"))
    sites = Chain(spark, data_dir("odd")).sites()
    want = _rows(Chain(spark, data_dir("odd")).infrastructure())
    commit, stops = S.write_once, []

    def stopping(session, path, text):
        # Stop before the first manifest is made, and right after the second.
        stops.append(path)
        if len(stops) == 1:
            raise RuntimeError("stopped before the manifest")
        commit(session, path, text)
        if len(stops) == 3:
            raise RuntimeError("stopped after the manifest")

    monkeypatch.setattr(S, "write_once", stopping)
    for _ in range(2):
        with pytest.raises(Exception, match="stopped"):
            S.run_infra_count_stream(spark, out, store, sites, max_files_per_trigger=1)
    S.run_infra_count_stream(spark, out, store, sites, max_files_per_trigger=1)
    assert _rows(S.counts_table(store, sites)) == want


def test_infra_counts_follow_new_moved_and_removed_sites(spark, scratch_dir):
    out, src = _source(spark, scratch_dir, "map_elements", 3, half=True)
    store = Store(spark, out, root=os.path.join(scratch_dir, "store"))
    sites = Chain(spark, data_dir("odd")).sites()
    first = sites.where("site_id % 5 < 3").withColumn("lat", F.when(F.col("site_id") % 5 == 1, F.col("lat") + 0.01).otherwise(F.col("lat")))
    later = sites.where("site_id % 5 != 2")

    def counted(known):
        S.run_infra_count_stream(spark, out, store, known, max_files_per_trigger=2)
        live = snapshot.live_elements(snapshot.latest_versions(read_table(spark, out, "map_elements")))
        got = S.counts_table(store, known)
        assert _rows(got) == _rows(infrastructure_counts(known, live).select(*got.columns))

    counted(first)
    counted(later)  # other sites, no new changes
    rest = src.withColumn("_k", F.xxhash64(*src.columns[:2])).where(F.pmod("_k", F.lit(2)) == 1).drop("_k")
    rest.repartition(2).write.mode("append").parquet(os.path.join(out, "map_elements.parquet"))
    counted(sites)  # both at once


def test_new_file_in_a_subfolder_reaches_steps_and_streams(spark, scratch_dir):
    from wherewise.plans import queries, stream_jobs
    source = os.path.join(scratch_dir, "src")
    table = read_table(spark, data_dir("odd"), "map_elements")
    read_table(spark, data_dir("odd"), "localities").write.parquet(f"{source}/localities.parquet")
    half = F.pmod(F.xxhash64("element_id"), F.lit(2)).alias("half")
    for k in (0, 1):
        table.where(half == k).coalesce(1).write.parquet(f"{source}/map_elements.parquet/half={k}")
        seen = table.where(half <= k)
        want = _rows(snapshot.live_elements(snapshot.latest_versions(seen)).select("element_type", "element_id", "version"))
        for job in (queries.poi_snapshot, stream_jobs.poi_change_stream):
            assert _rows(job(spark, source).select("element_type", "element_id", "version")) == want
    folder = Store(spark, source).maintained("map_elements")
    assert len(os.listdir(f"{folder.removeprefix('file:')}/poi/state/manifests")) >= 2
