"""Streaming jobs, run until the available input is consumed.

Each job keeps its state and stream checkpoint in a folder that stays when files
arrive, so calling it again resumes from the checkpoint and reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import snapshot
from ..streaming import changes as S
from .chain import Chain


def poi_change_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Live point-of-interest table maintained from the map change log stream."""
    ch = Chain(spark, source_dir)
    S.run_element_stream(spark, source_dir, ch.store, max_files_per_trigger=max_files_per_trigger)
    state = S.element_table(spark, f"{ch.store.maintained('map_elements')}/poi/state").read()
    return snapshot.live_elements(state)


def place_change_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Current place listings maintained from the place fetch stream."""
    ch = Chain(spark, source_dir)
    S.run_place_stream(spark, source_dir, ch.store, max_files_per_trigger=max_files_per_trigger)
    return S.place_table(spark, f"{ch.store.maintained('rated_places')}/places/state").read()


def infra_counts_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-site infrastructure counts maintained from the map change log stream."""
    ch = Chain(spark, source_dir)
    sites = ch.sites()
    S.run_infra_count_stream(spark, source_dir, ch.store, sites, max_files_per_trigger=max_files_per_trigger)
    return S.counts_table(ch.store, sites)
