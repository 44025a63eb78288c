"""Reduce change logs to their current rows.

Map elements: the newest version of each (element_type, element_id) decides,
whatever the arrival order; an element whose newest version deletes it is
not live. The reduced state keeps those deletions as tombstones so that an
older version arriving later can never bring the element back.

Rated places: the latest fetch of each place_id is current.

Both reductions are ``max_by`` aggregates, which Spark computes partially on
the map side before the shuffle, so a key with many versions costs no more
than its partial rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ELEMENT_KEY = ("element_type", "element_id")
ELEMENT_COLUMNS = ("element_type", "element_id", "version", "changeset", "edited_at",
                   "visible", "lat", "lng", "tags")
LIVE_COLUMNS = tuple(c for c in ELEMENT_COLUMNS if c != "visible")
PLACE_COLUMNS = ("place_id", "name", "types", "lat", "lng", "rating", "user_ratings_total",
                 "business_status", "fetched_at")


def latest_versions(changes: DataFrame) -> DataFrame:
    """Newest row per element, deletions included (the element state)."""
    rest = [c for c in ELEMENT_COLUMNS if c not in ELEMENT_KEY]
    return (changes.groupBy(*ELEMENT_KEY)
            .agg(F.max_by(F.struct(*rest), F.col("version")).alias("r"))
            .select(*ELEMENT_KEY, *[F.col(f"r.{c}").alias(c) for c in rest]))


def live_elements(state: DataFrame) -> DataFrame:
    """Live elements of an element state: newest version not a deletion."""
    return state.where(F.col("visible")).select(*LIVE_COLUMNS)


def states_at(changes: DataFrame, instants: dict[str, object]) -> DataFrame:
    """Element rows that were live at any of several instants, with a boolean column per instant.

    The state at an instant holds each element's newest version among the edits
    made by then, unless that version deletes it. ``instants`` names them; None
    is after the last edit. One aggregate finds all states.
    """
    rest = F.struct(*[c for c in ELEMENT_COLUMNS if c not in ELEMENT_KEY])
    newest = []
    for name, at in instants.items():
        made = F.lit(True) if at is None else F.col("edited_at") <= F.lit(at)
        newest.append(F.max_by(F.when(made, rest), F.when(made, F.col("version"))).alias(name))
    versions = changes.groupBy(*ELEMENT_KEY).agg(*newest)
    # An element that kept its version is one row that counts at several instants.
    each = F.explode(F.array_distinct(F.transform(F.array(*instants), lambda r: r.version))).alias("version")
    rows = versions.select("*", each).where(F.col("version").isNotNull())
    state = F.coalesce(*[F.when(F.col(f"{n}.version") == F.col("version"), F.col(n)) for n in instants])
    held = [F.coalesce(F.col(f"{n}.version") == F.col("version"), F.lit(False)).alias(n) for n in instants]
    rows = rows.select(*ELEMENT_KEY, state.alias("r"), *held)
    return rows.where("r.visible").select(*ELEMENT_KEY, *[f"r.{c}" for c in LIVE_COLUMNS if c not in ELEMENT_KEY], *instants)


def merge_element_state(state: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Upsert change rows into an element state; equal to a rebuild."""
    batch = changes.select(*ELEMENT_COLUMNS)
    return latest_versions(batch if state is None else state.select(*ELEMENT_COLUMNS).unionByName(batch))


def latest_fetches(fetches: DataFrame) -> DataFrame:
    """Latest fetch per place_id (the current places)."""
    rest = [c for c in PLACE_COLUMNS if c != "place_id"]
    return (fetches.groupBy("place_id")
            .agg(F.max_by(F.struct(*rest), F.col("fetched_at")).alias("r"))
            .select("place_id", *[F.col(f"r.{c}").alias(c) for c in rest]))


def merge_places(current: DataFrame | None, fetches: DataFrame) -> DataFrame:
    batch = fetches.select(*PLACE_COLUMNS)
    return latest_fetches(batch if current is None else current.select(*PLACE_COLUMNS).unionByName(batch))
