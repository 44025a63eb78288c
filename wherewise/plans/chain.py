"""The feature chain from raw tables to the enriched feature table.

``Chain`` binds a step store to one input data set. Each method returns a
DataFrame read back from its stored step, building it on first use, so every
job downstream of the merge reads compact Parquet instead of re-running the
radius joins, and a chain stopped part way resumes where it stopped.

Steps (each an overwrite of its table):

    sites, quarantine      valid sites and rejected ids (ingest)
    map elements           newest version per element, deletions kept (kept by upserts)
    places                 current listing per rated place (kept by upserts)
    infrastructure         13 radius counts per site
    supply                 per site and business type: count, rating, viability
    rent                   rate, rent per square foot, tier
    merged                 all valid sites with the 55 joined features and missing count
    features               kept sites, gaps filled, six footfall scores added
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C
from ..operators import merge as M
from ..operators import snapshot, sites as S, supply as SU
from ..operators.footfall import add_footfall
from ..operators.rent import rent_features
from ..sources.store import Store


class Chain:
    def __init__(self, spark: SparkSession, source_dir: str, store: Store | None = None,
                 box: C.CoordinateBox = C.CoordinateBox(), supply_source: str = "rated",
                 seed: int = 42, zone_multiplier: dict[str, float] | None = None, force: bool = False):
        """``supply_source`` is rated (places), map (elements) or synthetic; the last is drawn from seed and multipliers."""
        if supply_source not in ("rated", "map", "synthetic"):
            raise ValueError(f"unknown supply source {supply_source}")
        self.spark = spark
        self.supply_source, self.seed, self.zone_multiplier = supply_source, seed, zone_multiplier or {}
        drawn = (seed, sorted(self.zone_multiplier.items())) if supply_source == "synthetic" else ()
        self.store = store or Store(spark, source_dir, arguments=repr((box, supply_source, drawn)))
        self.box = box
        self.force = force

    # raw inputs
    def raw(self, name: str) -> DataFrame:
        return self.store.raw(name)

    def _step(self, name, build):
        return self.store.step(name, build, force=self.force)

    # ingest
    def sites(self) -> DataFrame:
        if self.force or not self.store.done("sites"):
            valid, quarantine = S.split_sites(self.raw("localities"), self.box)
            self.store.overwrite("quarantine", quarantine)
            self.store.overwrite("sites", valid)
        return self.store.read("sites")

    def quarantine(self) -> DataFrame:
        self.sites()
        return self.store.read("quarantine")

    def element_state(self) -> DataFrame:
        """Newest version per map element (deletions kept): the point-of-interest table."""
        return self.store.upserted("map_elements", snapshot.latest_versions, snapshot.merge_element_state)

    def live_elements(self) -> DataFrame:
        return snapshot.live_elements(self.element_state())

    def places(self) -> DataFrame:
        """Latest fetch per place: the places table."""
        return self.store.upserted("rated_places", snapshot.latest_fetches, snapshot.merge_places)

    # features
    def infrastructure(self) -> DataFrame:
        return self._step("infrastructure",
                          lambda: SU.infrastructure_counts(self.sites(), self.live_elements()))

    def supply(self) -> DataFrame:
        def build():
            if self.supply_source == "rated":
                return SU.rated_supply(self.sites(), self.places())
            if self.supply_source == "map":
                return SU.map_supply(self.sites(), self.live_elements())
            return SU.synthetic_supply(self.sites(), self.seed, self.zone_multiplier)
        return self._step("supply", build)

    def rent(self) -> DataFrame:
        return self._step("rent", lambda: rent_features(
            self.sites(), self.raw("site_rates"), self.raw("zone_rates")))

    def merged(self) -> DataFrame:
        """All valid sites with the joined features, missing count and sparse flag."""
        return self._step("merged", lambda: M.mark_sparse(M.join_sources(
            self.sites(), self.infrastructure(), SU.supply_wide(self.supply()), self.rent())))

    def filled(self) -> DataFrame:
        """Kept sites with gaps filled (no footfall yet)."""
        def build():
            kept = self.merged().where(~F.col("_sparse")).drop("_sparse", "missing")
            return M.impute_medians(kept)
        return self._step("filled", build)

    def features(self) -> DataFrame:
        """The feature table: kept, filled sites with the six footfall scores."""
        return self._step("features", lambda: add_footfall(self.filled()))

    def dropped(self) -> DataFrame:
        return M.dropped_sites(self.merged())

    # enrichment, peers, profiles
    def enriched(self) -> DataFrame:
        """Long (site_id, business_type) table: saturation, economics, market tag."""
        def build():
            from ..operators import market as MK
            rows = MK.enrich(self.features())
            return MK.add_tags(rows).join(
                self.features().select("site_id", "name", "zone", "rent_tier").hint("merge"), "site_id")
        return self._step("enriched", build)

    def peer_edges(self) -> DataFrame:
        """(site_id, rank, peer_id, distance unrounded): 8 nearest peers per site."""
        from ..operators import peers as P
        return self._step("peer_edges", lambda: P.knn_edges(self.features()))

    def peer_means(self) -> DataFrame:
        from ..operators import peers as P
        return self._step("peer_means", lambda: P.peer_means(self.features(), self.peer_edges()))

    def cluster_features(self) -> DataFrame:
        from ..operators import profiles as PR
        return self._step("cluster_features", lambda: PR.cluster_features(self.features()))

    def profiles(self) -> DataFrame:
        """(site_id, cluster_id, cluster_label) per kept site."""
        from ..operators import profiles as PR

        def build():
            cf = self.cluster_features()
            clusters = PR.assign_clusters(cf)
            return PR.label_sites(cf, clusters)
        return self._step("profiles", build)

    def footfall_bounds(self) -> dict:
        from ..operators.footfall import footfall_bounds
        return footfall_bounds(self.filled())
