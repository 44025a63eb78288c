"""Site ingest: repeats collapse, bad coordinates are quarantined with a reason."""

from wherewise.config import CoordinateBox
from wherewise.operators.sites import split_sites, zone_counts
from wherewise.sources.tables import SCHEMAS


def test_split_sites_with_box(spark):
    # Made-up catalog rows: a repeat, a swapped pair, a missing position, null ward and zone.
    rows = [(1, "Alpha", "A", 19.0, 72.8, "Z1"), (1, "Alpha", "A", 19.0, 72.8, "Z1"),
            (2, "Beta", None, 72.8, 19.0, "Z1"), (3, "Gamma", "B", None, 72.9, None),
            (4, "Delta", "B", 19.2, 72.9, None), (5, "Épsilon ", "C", 19.3, 73.0, "z1")]
    df = spark.createDataFrame(rows, SCHEMAS["localities"])
    valid, quarantine = split_sites(df, CoordinateBox(18.0, 20.0, 72.0, 74.0))
    assert sorted(r["site_id"] for r in valid.collect()) == [1, 4, 5]
    assert {r["site_id"]: r["reason"] for r in quarantine.collect()} == {2: "out_of_box", 3: "missing_coordinates"}
    names = {r["site_id"]: r["name"] for r in valid.collect()}
    assert names[5] == "Épsilon "
    counts = {r["zone"]: r["sites"] for r in zone_counts(valid).collect()}
    assert counts == {"Z1": 1, None: 1, "z1": 1}
    whole, _q = split_sites(df)
    assert sorted(r["site_id"] for r in whole.collect()) == [1, 2, 4, 5]
