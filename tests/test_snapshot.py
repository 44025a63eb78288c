"""Change-log reduction: newest version wins whatever the arrival order."""

import datetime as dt

from wherewise.operators import snapshot
from wherewise.sources.tables import SCHEMAS

T0 = dt.datetime(2020, 1, 1)


def _rows():
    # (type, id, version, changeset, edited_at, visible, lat, lng, tags); made-up edits.
    return [
        ("node", 1, 2, 10, T0, True, 19.0, 72.0, {"amenity": "cafe"}),
        ("node", 1, 1, 9, T0 + dt.timedelta(days=5), True, 18.0, 71.0, {"amenity": "bar"}),
        ("node", 1, 2, 10, T0, True, 19.0, 72.0, {"amenity": "cafe"}),
        ("node", 2, 3, 11, T0, False, None, None, {}),
        ("node", 2, 2, 8, T0 + dt.timedelta(days=9), True, 19.1, 72.1, {"shop": "mall"}),
        ("way", 2, 1, 7, T0, True, None, None, {"tourism": "hotel"}),
    ]


def test_live_elements(spark):
    df = spark.createDataFrame(_rows(), SCHEMAS["map_elements"])
    live = {(r["element_type"], r["element_id"]): r for r in snapshot.live_elements(snapshot.latest_versions(df)).collect()}
    assert set(live) == {("node", 1), ("way", 2)}
    assert live[("node", 1)]["version"] == 2 and live[("node", 1)]["tags"] == {"amenity": "cafe"}
    assert live[("way", 2)]["lat"] is None


def test_upsert_equals_rebuild(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMAS["map_elements"])
    first = spark.createDataFrame(rows[3:], SCHEMAS["map_elements"])
    second = spark.createDataFrame(rows[:3], SCHEMAS["map_elements"])
    state = snapshot.merge_element_state(None, first)
    state = snapshot.merge_element_state(state, second)
    state = snapshot.merge_element_state(state, first)
    a = sorted(tuple(r) for r in snapshot.live_elements(state).collect())
    b = sorted(tuple(r) for r in snapshot.live_elements(snapshot.latest_versions(df)).collect())
    assert a == b


def test_latest_fetch_keeps_null_rating(spark):
    rows = [("p1", "A", ["cafe"], 19.0, 72.0, 4.0, 10, "OPERATIONAL", T0),
            ("p1", "A", ["cafe"], 19.0, 72.0, None, None, "OPERATIONAL", T0 + dt.timedelta(days=1)),
            ("p2", "B", None, 19.0, 72.0, 3.0, 1, None, T0)]
    df = spark.createDataFrame(rows, SCHEMAS["rated_places"])
    cur = {r["place_id"]: r for r in snapshot.latest_fetches(df).collect()}
    assert cur["p1"]["rating"] is None and cur["p2"]["types"] is None
