"""Sparse-site dropping and median filling against pandas, with null edge cases."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from wherewise import config as C
from wherewise.operators import merge as M

FEATS = list(C.MERGED_FEATURES)


def _frame(spark):
    rng = np.random.default_rng(11)
    rows = []
    zones = ["A"] * 5 + ["B"] * 4 + ["C"] * 3 + [None] * 2
    for i, z in enumerate(zones):
        vals = [float(v) for v in rng.integers(0, 9, len(FEATS))]
        rows.append([i, f"s{i}", None, 19.0, 72.0, z] + vals + ["moderate"])
    for r in rows[:3]:
        r[6 + FEATS.index("offices")] = None  # nulls inside zone A
    for r in rows:
        if r[5] == "C":
            r[6 + FEATS.index("malls")] = None  # a zone with no value at all
        if r[0] not in (4, 6, 7):
            r[6 + FEATS.index("bar_rating")] = None  # a column null almost everywhere
    rows[6][6:6 + 22] = [None] * 22  # 22 of 55 missing: kept
    rows[7][6:6 + 23] = [None] * 23  # 23 of 55 missing: dropped
    cols = ["site_id long", "name string", "ward string", "lat double", "lng double", "zone string"]
    cols += [f"{c} double" for c in FEATS] + ["rent_tier string"]
    return spark.createDataFrame([tuple(r) for r in rows], ", ".join(cols)), rows


def _pandas_fill(rows):
    cols = ["site_id", "name", "ward", "lat", "lng", "zone"] + FEATS + ["rent_tier"]
    df = pd.DataFrame(rows, columns=cols)
    df = df[df[FEATS].isna().sum(axis=1) <= 22].copy()
    for c in FEATS:
        if df[c].isna().any():
            df[c] = df[c].fillna(df.groupby("zone")[c].transform("median"))
            df[c] = df[c].fillna(df[c].median())
    return df


def test_sparse_split(spark):
    df, _ = _frame(spark)
    marked = M.mark_sparse(df)
    dropped = {r["site_id"]: r for r in M.dropped_sites(marked).collect()}
    assert set(dropped) == {7}
    assert dropped[7]["missing"] == 23 and dropped[7]["missing_fraction"] == round(23 / 55, 3)


def test_median_fill_matches_pandas(spark):
    df, rows = _frame(spark)
    kept = M.mark_sparse(df).where(~F.col("_sparse")).drop("_sparse", "missing")
    got = M.impute_medians(kept).toPandas().sort_values("site_id").reset_index(drop=True)
    want = _pandas_fill(rows).sort_values("site_id").reset_index(drop=True)
    for c in FEATS:
        assert np.allclose(got[c].astype(float), want[c].astype(float), equal_nan=True), c


def test_null_profile_counts(spark):
    df, _ = _frame(spark)
    marked = M.mark_sparse(df)
    kept = marked.where(~F.col("_sparse")).drop("_sparse", "missing")
    prof = {r["feature"]: r for r in M.null_profile(marked, M.impute_medians(kept)).collect()}
    assert prof["offices"]["nulls_joined"] == 5 and prof["offices"]["nulls_filled"] == 0
    assert prof["malls"]["nulls_filled"] == 0
    assert prof["railway_stations"]["sites_joined"] == 14 and prof["railway_stations"]["sites_kept"] == 13


def test_origins_are_found_without_broadcasts(spark):
    kept = spark.createDataFrame([(1, "a", "z", 5.0), (2, "b", "z", None), (3, "c", None, None)], "site_id long, name string, zone string, malls double")
    found = M.value_origins(kept, kept.fillna(5.0, ["malls"]), ["malls"])
    assert "BroadcastExchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert {r["site_id"]: r["origin"] for r in found.collect()} == {1: "file", 2: "zone", 3: "global"}
