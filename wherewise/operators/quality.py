"""Rule checks over the raw site, rate and request tables.

Every check is a conditional count; all checks of one table run in a single
aggregate, and the result has one row per check, passing checks included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config as C
from .sites import coordinate_problem


def _rows(table: str, row, names) -> list[tuple[str, str, int]]:
    return [(table, n, int(row[n] or 0)) for n in names]


def quality_checks(localities: DataFrame, valid_sites: DataFrame, site_rates: DataFrame,
                   zone_rates: DataFrame, scenarios: DataFrame, site_pairs: DataFrame,
                   box: C.CoordinateBox = C.CoordinateBox()) -> DataFrame:
    spark = localities.sparkSession
    out: list[tuple[str, str, int]] = []

    distinct = localities.distinct()
    loc = localities.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("lat").isNull() | F.col("lng").isNull()).alias("missing_coordinates"),
        F.count_if(coordinate_problem(box) == "out_of_box").alias("out_of_box"),
        F.count_if(F.col("zone").isNull()).alias("null_zone"),
        F.count_if(F.col("ward").isNull()).alias("null_ward")).first()
    d = distinct.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    conflicting = (distinct.groupBy("site_id").agg(F.count(F.lit(1)).alias("n"))
                   .where(F.col("n") > 1).count())
    out.append(("localities", "repeated_rows", int(loc["rows"]) - int(d)))
    out.append(("localities", "conflicting_site_id", int(conflicting)))
    out += _rows("localities", loc, ["missing_coordinates", "out_of_box", "null_zone", "null_ward"])

    names = valid_sites.select(F.col("name").alias("_vn")).distinct()
    sr = (site_rates.join(names, site_rates.name == names._vn, "left")
          .agg(F.count_if(F.col("reckoner_rate").isNull()).alias("null_rate"),
               F.count_if(F.col("reckoner_rate") == 0).alias("zero_rate"),
               F.count_if(F.col("_vn").isNull()).alias("unmatched_name")).first())
    out += _rows("site_rates", sr, ["null_rate", "zero_rate", "unmatched_name"])

    zr = zone_rates.agg(F.count_if(F.col("reckoner_rate") == 0).alias("zero_rate")).first()
    missing_zone = (valid_sites.where(F.col("zone").isNotNull()).select("zone").distinct()
                    .join(zone_rates.select("zone"), "zone", "left_anti").count())
    out += _rows("zone_rates", zr, ["zero_rate"])
    out.append(("zone_rates", "missing_zone", int(missing_zone)))

    ids = valid_sites.select(F.col("site_id").alias("_vid")).distinct()
    sc = (scenarios.join(ids, scenarios.site_id == ids._vid, "left")
          .agg(F.count_if(~F.col("feature").isin(*C.SCENARIO_FEATURES)).alias("unknown_feature"),
               F.count_if(F.col("value").isNull()).alias("null_value"),
               F.count_if(F.col("_vid").isNull()).alias("unknown_site")).first())
    out += _rows("scenarios", sc, ["unknown_feature", "null_value", "unknown_site"])

    a = ids.select(F.col("_vid").alias("_a"))
    b = ids.select(F.col("_vid").alias("_b"))
    sp = (site_pairs.join(a, site_pairs.site_a == a._a, "left").join(b, site_pairs.site_b == b._b, "left")
          .agg(F.count_if(F.col("site_a") == F.col("site_b")).alias("self_pair"),
               F.count_if(F.col("_a").isNull() | F.col("_b").isNull()).alias("unknown_site")).first())
    out += _rows("site_pairs", sp, ["self_pair", "unknown_site"])
    return spark.createDataFrame(out, "table_name string, check_name string, violations bigint")
