"""Property rate lookup and rent features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config as C
from ..functions.formulas import rent_tier
from ..functions.rounding import round_half_even


def rent_features(sites: DataFrame, site_rates: DataFrame, zone_rates: DataFrame,
                  default_rate: int = C.DEFAULT_RATE, factor: float = C.RENT_FACTOR) -> DataFrame:
    """Site rate by exact name, else the zone's published rate, else the default.

    A missing, null or 0 site rate falls back; the zone rate is taken as
    published, even when 0.
    """
    by_name = (site_rates.groupBy("name")
               .agg(F.max("reckoner_rate").alias("_site_rate")))
    by_zone = zone_rates.select("zone", F.col("reckoner_rate").alias("_zone_rate"),
                                F.lit(True).alias("_has_zone"))
    rate = (F.when(F.col("_site_rate").isNotNull() & (F.col("_site_rate") != 0), F.col("_site_rate"))
            .when(F.col("_has_zone"), F.col("_zone_rate"))
            .otherwise(F.lit(int(default_rate)))).cast("bigint")
    rent = round_half_even(F.col("reckoner_rate").cast("double") * F.lit(factor), 1)
    return (sites.select("site_id", "name", "zone")
            .join(by_name.hint("merge"), "name", "left")
            .join(by_zone, "zone", "left")
            .withColumn("reckoner_rate", rate)
            .withColumn("est_rent_sqft", rent)
            .withColumn("rent_tier", rent_tier(F.col("est_rent_sqft")))
            .select("site_id", "name", "reckoner_rate", "est_rent_sqft", "rent_tier"))
