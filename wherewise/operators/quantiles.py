"""Exact and approximate order statistics per group.

Exact quantiles use a value histogram: rows are first counted per (group,
value), which Spark aggregates partially before the shuffle, and only the
distinct values of a group are then sorted, with a running count, to find
the two order statistics around position p x (n - 1). A group holding a
third of all rows therefore costs its distinct values, not its rows. The
interpolation is linear between the neighbouring order statistics, as in
NumPy's default and SQL's ``percentile``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, keys: list[str], value: str,
                    probs: dict[str, float]) -> DataFrame:
    """One row per group: keys, n (non-null values) and a column per probability."""
    vals = df.where(F.col(value).isNotNull())
    hist = vals.groupBy(*keys, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    cum = (hist.withColumn("_hi", F.sum("_c").over(w))
           .withColumn("_lo", F.col("_hi") - F.col("_c"))
           .withColumn("_n", F.sum("_c").over(Window.partitionBy(*keys))))
    aggs = [F.first("_n").alias("n")]
    for name, p in probs.items():
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        lo_idx, hi_idx = F.floor(pos), F.ceil(pos)
        # Value at sorted index i (0-based) is the bucket with _lo <= i < _hi.
        at_lo = F.min(F.when((F.col("_lo") <= lo_idx) & (lo_idx < F.col("_hi")), F.col("_v")))
        at_hi = F.min(F.when((F.col("_lo") <= hi_idx) & (hi_idx < F.col("_hi")), F.col("_v")))
        frac = F.max(pos - lo_idx)
        aggs.append((at_lo + (at_hi - at_lo) * frac).alias(name))
    return cum.groupBy(*keys).agg(*aggs)


def approx_quantiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float],
                     accuracy: int = 10_000) -> DataFrame:
    """Per group, values whose rank is within about n/accuracy of each quantile."""
    names = list(probs)
    arr = F.percentile_approx(F.col(value), [float(probs[k]) for k in names], accuracy)
    out = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), arr.alias("_q"))
    return out.select(*keys, "n", *[F.col("_q")[i].alias(k) for i, k in enumerate(names)])
