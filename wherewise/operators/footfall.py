"""Footfall scores: weighted sums of min-max-scaled infrastructure counts.

All bounds come from one aggregate over the table (a single row of
fourteen numbers), which is inlined into one projection as literals.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config as C
from ..functions.rounding import round_half_even


def component_exprs(components=None) -> dict[str, Column]:
    components = C.FOOTFALL_COMPONENTS if components is None else components
    return {name: reduce(lambda a, b: a + b, [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in cols])
            for name, cols in components.items()}


def footfall_bounds(base: DataFrame, components=None) -> dict[str, float | None]:
    """Min and max of every component over ``base``, as one small dict."""
    comp = component_exprs(components)
    aggs = []
    for name, expr in comp.items():
        aggs += [F.min(expr).alias(f"_min_{name}"), F.max(expr).alias(f"_max_{name}")]
    return base.agg(*aggs).first().asDict()


def scaled(name: str, expr: Column, clamp: bool, bounds: dict) -> Column:
    lo = F.lit(bounds[f"_min_{name}"]).cast("double")
    hi = F.lit(bounds[f"_max_{name}"]).cast("double")
    s = F.when(hi > lo, (expr - lo) / (hi - lo) * F.lit(100.0)).otherwise(F.lit(0.0))
    if clamp:
        s = F.least(F.lit(100.0), F.greatest(F.lit(0.0), s))
    return F.coalesce(s, F.lit(0.0))


def add_footfall(df: DataFrame, bounds: dict | None = None, clamp: bool = False,
                 components=None, weights=None) -> DataFrame:
    """Add the six footfall scores (1 dp). Bounds default to ``df`` itself.

    Pass the bounds of an unchanged table and ``clamp=True`` to score edited
    rows (what-if scenarios) on the original scale.
    """
    weights = C.FOOTFALL_WEIGHTS if weights is None else weights
    comp = component_exprs(components)
    bounds = footfall_bounds(df, components) if bounds is None else bounds
    s = {name: scaled(name, expr, clamp, bounds) for name, expr in comp.items()}
    scores = [round_half_even(reduce(lambda a, b: a + b, [F.lit(w) * s[c] for c, w in terms]), 1).alias(score)
              for score, terms in weights.items()]
    drop = [c for c in weights if c in df.columns]
    base_cols = [c for c in df.columns if c not in drop]
    return df.select(*base_cols, *scores)
