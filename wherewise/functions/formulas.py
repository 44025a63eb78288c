"""Scalar formulas of the site-selection model, as Spark columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import config as C
from .rounding import round_half_even


def viability(count: Column, rating: Column) -> Column:
    """count x rating x ln(count + 1), 0 at count 0, rounded to 2 dp."""
    raw = count.cast("double") * rating * F.log(count.cast("double") + F.lit(1.0))
    return round_half_even(F.when(count > 0, raw).otherwise(F.lit(0.0)), 2)


def density_rating(count: Column) -> Column:
    """Stand-in rating from the number of nearby businesses (lookup, capped)."""
    table = F.array(*[F.lit(v) for v in C.DENSITY_RATING])
    n = len(C.DENSITY_RATING)
    return (F.when(count >= n, F.lit(C.DENSITY_RATING_CAP))
            .otherwise(F.element_at(table, (count + 1).cast("int"))))


def rent_tier(rent: Column) -> Column:
    """budget < 80 <= moderate <= 150 < premium <= 280 < luxury."""
    return (F.when(rent < 80, "budget").when(rent <= 150, "moderate")
            .when(rent <= 280, "premium").otherwise("luxury"))


def score_band(score: Column) -> Column:
    return F.when(score >= 60, "Strong").when(score >= 35, "Moderate").otherwise("Weak")


def verdict(band: Column, gap: Column) -> Column:
    return (F.when((band == "Strong") & (gap >= 1), "Worth pursuing")
            .when((band == "Strong") & (gap <= -1), "Viable, but crowded")
            .when(band == "Moderate", "Proceed with caution")
            .otherwise("Reconsider"))


def insight(top_type: Column) -> Column:
    expr = None
    for types, text in C.INSIGHTS:
        cond = top_type.isin(*types)
        expr = F.when(cond, text) if expr is None else expr.when(cond, text)
    return expr.otherwise(C.DEFAULT_INSIGHT)


def gap_class(gap: Column) -> Column:
    return F.when(gap >= 1, "room").when(gap <= -1, "crowded").otherwise("in_line")


def type_order(bt: Column) -> Column:
    """Position of a business type in the tie-break order (0-based)."""
    return F.array_position(F.array(*[F.lit(t) for t in C.BUSINESS_TYPES]), bt) - 1


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, or NULL when den is 0 or NULL (no ANSI division error)."""
    return F.when(den != 0, num / den)
