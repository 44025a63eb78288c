"""Assign map elements to infrastructure categories and business types.

A test ``k=v`` passes when the tag k holds exactly v (case and blanks
matter); ``k=*`` passes when key k is present. An element lands once in each
category whose tests it passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config as C


def tag_test(tags: Column, test: str) -> Column:
    key, value = test.split("=", 1)
    if value == "*":
        return F.map_contains_key(tags, F.lit(key))
    return F.coalesce(F.try_element_at(tags, F.lit(key)) == F.lit(value), F.lit(False))


def category_rules(infra: dict | None = None, business: dict | None = None
                   ) -> list[tuple[str, str, int, tuple[str, ...]]]:
    """(category, kind, radius, tests) for every category."""
    infra = C.INFRA_CATEGORIES if infra is None else infra
    business = C.BUSINESS_TAGS if business is None else business
    rules = [(name, "infrastructure", radius, tests) for name, (radius, tests) in infra.items()]
    rules += [(name, "business", C.SUPPLY_RADIUS_M, tests) for name, tests in business.items()]
    return rules


def categories_of(tags: Column, rules) -> Column:
    """Array of structs (category, kind, radius_m) whose tests pass."""
    entries = []
    for name, kind, radius, tests in rules:
        cond = None
        for t in tests:
            cond = tag_test(tags, t) if cond is None else (cond | tag_test(tags, t))
        entries.append(F.when(cond, F.struct(F.lit(name).alias("category"),
                                             F.lit(kind).alias("kind"),
                                             F.lit(radius).alias("radius_m"))))
    return F.filter(F.array(*entries), lambda e: e.isNotNull())


def classify_elements(elements: DataFrame, rules=None, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per element and category passed: keys, category, kind, radius_m, kept columns."""
    rules = category_rules() if rules is None else rules
    return (elements
            .select("element_type", "element_id", *keep,
                    F.explode(categories_of(F.col("tags"), rules)).alias("c"))
            .select("element_type", "element_id", *keep, "c.category", "c.kind", "c.radius_m"))
