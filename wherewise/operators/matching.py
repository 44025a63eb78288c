"""Edit-distance name matching against the site catalog.

score = 100 x (1 - d / L), d the Levenshtein distance in code points and L
the longer length; a match needs score >= threshold. Candidates come from
prefix filtering on trigram tokens, which is exact: two strings within d
edits share at least L - 2 - 3d trigrams (counting repeats), so they share
``SHARED`` of their 3*dmax + ``SHARED`` rarest tokens, where dmax is the most
edits any acceptable partner allows. Strings are therefore indexed by groups
of that many tokens: a single trigram is in a fixed share of all names, so the
candidates it gives grow with queries times sites. Strings too short to share so
many are indexed by single tokens, and equal strings are joined on the text.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.rounding import round_half_even

SHARED = 2  # more make candidates rarer, but a text's groups more numerous


def normalise(col: Column) -> Column:
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))


def _tokens(df: DataFrame, key: str, text: str) -> DataFrame:
    """(key, token) with occurrence-numbered trigrams."""
    grams = F.transform(F.sequence(F.lit(1), F.length(text) - 2), lambda i: F.substring(F.col(text), i, 3))
    g = df.select(key, text, F.posexplode(grams).alias("_p", "gram"))
    w = Window.partitionBy(key, "gram").orderBy("_p")
    return g.withColumn("token", F.concat(F.col("gram"), F.lit("#"), F.row_number().over(w).cast("string"))).select(key, "token")


def _few_shared(max_ratio: float) -> float:
    """The greatest length at which two matching strings may share fewer than ``SHARED`` trigrams."""
    if max_ratio >= 1 / 3:
        return math.inf
    # Beyond this length, (1 - 3 * max_ratio) * L - 2 is at least SHARED.
    end = math.ceil((SHARED + 2) / (1 - 3 * max_ratio)) + 1
    return max(n for n in range(end + 1) if n - 2 - 3 * math.floor(n * max_ratio + 1e-9) < SHARED)


def _signs(tokens: DataFrame, freq: DataFrame, texts: DataFrame, max_ratio: float) -> DataFrame:
    """(key, text, sign): a hash of every group of ``SHARED`` of a text's rarest tokens; of every single one in short texts."""
    key, text = texts.columns
    ranked = tokens.hint("merge").join(freq, "token")
    per = ranked.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("freq", "token"))).alias("_t"))
    per = per.join(texts.hint("merge"), key).withColumn("_len", F.length(text))
    dmax = F.floor(F.col("_len") * F.lit(max_ratio) / F.lit(1.0 - max_ratio) + F.lit(1e-9))
    size = (F.lit(3) * dmax + SHARED).cast("int")
    rare = per.select(key, text, "_len", F.slice(F.col("_t.token"), 1, size).alias("_r"))
    singles = F.transform("_r", lambda t, i: F.struct(i.alias("last"), F.xxhash64(t).alias("sign")))
    groups = singles
    for _ in range(SHARED - 1):  # each group grows by every token that is less rare than its last one
        groups = F.flatten(F.transform(groups, lambda g: F.transform(
            F.slice("_r", g["last"] + 2, F.size("_r")),
            lambda t, i: F.struct((g["last"] + 1 + i).alias("last"), F.xxhash64(g["sign"], t).alias("sign")))))
    few = F.when(F.col("_len") <= F.lit(_few_shared(max_ratio)), singles).otherwise(F.array())
    return rare.select(key, text, F.explode(F.concat(groups, few)).alias("e")).select(key, text, "e.sign")


def fuzzy_match(queries: DataFrame, catalog: DataFrame, threshold: float = 90.0) -> DataFrame:
    """Best catalog site per query with score >= threshold (ties by smaller site_id).

    queries: (query_id, query_text); catalog: (site_id, name).
    """
    max_ratio = 1.0 - threshold / 100.0
    q = (queries.select("query_id", normalise(F.col("query_text")).alias("qt"))
         .where(F.col("qt").isNotNull() & (F.length("qt") > 0)))
    c = catalog.select("site_id", "name", normalise(F.col("name")).alias("ct")).where(F.length("ct") > 0)
    qt = _tokens(q.where(F.length("qt") >= 3), "query_id", "qt")
    ct = _tokens(c.where(F.length("ct") >= 3), "site_id", "ct")
    freq = qt.select("token").unionByName(ct.select("token")).groupBy("token").agg(F.count(F.lit(1)).alias("freq"))
    # The texts go along, so pairs are compared where they meet and only matches leave the join.
    # Tokens take far more room than size estimates of their names tell, so nothing is broadcast here.
    length = F.greatest(F.length("qt"), F.length("ct"))
    score = F.lit(100.0) * (F.lit(1.0) - F.levenshtein("qt", "ct") / length)
    near = _signs(qt, freq, q, max_ratio).join(
        _signs(ct, freq, c.select("site_id", "ct"), max_ratio).hint("merge"), "sign").where(score >= F.lit(threshold))
    exact = q.join(c.hint("merge"), q.qt == c.ct)
    pairs = near.select("query_id", "site_id", "ct", score.alias("score")).unionByName(
        exact.select("query_id", "site_id", "ct", F.lit(100.0).alias("score")))
    scored = pairs.join(c.hint("merge"), ["site_id", "ct"])
    best = scored.groupBy("query_id").agg(
        F.max_by(F.struct("site_id", "name", "score"), F.struct(F.col("score"), -F.col("site_id"))).alias("b"))
    return (queries.select("query_id").join(best, "query_id", "left")
            .select("query_id", F.col("b.site_id").alias("site_id"), F.col("b.name").alias("name"),
                    round_half_even(F.col("b.score"), 2).alias("score")))
