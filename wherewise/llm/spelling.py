"""Spelling variants: words one letter apart, each grouped under its most frequent form.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. Such words share their first half or their last half, so words meet
in buckets by either half and only the rest of them is compared. A bucket keeps
a set of its words, as the bits of one number, for each letter at each
position. Going through a word letter by letter, four such sets are kept up to
date with a few bitwise operations for all words of the bucket together: those
without an error so far, and those with one letter replaced, one too many or
one missing, which are looked up one position further or one back.

Buckets of any size are split: each part indexes some of the words and all words
of the bucket are looked up in it. A pair is found in exactly one bucket.

A word is a run of letters A-Z and U+00C0 to U+00FF with A-Z lower-cased. Null
and empty texts have no words, repeated rows count again, and an empty table
gives an empty result. Of equally frequent near words the smaller one in
code-point order is the form. Forms are more frequent than their words, so
following them always ends.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import saved
from .words import plain_texts

LETTERS = re.compile("[a-zÀ-ÿ]+")
SHORTEST, RAREST = 5, 3
# A form occurs at least this many times as often as its word.
RATIO = 2
# So many words are indexed together at most.
PART = 1 << 14
# A task passes its counts on when it has so many different words.
DISTINCT = 1 << 20


def count_words(docs: DataFrame, shortest: int = SHORTEST, rarest: int = RAREST) -> DataFrame:
    """Every ``word`` of all texts with its number of occurrences ``n``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            words = [w for w in found if len(w) >= shortest]
            return pa.record_batch([pa.array(words, pa.string()), pa.array([found[w] for w in words], pa.int64())], ["word", "n"])

        for b in batches:
            for text in plain_texts(b.column(0)):
                found.update(LETTERS.findall(text.as_py().encode().lower().decode()))
                if len(found) > DISTINCT:
                    yield counted()
                    found.clear()
        yield counted()

    return (docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= rarest))


def halves(words: DataFrame) -> DataFrame:
    """Each word in its buckets, with the ``rest`` that its bucket doesn't share.

    A bucket is for words of ``size`` letters and those with one letter more.
    """
    size = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("size")
    front = F.explode(F.array(F.lit(True), F.lit(False))).alias("front")
    return (words.select("*", size).select("*", front).selectExpr(
        "word", "n", "size", "front", "length(word) > size AS longer",
        "if(front, left(word, size div 2), right(word, size - size div 2)) AS half",
        "if(front, substr(word, size div 2 + 1), left(word, length(word) - size + size div 2)) AS rest"))


class LetterIndex:
    """Words of one bucket as bits, the most frequent word lowest, by letter and position of their rest."""

    def __init__(self, words: list[tuple[str, int, str, bool]]):
        self.words = [(w, n) for w, n, _, _ in words]
        places: dict[tuple[int, str], list[int]] = {}
        for k, (_, _, rest, _) in enumerate(words):
            for place in enumerate(rest):
                places.setdefault(place, []).append(k)
        self.at = {place: self.bits(found) for place, found in places.items()}
        self.longer = self.bits([k for k, w in enumerate(words) if w[3]])
        self.all = (1 << len(words)) - 1

    def bits(self, found: list[int]) -> int:
        out = bytearray(len(self.words) // 8 + 1)
        for k in found:
            out[k >> 3] |= 1 << (k & 7)
        return int.from_bytes(out, "little")

    def near(self, rest: str, longer: bool, front: bool) -> int:
        """The words one letter apart from the one with this rest.

        Words of which the longer one has its letter more at the end of the rest
        share both halves. They are left to the bucket of their first half.
        """
        exact = before = self.all
        replaced = more = missing = 0
        at = self.at.get
        for k, letter in enumerate(rest):
            here = at((k, letter), 0)
            more = (more | exact) & at((k + 1, letter), 0)
            missing = missing & at((k - 1, letter), 0) | exact
            replaced = replaced & here | exact & ~here
            before, exact = exact, exact & here
        if longer:
            return missing & ~self.longer & (self.all if front else ~before)
        return replaced & ~self.longer | (more | exact if front else more & ~exact) & self.longer


def near_words(words: DataFrame, part: int = PART) -> DataFrame:
    """For each ``word`` and bucket where it has near words their number ``n_near`` and the most frequent one, ``best``."""
    bucket = ["size", "front", "half"]
    rows = halves(words)
    sizes = rows.groupBy(*bucket).agg(F.count("*").alias("members"), F.min("longer").alias("same")).where(
        "members > 1 and not same")
    parts = F.ceil(F.col("members") / part).cast("int")
    rows = rows.join(sizes, bucket).select(
        *bucket, "word", "n", "rest", "longer", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"),
        F.pmod(F.xxhash64("word"), parts).alias("own")).withColumn("asked_only", F.col("part") != F.col("own"))
    rows = rows.repartition(*bucket, "part").sortWithinPartitions(*bucket, "part", "asked_only", F.desc("n"), "word")
    columns = ["size", "front", "half", "part", "asked_only", "word", "n", "rest", "longer"]

    def lookup(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[str, int, int, str]] = []

        def ask(index, rows):
            for word, _, rest, longer in rows:
                hits = index.near(rest, longer, front)
                if hits:
                    best = index.words[(hits & -hits).bit_length() - 1]
                    found.append((word, hits.bit_count(), -best[1], best[0]))

        def batch():
            out = pa.record_batch([pa.array(list(c), t) for c, t in zip(
                zip(*found), (pa.string(), pa.int64(), pa.int64(), pa.string()))], ["word", "n_near", "minus", "near"])
            found.clear()
            return out

        every = (row for b in batches for row in zip(*(b.column(c).to_pylist() for c in columns)))
        for (_, front, _, _), group in groupby(every, key=lambda r: r[:4]):
            index = None
            for asked_only, some in groupby(group, key=lambda r: r[4]):
                if not asked_only:
                    indexed = [r[5:] for r in some]
                    index = LetterIndex(indexed)
                    ask(index, indexed)
                elif index:
                    ask(index, (r[5:] for r in some))
            if len(found) > 10_000:
                yield batch()
        if found:
            yield batch()

    return (rows.select(*columns).mapInArrow(lookup, "word string, n_near long, minus long, near string")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("minus", "near")).alias("best")))


def group_variants(words: DataFrame, part: int = PART) -> DataFrame:
    """Each ``word`` with its ``form``, its ``root`` (the last form of the chain), ``n``, ``n_near`` and ``form_n``."""
    words = saved(words)
    near = words.join(near_words(words, part), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(-F.col("best.minus") >= RATIO * F.col("n"), F.struct(F.col("best.near").alias("form"), (-F.col("best.minus")).alias("form_n"))).alias("best"))
    near = saved(near.select("word", "n", "n_near", "best.form", "best.form_n"))
    # Every pass makes the steps towards the root twice as long.
    steps = near.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = saved(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        if steps.where("next is not null").isEmpty():
            break
        steps = steps.drop("next")
    return near.join(steps.drop("next"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The words of all documents grouped with their spelling variants."""
    return group_variants(count_words(docs))
