"""Licence notices in texts, by an exact set-similarity join with notice templates.

A block, a line or a paragraph of several lines, matches a template if it holds
at least 90% of the template's distinct words. To find all such pairs without
comparing every block with every template, words are ordered from rare to
frequent over all documents. A matching block must hold one of a template's
rarest words (its prefix); only blocks that do are joined. Pairs whose lengths
or whose words' places in that order leave too few common words are dropped
before the words are compared.

Besides, the phrases "mit license", "apache license" and "general public
license" are located wherever their words stand in a row. Words are runs of
ASCII letters and digits and of characters beyond ASCII, with A-Z lower-cased.
Null and empty texts have no words and no labels. All steps are DataFrame
functions.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import saved

CONTAINMENT = 0.9
BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}
# Notices as projects commonly print them.
NOTICES = (
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "licensed under the GNU General Public License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"),
    ("lgpl", "licensed under the GNU Lesser General Public License"),
    ("agpl", "licensed under the GNU Affero General Public License"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("bsd", "licensed under the BSD license"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nd", "Licensed under CC BY-ND 4.0"),
    ("cc0", "dedicated to the public domain under CC0 1.0"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("epl", "made available under the terms of the Eclipse Public License"),
    ("proprietary", "All rights reserved. No part of this text may be reproduced without written permission"),
)


def literal_rows(spark: SparkSession, names: str, rows: list[tuple]) -> DataFrame:
    """A small table written out in the query plan."""
    fields = [F.struct(*[F.lit(v).alias(n) for n, v in zip(names.split(), row)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*fields)))


def lowered(text: Column) -> Column:
    return F.translate(F.coalesce(text.cast("string"), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: Column) -> Column:
    """The words of a lower-cased text."""
    return F.array_remove(F.split(text, BREAK), "")


def templates(docs: DataFrame, notices) -> DataFrame:
    """Per notice its label and its words from the rarest in the documents to the most frequent."""
    spark = docs.sparkSession
    table = literal_rows(spark, "template label notice", [(k, label, text) for k, (label, text) in enumerate(notices)])
    words = table.select("template", "label", F.explode(F.array_distinct(words_of(lowered(F.col("notice"))))).alias("word"))
    known = sorted(r["word"] for r in words.select("word").distinct().collect())
    counts = (docs.select(F.explode(F.split(lowered(F.col("text")), BREAK)).alias("word"))
              .where(F.col("word").isin(known)).groupBy("word").agg(F.count("*").alias("n")))
    ranked = words.join(F.broadcast(counts), "word", "left").select(
        "template", "label", F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word").alias("rank"))
    return saved(ranked.groupBy("template", "label").agg(F.sort_array(F.collect_list("rank")).alias("ranks")))


def blocks_of(text: Column, prefixes: Column) -> Column:
    """The words of the lines, and of the paragraphs of several lines, that hold a prefix word."""
    paragraphs = F.filter(F.split(text, r"\n[ \t\r]*\n"), lambda p: F.contains(p, F.lit("\n")))
    every = F.concat(F.split(text, "\n"), paragraphs)
    return F.filter(F.transform(every, lambda b: F.array_distinct(words_of(b))),
                    lambda w: F.arrays_overlap(w, prefixes))


def phrase_ends(words: Column) -> Column:
    """Where a phrase's last word stands, all of them ending in "license"."""
    def ends(word: Column, i: Column) -> Column:
        before = F.get(words, i - 1)
        return (word == "license") & (before.isin("mit", "apache")
                                      | ((before == "public") & (F.get(words, i - 2) == "general")))

    places = F.transform(words, lambda w, i: F.when(ends(w, i), i))
    return F.when(F.array_contains(words, "license"), F.filter(places, lambda i: i.isNotNull())).otherwise(
        F.array().cast("array<int>"))


def find_licenses(docs: DataFrame, notices=NOTICES) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, the phrases' places and labels, all ``labels`` and a ``score``.

    The score is the largest share of a template's words in one block, or 1 if a phrase was found.
    """
    rules = templates(docs, notices)
    rows = rules.collect()
    need = {r["template"]: math.ceil(CONTAINMENT * len(r["ranks"])) for r in rows}
    prefix = {r["template"]: [x["word"] for x in r["ranks"][:len(r["ranks"]) - need[r["template"]] + 1]] for r in rows}
    order = {x["word"]: x["n"] for r in rows for x in r["ranks"]}
    known = [w for w, _ in sorted(order.items(), key=lambda x: (x[1], x[0]))]
    prefixes = F.array(*map(F.lit, sorted({w for ws in prefix.values() for w in ws})))

    text = docs.select(F.col("doc_id").cast("long").alias("doc_id"), lowered(F.col("text")).alias("text"))
    read = text.select("doc_id", "text", words_of(F.col("text")).alias("words"))
    found = read.select("doc_id", F.size("words").cast("long").alias("n_words"), "words", phrase_ends(F.col("words")).alias("ends"),
                        F.when(F.arrays_overlap("words", prefixes), blocks_of(F.col("text"), prefixes)).alias("blocks"))
    start = F.transform("ends", lambda i: F.when(F.get("words", i - 1) == "public", i - 2).otherwise(i - 1))
    label = F.transform("ends", lambda i: F.when(F.get("words", i - 1) == "public", "gpl").otherwise(F.get("words", i - 1)))
    table = saved(found.select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_words", start.alias("starts"),
                               F.array_sort(F.array_distinct(label)).alias("base"), "blocks"))

    # Of each block only the words of templates count, in the global order.
    spark = docs.sparkSession
    blocks = table.select("row", F.explode("blocks").alias("words")).select(
        "row", F.array_intersect(F.array(*map(F.lit, known)), "words").alias("words"))
    keys = F.broadcast(literal_rows(
        spark, "word place need template_words label",
        [(w, j, need[r["template"]], [x["word"] for x in r["ranks"]], r["label"]) for r in rows
         for j, w in enumerate(prefix[r["template"]])]))
    pairs = (blocks.select("row", "words", F.posexplode("words").alias("at", "word")).join(keys, "word")
             .where(F.size("words") >= F.col("need"))
             .where(F.least("at", "place") + 1 + F.least(F.size("words") - F.col("at") - 1,
                                                         F.size("template_words") - F.col("place") - 1) >= F.col("need")))
    shared = F.size(F.array_intersect("words", "template_words"))
    matches = (pairs.withColumn("shared", shared).where("shared >= need").groupBy("row").agg(
        F.collect_set("label").alias("more"), F.max(F.col("shared") / F.size("template_words")).alias("best")))
    n = F.size("starts")
    none = F.array().cast("array<string>")
    return table.join(matches, "row", "left").select(
        "doc_id", "n_words", n.cast("long").alias("n_base"), F.array_min("starts").cast("long").alias("first_word"),
        F.array_max("starts").cast("long").alias("last_word"), F.array_join("base", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", F.coalesce("more", none))), ",").alias("labels"),
        F.when(n > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"))
