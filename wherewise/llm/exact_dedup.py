"""Exact duplicates, found with a Bloom filter so that unique texts never shuffle.

The first pass sets bits for every text's SHA-256 and notes which bits were
set more than once. The second pass tests each text: if any of its bits was
set only once, the text is unique and passes straight through. Only the rest,
the repeated texts and a few unique ones, shuffle and are compared by their
full hash.

Texts are equal if they are identical after lower-casing A-Z. Of equal texts
the row with the largest ``doc_id`` stays; a null id ranks below all others.
If that id is on several equal rows, one of them stays. An empty table gives
an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, StructType

from .key_filter import KeyFilter
from .storage import packed_rows, releasing_memory, saved, unpacked_rows
from .words import text_bytes

LOWEST = -(1 << 63)


def digests(column: pa.Array) -> pa.Array:
    data, bounds = text_bytes(column)
    lowered, start = memoryview(data[bounds[0]:bounds[-1]].tobytes().lower()), bounds[0]
    return pa.array([hashlib.sha256(lowered[a - start:b - start]).digest()
                     for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())


def add_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        yield pa.record_batch([b.column("doc_id"), digests(b.column("text"))], ["doc_id", "digest"])


def text_digests(docs: DataFrame) -> DataFrame:
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return ids.mapInArrow(add_digests, "doc_id long, digest binary")


def one_per_group(members: DataFrame, keep) -> DataFrame:
    """Rows (``key``, ``doc_id``) with ``keep_id`` and ``group_size`` of their key, and whether they are the one that stays.

    keep is the aggregate that chooses the id. Rows that repeat key and id are
    counted first and get a row each at the end, so that one of them stays.
    """
    copies = members.groupBy("key", "doc_id").agg(F.count("*").alias("n"))
    groups = copies.groupBy("key").agg(keep("doc_id").alias("keep_id"), F.sum("n").alias("group_size"))
    return (copies.join(groups, "key").select("*", F.explode(F.sequence(F.lit(1).cast("long"), "n")).alias("copy"))
            .select("key", "doc_id", "keep_id", "group_size",
                    (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept")))


def mark_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``."""
    table = saved(text_digests(docs))
    repeats = KeyFilter(table, "digest", repeated=True)

    def test(batches):
        for b in batches:
            yield b.append_column("repeated", pa.array(repeats.test(b.column("digest")).astype(bool)))

    tested = table.mapInArrow(test, "doc_id long, digest binary, repeated boolean")
    unique = tested.where("not repeated").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
    rest = one_per_group(tested.where("repeated").select(F.col("digest").alias("key"), "doc_id"), F.max)
    return unique.unionByName(rest.select("doc_id", "keep_id", "group_size", "kept",
                                          F.lower(F.hex("key")).alias("text_sha256")))


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without exact duplicates, with the columns they came with."""
    repeats = KeyFilter(saved(text_digests(docs)), "digest", repeated=True)
    rows, text = packed_rows(docs), f"c{docs.columns.index('text')}"

    def test(batches):
        for b in batches:
            row = b.column("row")
            keys = digests(pc.struct_field(row, text))
            yield pa.record_batch([keys, pa.array(repeats.test(keys).astype(bool)), row],
                                  ["digest", "repeated", "row"])

    tested = rows.mapInArrow(releasing_memory(test), StructType().add("digest", BinaryType()).add("repeated", BooleanType())
                             .add("row", rows.schema["row"].dataType))
    doc_id = F.col(f"row.c{docs.columns.index('doc_id')}").cast("long")
    last = F.max_by("row", F.coalesce(doc_id, F.lit(LOWEST))).alias("row")
    kept = tested.where("not repeated").select("row").unionByName(
        tested.where("repeated").groupBy("digest").agg(last).select("row"))
    return unpacked_rows(kept, docs.columns)
