"""Bloom filters of a table's keys, built by its tasks and merged slice by slice.

A filter tells which rows of another pass may hold one of the keys, or one of
the keys that occur more than once. Those rows need a shuffle; all others are
settled where they are.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

BITS_PER_KEY = 16
# A bitmap has at most this many bits (128 MB). Beyond 64 million keys more
# rows than needed pass the test; results stay the same.
MAX_BITS = 1 << 30
SLICE_BITS = 1 << 19
# Positions become bitmaps in this many branches, whose bitmaps are then merged.
BRANCHES = 16


def probes(column: pa.Array, bits: int) -> np.ndarray:
    """The four bit positions of each key, from the first 16 bytes of its digest."""
    keys = column.to_pylist()
    raw = np.frombuffer(b"".join(k[:16] for k in keys), np.uint32).reshape(-1, 4)
    return (raw & np.uint32(bits - 1)).astype(np.int64)


def key_bits(table: DataFrame, column: str, bits: int, repeated: bool) -> np.ndarray:
    """Bitmap of the positions that one or more keys set, or two or more."""
    size = min(bits, SLICE_BITS)
    names = ["slice", "branch", "once", "twice"]

    def positions(batches):
        """A task's positions by slice: all of them, and those set more than once."""
        found = [probes(b.column(0), bits).ravel() for b in batches]
        places, n = np.unique(np.concatenate(found), return_counts=True) if found else (np.zeros(0, np.int64),) * 2
        branch = pa.array([TaskContext.get().partitionId() % BRANCHES], pa.int32())
        edges = np.searchsorted(places, np.arange(0, bits + 1, size))
        for k in np.flatnonzero(np.diff(edges)):
            part = slice(edges[k], edges[k + 1])
            local = (places[part] - k * size).astype(np.uint32)
            yield pa.record_batch([pa.array([k], pa.int32()), branch, pa.array([local.tobytes()]),
                                   pa.array([local[n[part] > 1].tobytes()])], names)

    def mapped(t: pa.Table) -> pa.Table:
        once, twice = np.zeros(size, bool), np.zeros(size, bool)
        for a, b in zip(t["once"], t["twice"]):
            a, b = np.frombuffer(a.as_buffer(), np.uint32), np.frombuffer(b.as_buffer(), np.uint32)
            twice[b] = True
            twice[a[once[a]]] = True
            once[a] = True
        return pa.table([t["slice"][:1], t["branch"][:1], pa.array([np.packbits(once).tobytes()]),
                         pa.array([np.packbits(twice).tobytes()])], names)

    def merge(t: pa.Table) -> pa.Table:
        once, twice = np.zeros(size // 8, np.uint8), np.zeros(size // 8, np.uint8)
        for a, b in zip(t["once"], t["twice"]):
            a, b = np.frombuffer(a.as_buffer(), np.uint8), np.frombuffer(b.as_buffer(), np.uint8)
            twice |= b | (once & a)
            once |= a
        return pa.table([t["slice"][:1], t["branch"][:1], pa.array([once.tobytes()]), pa.array([twice.tobytes()])], names)

    schema = "slice int, branch int, once binary, twice binary"
    parts = table.select(column).mapInArrow(positions, schema).groupBy(
        "slice", "branch").applyInArrow(mapped, schema)
    out = np.zeros(bits // 8, np.uint8)
    for row in parts.groupBy("slice").applyInArrow(merge, schema).toLocalIterator():
        out[row["slice"] * size // 8:(row["slice"] + 1) * size // 8] = np.frombuffer(
            row["twice" if repeated else "once"], np.uint8)
    return out


def contested_bits(table: DataFrame, entries: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]], bits: int) -> np.ndarray:
    """Bitmap of the positions that keys of two or more owners set.

    ``entries`` gives the positions of a batch's keys and their owners as 64-bit integers.
    """
    size = min(bits, SLICE_BITS)
    names = ["slice", "places", "low", "high"]

    def claims(batches):
        """A task's positions by slice, with the least and the greatest owner of each."""
        found = [entries(b) for b in batches]
        places, owners = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2
        if not len(places):
            return
        order = np.argsort(places)
        places, owners = places[order], owners[order]
        first = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))
        places, low, high = places[first], np.minimum.reduceat(owners, first), np.maximum.reduceat(owners, first)
        edges = np.searchsorted(places, np.arange(0, bits + 1, size))
        for k in np.flatnonzero(np.diff(edges)):
            part = slice(edges[k], edges[k + 1])
            local = (places[part] - k * size).astype(np.uint32)
            yield pa.record_batch([pa.array([k], pa.int32()), *(pa.array([x.tobytes()]) for x in (local, low[part], high[part]))], names)

    def merge(t: pa.Table) -> pa.Table:
        low, high = np.full(size, np.iinfo(np.uint64).max), np.zeros(size, np.uint64)
        for at, a, z in zip(*(t[c] for c in names[1:])):
            at = np.frombuffer(at.as_buffer(), np.uint32)
            low[at] = np.minimum(low[at], np.frombuffer(a.as_buffer(), np.uint64))
            high[at] = np.maximum(high[at], np.frombuffer(z.as_buffer(), np.uint64))
        return pa.table([t["slice"][:1], pa.array([np.packbits(low < high).tobytes()])], ["slice", "contested"])

    out = np.zeros(bits // 8, np.uint8)
    found = table.mapInArrow(claims, "slice int, places binary, low binary, high binary").groupBy("slice").applyInArrow(
        merge, "slice int, contested binary")
    for row in found.toLocalIterator():
        out[row["slice"] * size // 8:(row["slice"] + 1) * size // 8] = np.frombuffer(row["contested"], np.uint8)
    return out


def is_set(bitmap: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the bits at these positions are set."""
    return ((bitmap[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1).astype(bool)


class KeyFilter:
    """Tells which keys may be in a column of digests, or may be there more than once."""

    def __init__(self, table: DataFrame, column: str, repeated: bool = False):
        n = max(1, table.count())
        self.bits = min(MAX_BITS, max(1 << 16, 1 << (BITS_PER_KEY * n - 1).bit_length()))
        self.map = table.sparkSession.sparkContext.broadcast(key_bits(table, column, self.bits, repeated))

    def test(self, column: pa.Array) -> np.ndarray:
        return is_set(self.map.value, probes(column, self.bits)).all(axis=1)
