"""Benchmark passages in training documents, by a prefix-filtered join of word sets.

Every run of ten consecutive words of a benchmark item is a window; an item of
fewer words is one window. A document holds a window only if it holds the
window's rarest word, as all its words are required: that one word is the
window's join prefix. Its place in the window gives the only start at which
the window can lie (positional bound), which must leave room for all its words
in the document (length bound). The words there are then compared one by one.

Words are runs of ASCII letters and digits and of characters beyond ASCII,
with A-Z lower-cased. Null and empty texts have no words, and neither contain
nor make windows. Items repeated under one id count once; a null item id is
written as an empty string. An empty benchmark leaves all documents clean.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import packed_rows, saved, unpacked_rows
from .words import Words, hashed_words

WINDOW = 10
# Items are joined in blocks of about so many windows (100 bytes each), which
# bounds what is broadcast at once; a larger benchmark takes more passes.
BLOCK_WINDOWS = 1_000_000
CANDIDATES = 1 << 18
LEAKS = {"doc_id": "long", "n_words": "long", "n_hit": "long", "n_items": "long", "items_sha256": "string",
         "contaminated": "boolean", "items": "array<string>"}


@dataclass
class WindowIndex:
    """Windows sorted by their rarest word."""

    prefix: np.ndarray
    offset: np.ndarray
    length: np.ndarray
    words: np.ndarray
    item: np.ndarray
    ids: np.ndarray
    near: np.ndarray

    @classmethod
    def build(cls, items: list[tuple[str, np.ndarray]], vocabulary: np.ndarray, counts: np.ndarray) -> WindowIndex:
        rows, lengths, owners = [], [], []
        for k, (_, words) in enumerate(items):
            size = min(WINDOW, len(words))
            runs = np.lib.stride_tricks.sliding_window_view(words, size)
            rows.append(np.pad(runs, ((0, 0), (0, WINDOW - size))))
            lengths.append(np.full(len(runs), size))
            owners.append(np.full(len(runs), k))
        words, length, item = np.concatenate(rows), np.concatenate(lengths), np.concatenate(owners)
        rarity = counts[np.searchsorted(vocabulary, words).clip(0, len(vocabulary) - 1)].astype(np.float64)
        rarity[np.arange(WINDOW) >= length[:, None]] = np.inf
        offset = rarity.argmin(axis=1)
        prefix = words[np.arange(len(words)), offset]
        order = np.argsort(prefix, kind="stable")
        near = np.zeros(1 << 20, bool)
        near[(prefix >> np.uint64(44)).astype(np.int64)] = True
        return cls(prefix[order], offset[order], length[order], words[order], item[order],
                   np.array([i for i, _ in items], dtype=object), near)

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Starts of found windows among the words, and which windows they are."""
        hashes, ends = words.hashes, np.repeat(words.bounds[1:], words.counts)
        begins = np.repeat(words.bounds[:-1], words.counts)
        at = np.flatnonzero(self.near[(hashes >> np.uint64(44)).astype(np.int64)])
        low, high = (np.searchsorted(self.prefix, hashes[at], side) for side in ("left", "right"))
        at, low, n = at[high > low], low[high > low], (high - low)[high > low]
        starts, found, done = [], [], 0
        upto = np.cumsum(n)
        while done < len(at):
            before = upto[done - 1] if done else 0
            end = max(done + 1, int(np.searchsorted(upto, before + CANDIDATES, "right")))
            m = n[done:end]
            window = np.repeat(low[done:end] - (np.cumsum(m) - m), m) + np.arange(m.sum())
            word = np.repeat(at[done:end], m)
            start = word - self.offset[window]
            fits = (start >= begins[word]) & (start + self.length[window] <= ends[word])
            start, window = start[fits], window[fits]
            for i in range(WINDOW):
                if len(start):
                    same = (i >= self.length[window]) | (
                        hashes[np.minimum(start + i, len(hashes) - 1)] == self.words[window, i])
                    start, window = start[same], window[same]
            starts.append(start)
            found.append(window)
            done = end
        none = np.zeros(0, np.int64)
        return np.concatenate([none, *starts]), np.concatenate([none, *found])

    def hits(self, column: pa.Array) -> Iterator[tuple[Words, np.ndarray, dict[int, list[str]]]]:
        """Per chunk of texts: its words, which of them are hit, and the ids of items found by text."""
        for words in hashed_words(column):
            start, window = self.find(words)
            change = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(change, start, 1)
            np.add.at(change, start + self.length[window], -1)
            row = np.searchsorted(words.bounds, start, "right") - 1
            found: dict[int, set] = {}
            for r, k in np.unique(np.stack([row, self.item[window]]), axis=1).T.tolist():
                found.setdefault(r, set()).add(self.ids[k])
            yield words, np.cumsum(change[:-1]) > 0, {r: sorted(v) for r, v in found.items()}


NO_WINDOWS = WindowIndex(np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 2, np.zeros((0, WINDOW), np.uint64),
                         np.zeros(0, np.int64), np.zeros(0, object), np.zeros(1 << 20, bool))


def item_blocks(items: DataFrame) -> Iterator[list[tuple[str, np.ndarray]]]:
    """The items' ids and words, a bounded number of windows at a time."""
    def words(batches):
        for b in batches:
            for w in hashed_words(b.column("text")):
                ids = b.column("item_id").slice(w.first_row, len(w.counts))
                yield pa.record_batch([ids, pa.array([w.hashes[a:z].tobytes() for a, z in
                                                      zip(w.bounds[:-1], w.bounds[1:])], pa.binary())],
                                      ["item_id", "words"])

    texts = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
                         F.col("text").cast("string").alias("text"))
    block, n = [], 0
    for row in texts.mapInArrow(words, "item_id string, words binary").where("length(words) > 0").toLocalIterator():
        block.append((row["item_id"], np.frombuffer(bytes(row["words"]), np.uint64)))
        n += len(block[-1][1])
        if n >= BLOCK_WINDOWS:
            yield block
            block, n = [], 0
    if block:
        yield block


def word_counts(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often each word of the vocabulary occurs in all documents."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches):
        total = np.zeros(len(known.value), np.int64)
        near = np.zeros(1 << 20, bool)
        near[(known.value >> np.uint64(44)).astype(np.int64)] = True
        for b in batches:
            for w in hashed_words(b.column("text")):
                h = w.hashes[near[(w.hashes >> np.uint64(44)).astype(np.int64)]]
                place = np.searchsorted(known.value, h).clip(0, len(total) - 1)
                total += np.bincount(place[known.value[place] == h], minlength=len(total))
        some = np.flatnonzero(total)
        yield pa.record_batch([pa.array(some), pa.array(total[some])], ["word", "n"])

    counts = np.zeros(len(vocabulary), np.int64)
    texts = docs.select(F.col("text").cast("string").alias("text"))
    for row in texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toLocalIterator():
        counts[row["word"]] = row["n"]
    return counts


def window_indexes(docs: DataFrame, items: DataFrame) -> Iterator[WindowIndex]:
    for block in item_blocks(items):
        vocabulary = np.unique(np.concatenate([w for _, w in block]))
        yield WindowIndex.build(block, vocabulary, word_counts(docs, vocabulary))


def found_runs(texts: DataFrame, index: WindowIndex) -> DataFrame:
    """Per document its number of words, the runs of hit words and the ids of the items found."""
    shared = texts.sparkSession.sparkContext.broadcast(index)

    def scan(batches):
        for b in batches:
            for words, hit, items in shared.value.hits(b.column("text")):
                n = len(words.counts)
                edge = np.concatenate([[False], hit, [False]])
                cut = np.flatnonzero(edge[1:] != edge[:-1])
                # A run over the border of two texts is two runs.
                inner = words.bounds[1:-1]
                inner = inner[(inner > 0) & (inner < len(hit))]
                inner = np.unique(inner[hit[inner] & hit[inner - 1]])
                cut = np.sort(np.concatenate([cut, inner, inner]))
                row = np.searchsorted(words.bounds, cut[::2], "right") - 1
                cut = cut - np.repeat(words.bounds[row], 2)
                edges = 2 * np.searchsorted(row, np.arange(n + 1))
                ids = [items.get(r, ()) for r in range(n)]
                part = b.slice(words.first_row, n)
                yield pa.record_batch([part.column("doc_id"), part.column("key"), pa.array(words.counts),
                                       pa.ListArray.from_arrays(edges.astype(np.int32), pa.array(cut, pa.int64())),
                                       pa.array(ids, pa.list_(pa.string()))],
                                      ["doc_id", "key", "n_words", "runs", "items"])

    return texts.mapInArrow(scan, "doc_id long, key long, n_words long, runs array<long>, items array<string>")


def run_length(runs: list[int]) -> int:
    """Number of words in a union of runs given as start, end, start, end, ..."""
    total = reach = 0
    for start, end in sorted(zip(runs[::2], runs[1::2])):
        total += max(0, end - max(start, reach))
        reach = max(reach, end)
    return total


def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    none = hashlib.sha256(b"").hexdigest()
    for b in batches:
        hits = [run_length(r) if r else 0 for r in b.column("runs").to_pylist()]
        items = [sorted(set(i)) for i in b.column("items").to_pylist()]
        yield pa.record_batch(
            [b.column("doc_id"), b.column("n_words"), pa.array(hits, pa.int64()), pa.array(map(len, items), pa.int64()),
             pa.array([hashlib.sha256(",".join(i).encode()).hexdigest() if i else none for i in items]),
             pa.array([n > 0 for n in hits]), pa.array(items, pa.list_(pa.string()))], names=list(LEAKS))


def mark_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document: its words, how many of them lie in a benchmark window, and the items found.

    Columns: ``doc_id``, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256``
    (of the sorted item ids, comma-joined), ``contaminated`` and ``items``.
    """
    text = F.col("text").cast("string")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("key"))
    parts = [found_runs(texts, index) for index in window_indexes(docs, items)] or [found_runs(texts, NO_WINDOWS)]
    found = parts[0]
    if len(parts) > 1:
        # Rows that repeat text and id have equal results; each gets its own row again.
        found = saved(parts[0])
        for part in parts[1:]:
            found = found.unionByName(saved(part))
        found = (found.groupBy("doc_id", "key").agg(
            F.max("n_words").alias("n_words"), F.flatten(F.collect_list("runs")).alias("runs"),
            F.flatten(F.collect_list("items")).alias("items"), (F.count("*") / len(parts)).cast("int").alias("n"))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "n"))))
    return found.select("doc_id", "n_words", "runs", "items").mapInArrow(
        summed, ", ".join(f"{k} {v}" for k, v in LEAKS.items()))


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark window, with the columns they came with."""
    rows, text = packed_rows(docs), f"c{docs.columns.index('text')}"
    for k, index in enumerate(window_indexes(docs, items)):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def clean(batches, shared=shared):
            for b in batches:
                column = pc.struct_field(b.column("row"), text)
                hit = [np.isin(np.arange(len(w.counts)), list(found)) for w, _, found in shared.value.hits(column)]
                yield b.filter(pa.array(~np.concatenate([np.zeros(0, bool), *hit])))

        rows = (saved(rows) if k else rows).mapInArrow(clean, rows.schema)
    return unpacked_rows(rows, docs.columns)
