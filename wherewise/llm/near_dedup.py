"""Near duplicates by weighted MinHash over TF-IDF shingles, verified and grouped.

A shingle is a run of five words; a text of fewer words is one shingle. Its
weight is its count in the text times the mean inverse document frequency of
its words, where all words in fewer than one of 4,096 documents weigh the same.
Improved consistent weighted sampling draws samples that two texts
share with the probability of their weighted Jaccard similarity. Samples form
bands; texts that agree on a band share a bucket. Pairs of 0.8 or more are links,
and linked texts form a class. Every text is first compared with one hub, which
settles most buckets. A bucket that still holds texts of two classes gets new
hubs, until each of its pairs is compared or in one class. Texts of crowded
buckets, as a shared passage fills them, are first dealt anew by their rarest
shingles: two texts of 0.8 share one among those that make up the first fifth of
their weights, which a passage found everywhere rarely is. What comes before a
text's shared shingle in that order can't be shared, so pairs for which too
little is left, or whose total weights differ too much, are never compared.

Texts with the same words in the same order are one text here from the start,
so large groups of copies cost no comparisons. Texts without words belong
together only if they are identical. Of a class the row with the smallest
``doc_id`` stays; if that id is on several rows, one of them does. A null id
stays only in a class without other ids. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, StructType

from .exact_dedup import one_per_group
from .key_filter import MAX_BITS, KeyFilter, contested_bits, is_set
from .storage import packed_rows, releasing_memory, saved, unpacked_rows
from .words import Words, hashed_words, mixed, plain_texts, windows

SHINGLE = 5
SIMILARITY = 0.8
BANDS, BAND_SAMPLES = 8, 3
# Texts of unsettled buckets with more texts than this are dealt anew by their rarest shingles.
CROWDED = 64
# Shingles in more than one of this many texts count as frequent, so their number is bounded.
FREQUENT = 1 << 12
# An unsettled bucket gets this many hubs at first, and as many times more in each later pass.
HUBS = 8
# Up to this many links are joined to classes on the driver (about 100 MB).
LOCAL_LINKS = 1 << 19
# Words in fewer than one of this many documents form one class of rare words with one
# weight. So a table of any size has a bounded number of other words, a few thousand
# times the distinct words of a mean document.
RARE = 1 << 12
HIGHEST = (1 << 63) - 1
# Tables that passes over buckets read again have about this many rows in a partition.
ROWS_PER_TASK = 1 << 12


def gathered(table: DataFrame) -> DataFrame:
    """The table saved, and read in no more partitions than its rows need.

    Each task that reads it writes files for the next shuffle, however few rows it has.
    """
    table = saved(table)
    return table.coalesce(max(1, -(-table.count() // ROWS_PER_TASK)))


def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many of a task's texts each word occurs."""
    words, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    parts: list[tuple[np.ndarray, np.ndarray]] = []

    def merged():
        every, n = (np.concatenate(x) for x in zip((words, counts), *parts))
        order = np.argsort(every)
        every, n = every[order], n[order]
        first = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]])) if len(every) else np.zeros(0, int)
        return every[first], np.add.reduceat(n, first) if len(first) else n

    for b in batches:
        for w in hashed_words(b.column("text")):
            # Twelve bits tell a text from the others of its chunk.
            pairs = np.sort(w.hashes & ~np.uint64(4095) | w.rows().astype(np.uint64))
            pairs = pairs[np.concatenate([[True], pairs[1:] != pairs[:-1]])] if len(pairs) else pairs
            parts.append(np.unique(pairs >> np.uint64(12), return_counts=True))
            if len(parts) >= 16:
                (words, counts), parts = merged(), []
    words, counts = merged()
    yield pa.record_batch([pa.array(words.astype(np.int64)), pa.array(counts)], ["word", "n"])


class WordWeights:
    """Inverse document frequencies by word hash, from the counts of all words in all documents."""

    def __init__(self, docs: DataFrame):
        total = docs.count()
        counts = (docs.select(F.col("text").cast("string").alias("text")).mapInArrow(releasing_memory(count_documents), "word long, n long")
                  .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") * RARE >= total)).toArrow()
        words, n = counts["word"].to_numpy().astype(np.uint64), counts["n"].to_numpy().astype(np.float64)
        order = np.argsort(words)
        self.words = np.concatenate([words[order], [np.uint64(1 << 63)]])
        weights = np.log((total + 1) / n) + 0.1
        self.rest = np.float32(np.log(RARE) + 0.1)
        self.weights = np.maximum(0.1, np.concatenate([weights[order], [self.rest]])).astype(np.float32)

    def of(self, hashes: np.ndarray) -> np.ndarray:
        keys = hashes >> np.uint64(12)
        place = np.searchsorted(self.words, keys)
        return np.where(self.words[place] == keys, self.weights[place], self.rest)


def weighted_shingles(words: Words, weights: WordWeights) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text: their hashes, weights and texts, ordered by text and hash."""
    hashes, rows = windows(words, SHINGLE)
    n, counts = len(words.hashes), words.counts
    left = np.repeat(words.bounds[1:], counts) - np.arange(n)
    sums = np.concatenate([[0], np.cumsum(weights.of(words.hashes), dtype=np.float64)])
    whole = (left >= SHINGLE) | (left == counts[words.rows()])
    first, size = np.flatnonzero(whole), np.minimum(left, SHINGLE)[whole]
    weight = ((sums[first + size] - sums[first]) / size).astype(np.float32)
    keys = rows.astype(np.uint64) << np.uint64(52) | hashes >> np.uint64(12)
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    times = np.diff(np.append(starts, len(keys)))
    # The mean of a run depends slightly on what precedes it, so weights are rounded.
    weight = np.round(weight[order][starts], 2) * times
    return keys[starts] & np.uint64((1 << 52) - 1), weight.astype(np.float32), (keys[starts] >> np.uint64(52)).astype(int)


class Sampler:
    """Improved consistent weighted sampling with its random variables read from quantile tables.

    For a shingle of weight w the variables r and c follow Gamma(2, 1) and b is
    uniform; t = floor(log w / r + b), and the text's sample is the shingle of
    least log c - r (t - b + 1), with its t.
    """

    def __init__(self):
        p = (np.arange(1 << 16) + 0.5) / (1 << 16)
        x = np.full(len(p), 1.5)
        for _ in range(60):  # solve 1 - (1 + x) exp(-x) = p
            x = np.clip(x - (1 - (1 + x) * np.exp(-x) - p) / np.maximum(x * np.exp(-x), 1e-12), x / 4, x * 4)
        self.gamma, self.log_gamma = x.astype(np.float32), np.log(x).astype(np.float32)

    def samples(self, hashes: np.ndarray, weights: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
        """A row of count samples for each text that has shingles."""
        starts = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
        text = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(rows))))
        log_w, low = np.log(weights), np.uint64(0xFFFF)
        out = np.empty((len(starts), count), np.uint64)
        for k in range(count):
            h = mixed(hashes + np.uint64((k + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
            r = self.gamma[(h & low).astype(np.int64)]
            b = (h >> np.uint64(32)).astype(np.float32) * np.float32(2 ** -32)
            t = np.floor(log_w / r + b)
            a = self.log_gamma[((h >> np.uint64(16)) & low).astype(np.int64)] - r * (t - b + 1)
            best = np.flatnonzero(a == np.minimum.reduceat(a, starts)[text])
            out[text[best], k] = mixed(h[best] + t[best].astype(np.int64).astype(np.uint64))
        return out


def band_keys(drawn: np.ndarray, size: int) -> np.ndarray:
    """A key for every size samples of each text."""
    drawn = drawn.reshape(len(drawn), -1, size)
    key = np.arange(1, drawn.shape[1] + 1, dtype=np.uint64)[None, :]
    for k in range(size):
        key = mixed(key + drawn[:, :, k])
    return key


def word_digests(words: Words, texts: pa.Array) -> list[bytes]:
    """Sixteen bytes per text for its sequence of words, or for the text itself if it has none."""
    return [hashlib.blake2b(words.hashes[a:z].tobytes(), digest_size=16).digest() if z > a else
            hashlib.blake2b(b"text:" + t.as_py().encode(), digest_size=16).digest()
            for a, z, t in zip(words.bounds[:-1], words.bounds[1:], texts.slice(words.first_row, len(words.counts)))]


def bucket_keys(docs: DataFrame, weights) -> DataFrame:
    """Per document its id, the digest of its words and its key in each band."""
    def keys(batches):
        sampler = Sampler()
        for b in batches:
            texts = plain_texts(b.column("text"))
            for words in hashed_words(texts):
                n = len(words.counts)
                hashes, weight, rows = weighted_shingles(words, weights.value)
                bands = np.zeros((n, BANDS), np.uint64)
                if len(rows):
                    bands[np.unique(rows)] = band_keys(
                        sampler.samples(hashes, weight, rows, BANDS * BAND_SAMPLES), BAND_SAMPLES)
                some = np.where(words.counts > 0, BANDS, 0)
                offsets = np.concatenate([[0], np.cumsum(some)]).astype(np.int32)
                yield pa.record_batch([b.column("doc_id").slice(words.first_row, n), pa.array(word_digests(words, texts), pa.binary()),
                                       pa.ListArray.from_arrays(offsets, bands[some > 0].ravel().astype(np.int64))],
                                      ["doc_id", "node", "bands"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(releasing_memory(keys), "doc_id long, node binary, bands array<long>")


def shingles_of(docs: DataFrame, nodes: DataFrame, weights) -> DataFrame:
    """The weighted shingles of the texts in nodes, one row per text."""
    wanted = KeyFilter(nodes, "node")

    def find(batches):
        seen = set()
        for b in batches:
            texts = plain_texts(b.column("text"))
            for words in hashed_words(texts):
                digests = word_digests(words, texts)
                keep = [d not in seen for d in digests] & wanted.test(pa.array(digests, pa.binary())) & (words.counts > 0)
                if not keep.any():
                    continue
                hashes, weight, rows = weighted_shingles(words, weights.value)
                edges = np.searchsorted(rows, np.arange(len(keep) + 1))
                for k in np.flatnonzero(keep):
                    if digests[k] not in seen:
                        seen.add(digests[k])
                        short, light = short_hashes(hashes[edges[k]:edges[k + 1]], weight[edges[k]:edges[k + 1]])
                        yield pa.record_batch([pa.array([digests[k]]), pa.array([short.tobytes()]), pa.array([light.tobytes()]),
                                               pa.array([float(light.sum(dtype=np.float64))])],
                                              ["node", "hashes", "weights", "total"])

    return docs.select(F.col("text").cast("string").alias("text")).mapInArrow(
        releasing_memory(find), "node binary, hashes binary, weights binary, total double").dropDuplicates(["node"])


def short_hashes(hashes: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The upper 32 bits of a text's sorted 52-bit hashes, each once, with the weights that fall on it."""
    short = (hashes >> np.uint64(20)).astype(np.uint32)
    first = np.flatnonzero(np.concatenate([[True], short[1:] != short[:-1]]))
    return short[first], np.add.reduceat(weights, first)


def similarity(a: bytes, u: bytes, b: bytes, v: bytes) -> float:
    """Weighted Jaccard similarity of two texts' shingles."""
    u, v = np.frombuffer(u, np.float32), np.frombuffer(v, np.float32)
    _, i, j = np.intersect1d(np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32), True, return_indices=True)
    shared = float(np.minimum(u[i], v[j]).sum(dtype=np.float64))
    return shared / (float(u.sum(dtype=np.float64)) + float(v.sum(dtype=np.float64)) - shared)


def compared(pairs: DataFrame, shingles: DataFrame) -> DataFrame:
    """Pairs (``node``, ``hub``) with ``linked``: whether they are at least 0.8 similar."""
    def compare(batches):
        for b in batches:
            rows = zip(*(b.column(c).to_pylist() for c in ("hashes", "weights", "hub_hashes", "hub_weights")))
            yield pa.record_batch([b.column("node"), b.column("hub"),
                                   pa.array([similarity(*r) >= SIMILARITY for r in rows], pa.bool_())],
                                  ["node", "hub", "linked"])

    hubs = shingles.select(F.col("node").alias("hub"), F.col("hashes").alias("hub_hashes"),
                           F.col("weights").alias("hub_weights"))
    return (pairs.join(shingles.drop("total"), "node").join(hubs, "hub")
            .mapInArrow(releasing_memory(compare), "node binary, hub binary, linked boolean"))


def shared(members: DataFrame) -> DataFrame:
    """The members of buckets that hold more than one text."""
    return members.join(members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket"), "bucket")


def frequent_shingles(shingles: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the shingles that many of the texts share, and in how many they are."""
    def count(batches):
        parts = [np.frombuffer(h, np.uint32) for b in batches for h in b.column(0).to_pylist()]
        found, n = np.unique(np.concatenate(parts), return_counts=True) if parts else (np.zeros(0, np.uint32),) * 2
        yield pa.record_batch([pa.array(found.astype(np.int64)), pa.array(n.astype(np.int64))], ["shingle", "n"])

    least = max(8, shingles.count() // FREQUENT)
    found = (shingles.select("hashes").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
             .where(F.col("n") > least)).toArrow().sort_by("shingle")
    return found["shingle"].to_numpy().astype(np.uint32), found["n"].to_numpy()


def rarest_first(hashes: np.ndarray, weights: np.ndarray, frequent: np.ndarray, times: np.ndarray
                 ) -> tuple[np.ndarray, np.ndarray]:
    """The shingles that make up just over a fifth of a text's weight, in one order for all texts, rarest first.

    With each comes the weight of those before it.

    Texts of similarity 0.8 have at least four fifths of either one's weight in
    common, so the first shingle that they share is among these for both.
    """
    n = np.zeros(len(hashes), np.int64)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)
        n = np.where(frequent[at] == hashes, times[at], 0)
    order = np.lexsort((hashes, n))
    before = np.cumsum(weights[order], dtype=np.float64) - weights[order]
    first = before <= (1 - SIMILARITY + 1e-4) * weights.sum(dtype=np.float64)
    return hashes[order[first]].astype(np.int64), before[first]


def rare_buckets(shingles: DataFrame) -> DataFrame:
    """The texts (``node``) in a ``bucket`` for each of their rarest shingles that a text of another class (``root``) has as well.

    ``before`` is the weight of a text's shingles before that one. Shingles that
    only one class has, most of all, make no rows; a few of them may pass.
    """
    context = shingles.sparkSession.sparkContext
    frequent = context.broadcast(frequent_shingles(shingles))
    total = shingles.agg(F.sum(F.length("hashes"))).first()[0] or 0
    bits = min(MAX_BITS, max(1 << 16, 1 << total.bit_length()))

    def rarest(b):
        """For a batch its rarest shingles, the weights before them and the row of each."""
        found = [rarest_first(np.frombuffer(h, np.uint32), np.frombuffer(w, np.float32), *frequent.value)
                 for h, w in zip(b.column("hashes").to_pylist(), b.column("weights").to_pylist())]
        bucket, before = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0))
        return bucket, before, np.repeat(np.arange(len(found)), [len(k) for k, _ in found])

    def entries(b):
        bucket, _, text = rarest(b)
        roots = np.frombuffer(b"".join(r[:8] for r in b.column("root").to_pylist()), np.uint64)
        return bucket & (bits - 1), roots[text]

    contested = context.broadcast(contested_bits(shingles, entries, bits))

    def keys(batches):
        for b in batches:
            bucket, before, text = rarest(b)
            on = is_set(contested.value, bucket & (bits - 1))
            text = pa.array(text[on])
            yield pa.record_batch([b.column("node").take(text), b.column("total").take(text), pa.array(bucket[on]), pa.array(before[on])],
                                  ["node", "total", "bucket", "before"])

    return shingles.mapInArrow(releasing_memory(keys), "node binary, total double, bucket long, before double")


def unsettled(members: DataFrame, roots: DataFrame) -> DataFrame:
    """The texts of buckets that hold more than one class, with their ``root`` and the bucket's size ``n``."""
    rooted = members.select("bucket", "node", "total", "before").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    several = rooted.groupBy("bucket").agg(
        F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    return rooted.join(several.select("bucket", "n"), "bucket")


def linked_classes(docs: DataFrame, keyed: DataFrame, weights) -> DataFrame:
    """The classes of linked texts, as ``node`` and ``root``."""
    banded = keyed.where("size(bands) > 0").groupBy("node").agg(F.first("bands").alias("bands"))
    left = gathered(shared(banded.select("node", F.explode("bands").alias("bucket"))))
    shingles = gathered(shingles_of(docs, gathered(left.select("node").distinct()), weights))
    hubs = left.groupBy("bucket").agg(F.min("node").alias("hub"))
    tried = gathered(compared(left.join(hubs, "bucket").where("node != hub").groupBy("node").agg(F.min("hub").alias("hub")),
                           shingles))
    roots = classes(tried.where("linked").select("node", "hub"))
    left = gathered(unsettled(left.join(shingles.select("node", "total", F.lit(0.0).alias("before")), "node"), roots))
    crowded = left.where(F.col("n") > CROWDED)
    if not crowded.isEmpty():
        rare = gathered(rare_buckets(gathered(shingles.join(crowded.select("node", "root").distinct(), "node"))))
        rest = left.where(F.col("n") <= CROWDED).select("bucket", "node", "total", "before")
        left = gathered(unsettled(rest.unionByName(rare), roots))
    count = HUBS
    while not left.isEmpty():
        # The least text of each slot is a hub. Once compared with all texts of other classes it leaves the bucket.
        hubs = gathered(left.groupBy("bucket", F.pmod(F.xxhash64("node"), F.lit(count)).alias("slot")).agg(
            F.min(F.struct("node", "root", "total", "before")).alias("hub")).select(
                "bucket", *[F.col(f"hub.{c}").alias(f"hub_{c}") for c in ("root", "total", "before")], F.col("hub.node").alias("hub")))
        most = F.least(F.col("total") - F.col("before"), F.col("hub_total") - F.col("hub_before"))
        close = most >= (SIMILARITY / (1 + SIMILARITY) - 1e-4) * (F.col("total") + F.col("hub_total"))
        pairs = left.join(hubs, "bucket").where(close & (F.col("root") != F.col("hub_root"))).select(
            F.greatest("node", "hub").alias("node"), F.least("node", "hub").alias("hub")).distinct()
        result = gathered(compared(pairs.join(tried, ["node", "hub"], "left_anti"), shingles))
        tried = tried.unionByName(result)
        roots = classes(roots.select("node", F.col("root").alias("hub")).unionByName(
            result.where("linked").select("node", "hub")))
        rest = left.join(hubs.select("bucket", F.col("hub").alias("node")), ["bucket", "node"], "left_anti")
        left, count = gathered(unsettled(rest, roots)), min(count * HUBS, 1 << 30)
    return roots


def local_classes(edges: pa.Table) -> pa.Table:
    """The same as ``classes``, for links in memory."""
    above: dict[bytes, bytes] = {}

    def root(x: bytes) -> bytes:
        while (up := above.get(x)) is not None:
            above[x] = above.get(up, up)
            x = up
        return x

    for a, b in zip(edges["node"].to_pylist(), edges["hub"].to_pylist()):
        a, b = root(a), root(b)
        if a != b:
            above[max(a, b)] = min(a, b)
    nodes = list(above)
    return pa.table([pa.array(nodes, pa.binary()), pa.array(map(root, nodes), pa.binary())], ["node", "root"])


def classes(edges: DataFrame) -> DataFrame:
    """The connected texts: each ``node`` of an edge with the smallest node it is linked to as ``root``.

    Edges are moved to smaller nodes until nothing changes: first each node's
    larger neighbours, then its smaller ones, are tied to its least neighbour.
    """
    if edges.count() <= LOCAL_LINKS:
        return gathered(edges.sparkSession.createDataFrame(local_classes(edges.toArrow()), "node binary, root binary"))

    def least(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))

    edges, before = edges.select(F.greatest("node", "hub").alias("a"), F.least("node", "hub").alias("b")), None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(least(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = least(large)
        small = (large.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(lowest.select("a", F.col("m").alias("b"))).where("a != b").distinct())
        edges = saved(small)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state


def class_members(docs: DataFrame) -> DataFrame:
    """Per document ``doc_id``, ``node`` for its words and ``key`` for its class."""
    weights = docs.sparkSession.sparkContext.broadcast(WordWeights(docs))
    keyed = saved(bucket_keys(docs, weights))
    roots = linked_classes(docs, keyed, weights)
    return keyed.select("doc_id", "node").join(roots, "node", "left").select(
        "doc_id", "node", F.coalesce("root", "node").alias("key"))


def mark_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` (the id that stays), ``class_size`` and ``kept``."""
    found = one_per_group(class_members(docs).select("key", "doc_id"), F.min)
    return found.select("doc_id", F.col("keep_id").alias("class_id"), F.col("group_size").alias("class_size"), "kept")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with one of each class, with the columns they came with."""
    members = saved(class_members(docs))
    grouped = members.groupBy("key").agg(
        F.count("*").alias("n"), F.min(F.struct(F.coalesce("doc_id", F.lit(HIGHEST)).alias("id"), "node")).alias("first"))
    grouped = saved(members.select("key", "node").distinct().join(grouped.where("n > 1"), "key").select("node", "first"))
    repeated, rows = KeyFilter(grouped, "node"), packed_rows(docs)
    text, doc_id = f"c{docs.columns.index('text')}", f"row.c{docs.columns.index('doc_id')}"

    def test(batches):
        for b in batches:
            texts = plain_texts(pc.struct_field(b.column("row"), text))
            nodes = pa.array([d for w in hashed_words(texts) for d in word_digests(w, texts)], pa.binary())
            yield pa.record_batch([nodes, pa.array(repeated.test(nodes)), b.column("row")], ["node", "repeated", "row"])

    tested = rows.mapInArrow(releasing_memory(test), StructType().add("node", BinaryType()).add("repeated", BooleanType())
                             .add("row", rows.schema["row"].dataType))
    # Rows outside all classes stay where they are. Of the others each text sends
    # its first row, and the row that its class names stays.
    order = F.coalesce(F.col(doc_id).cast("long"), F.lit(HIGHEST))
    firsts = tested.where("repeated").join(grouped, "node", "left").where(
        F.col("first").isNull() | ((F.col("first.node") == F.col("node")) & (F.col("first.id") == order)))
    kept = (tested.where("not repeated").select("row")
            .unionByName(firsts.where("first is null").select("row"))
            .unionByName(firsts.where("first is not null").groupBy("node").agg(F.first("row").alias("row")).select("row")))
    return unpacked_rows(kept, docs.columns)
