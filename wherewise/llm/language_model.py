"""Language-model scores of texts by n-grams with Katz backoff.

A token that has followed its context before gets its discounted share of what
followed there; any other gets the context's spare share times its chance in the
context without its first token, and so on down to single tokens. Good-Turing
estimates from the numbers of n-grams seen once to six times set the discounts.
The spare shares are normalised exactly: over all known tokens and one unknown
one, chances add up to one after any context.

Counts and context sums are kept in tables that are partitioned by order and cut
into slices of the key range, so they may outgrow any machine. Documents are
encoded in blocks. A block sends each of its distinct n-grams to their slices once,
however often they occur, and gets their counts back, so frequent n-grams cost no
more than others. N-grams are told apart by 64-bit hashes.

Tokens are runs of characters other than blanks, tabs and line breaks, with A-Z
lower-cased, and one end per text. So a null or empty text has one token. Rows
with equal or no ids are scored and learned from like any others. If there is
nothing to learn from, every token is the unknown one, with chance one. An empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import new_folder, write_stage
from .words import BASE, byte_values, hashed_words, mixed

ORDER = 2
# Counts up to this one are discounted.
DISCOUNTED = 5
BLOCK_TOKENS = 6 << 20
SLICE_TOKENS = 1 << 21
END, START = np.uint64(0x5BD1E9955BD1E995), np.uint64(0xC2B2AE3D27D4EB4F)
TOKEN_BYTES = byte_values([(0x00, 0x08), (0x0E, 0x1F), (0x21, 0xFF)])


def pack(values: np.ndarray) -> bytes:
    """The numbers compressed, with the first bytes of all of them together, then the second ones, and so on."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(size, -1).T.copy().view(kind).ravel()


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted keys by their differences."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


def encode(docs: DataFrame, learn: Column) -> DataFrame:
    """Documents as blocks of token hashes, with the rows to learn from marked."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, marks, sizes, hashes, number = [], [], [], [], TaskContext.get().partitionId() << 32

        def block() -> pa.RecordBatch:
            words, tokens = np.unique(np.concatenate(hashes), return_inverse=True)
            out = pa.record_batch([pa.array([x]) for x in (
                number, pa.concat_arrays(ids).to_pylist(), pack(np.concatenate(marks)), pack(np.concatenate(sizes)),
                pack_keys(words), pack(tokens.astype(np.uint32)), len(tokens))],
                ["block", "ids", "learn", "sizes", "words", "tokens", "n"])
            for part in (ids, marks, sizes, hashes):
                part.clear()
            return out.set_column(1, "ids", out["ids"].cast(pa.list_(pa.int64())))

        for b in batches:
            for words in hashed_words(b.column("text"), TOKEN_BYTES):
                part = slice(words.first_row, words.first_row + len(words.counts))
                ids.append(b.column("doc_id")[part])
                marks.append(b.column("learn")[part].to_numpy(zero_copy_only=False).astype(np.uint8))
                sizes.append(words.counts + 1)
                hashes.append(np.insert(words.hashes, words.bounds[1:], END))
                if sum(map(len, hashes)) >= BLOCK_TOKENS:
                    yield block()
                    number += 1
        if hashes:
            yield block()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.coalesce(learn, F.lit(False)).alias("learn"))
    return rows.mapInArrow(blocks, "block long, ids array<long>, learn binary, sizes binary, words binary, tokens binary, n long")


def parts(n: int, size: int = 1 << 18) -> Iterator[slice]:
    """Ranges that cover n tokens; work on one at a time keeps memory small."""
    return (slice(k, min(n, k + size)) for k in range(0, n, size))


def counted(place: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """The sum of the weights that fall on each of ``size`` places."""
    out = np.zeros(size)
    for part in parts(len(place)):
        np.add.at(out, place[part], weights[part])
    return out


@dataclass
class Keys:
    """The distinct keys of a block in order, and which one each token has."""

    distinct: np.ndarray
    place: np.ndarray

    def first(self) -> np.ndarray:
        """The first token that has each key."""
        out = np.zeros(len(self.distinct), np.uint32)
        out[self.place[::-1]] = np.arange(len(self.place), dtype=np.uint32)[::-1]
        return out


class Block:
    """The tokens of a block with the n-grams that end at each of them, and what the slices have answered on those."""

    def __init__(self, row: dict, answers: pa.Table | None = None):
        self.sizes, self.ids = unpack(row["sizes"], np.int64), row["ids"]
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.learned = np.repeat(unpack(row["learn"], np.uint8), self.sizes)
        self.keys = {("gram", 1): Keys(unpack_keys(row["words"]), unpack(row["tokens"], np.uint32))}
        self.answers, self.sums = answers, {}

    def of(self, kind: str, order: int) -> Keys:
        """The keys of the n-grams of an order, or of their contexts."""
        if (kind, order) not in self.keys:
            self.keys[kind, order] = self._grams(order) if kind == "gram" else self._contexts(order)
        return self.keys[kind, order]

    def _contexts(self, order: int) -> Keys:
        """The context of a token is the shorter n-gram that ends before it."""
        shorter = self.of("gram", order - 1)
        start = int(np.searchsorted(shorter.distinct, START))
        place = np.roll(shorter.place, 1)
        place += place >= start
        place[self.starts] = start
        return Keys(np.insert(shorter.distinct, start, START), place)

    def _grams(self, order: int) -> Keys:
        contexts, tokens = self.of("context", order), self.of("gram", 1)
        keys = np.empty(len(tokens.place), np.uint64)
        for part in parts(len(keys)):
            keys[part] = mixed(contexts.distinct[contexts.place[part]] * np.uint64(BASE) + tokens.distinct[tokens.place[part]]
                               + np.uint64(order))
        # Sorted a range of keys at a time, which needs little memory besides the keys.
        distinct, place, known = [], np.empty(len(keys), np.uint32), 0
        ranges = (keys >> np.uint64(60)).astype(np.uint8)
        for k in range(16):
            at = np.flatnonzero(ranges == k)
            some, which = np.unique(keys[at], return_inverse=True)
            place[at] = which + known
            distinct.append(some)
            known += len(some)
        return Keys(np.concatenate(distinct), place)

    def answer(self, kind: str, order: int, line: int) -> np.ndarray:
        """One of the sums that the slices found for each distinct key; the last is 1 where this block answers for the key."""
        if (kind, order, line) not in self.sums:
            mine = pc.and_(pc.equal(self.answers["kind"], kind), pc.equal(self.answers["level"], order))
            rows = self.answers.filter(mine).sort_by("slice").select(["sums", "lines"]).to_pylist()
            self.sums[kind, order, line] = np.concatenate(
                [unpack(r["sums"], np.float64).reshape(r["lines"], -1)[line] for r in rows])
        return self.sums[kind, order, line]

    def chances(self, model: Discounts, order: int, tokens: slice | np.ndarray) -> np.ndarray:
        """The chances of some tokens after the order - 1 tokens before each."""
        seen = self.answer("gram", order, 0)[self.of("gram", order).place[tokens]]
        if order == 1:
            total, spare = shares(model.tokens, model.discounted, 0.0)
            return np.where(seen > 0, model.of(1, seen) / total, spare)
        place = self.of("context", order).place[tokens]
        total, spare = shares(*(self.answer("context", order, k)[place] for k in range(3)))
        return np.where(seen > 0, model.of(order, seen) / total, spare * self.chances(model, order - 1, tokens))


def shares(n, discounted, lower):
    """A context's total and the factor for what has not followed it.

    n tokens followed it, ``discounted`` is left of them after discounts, and
    ``lower`` is the chance of the same tokens in the shorter context. Where no
    count is discounted, one more token is assumed so that some share is spare.
    """
    total = n + (discounted == n)
    return total, (1 - discounted / total) / (1 - lower)


@dataclass
class Discounts:
    """How many tokens and distinct tokens were learned from, and by order what is left of each small count."""

    tokens: float
    vocabulary: float
    left: dict[int, np.ndarray]
    discounted: float

    def of(self, order: int, seen: np.ndarray) -> np.ndarray:
        return np.where(seen > DISCOUNTED, seen, self.left[order][np.minimum(seen, DISCOUNTED).astype(int)])


def good_turing(times: list[float]) -> np.ndarray:
    """What is left of the counts 0 to DISCOUNTED, given how many n-grams occur once, twice and so on.

    Where the estimate is no discount, as in small or uneven tables, half a token is taken off.
    """
    n = [0.0, *times]
    most = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1] if n[1] else 1.0
    left = [0.0]
    for r in range(1, DISCOUNTED + 1):
        ratio = ((r + 1) * n[r + 1] / (r * n[r]) - most) / (1 - most) if n[r] and most < 1 else 0.0
        left.append(r * ratio if 0 < ratio < 1 else r - 0.5)
    return np.array(left)


@dataclass
class KatzModel:
    """Counts of n-grams and sums of contexts, in tables under a folder."""

    spark: SparkSession
    folder: str
    order: int
    slices: int

    def table(self, kind: str) -> DataFrame:
        return self.spark.read.schema(SLICE).parquet(f"{self.folder}/{kind}")

    def discounts(self) -> Discounts:
        each = [F.sum(F.col("times")[k]) for k in range(DISCOUNTED + 3)]
        rows = self.table("gram").where("not answer").groupBy("level").agg(*each).collect()
        times = {r[0]: list(r[1:]) for r in rows}
        distinct, tokens, *singles = times.get(1, [0.0] * (DISCOUNTED + 3))
        left = {k: good_turing(times[k][2:] if k in times else [0.0] * (DISCOUNTED + 1)) for k in range(1, self.order + 1)}
        off = sum(n * (r - left[1][r]) for r, n in enumerate(singles[:DISCOUNTED], 1))
        return Discounts(tokens, distinct, left, tokens - float(off))


def messages(kind: str, order: int, block: int, keys: np.ndarray, sums: np.ndarray, slices: int) -> Iterator[pa.RecordBatch]:
    """The sums of a block's sorted keys, a row for each slice that has some."""
    edges = np.searchsorted(keys, np.array([(k << 64) // slices for k in range(slices)], np.uint64)).tolist() + [len(keys)]
    for k in np.flatnonzero(np.diff(edges)).tolist():
        part = slice(edges[k], edges[k + 1])
        yield pa.record_batch([pa.array([x]) for x in (
            kind, order, k, block, len(sums), pack_keys(keys[part]), pack(np.ascontiguousarray(sums[:, part]).ravel()))], MESSAGE_NAMES)


ANSWER = ["kind", "level", "slice", "block", "lines", "sums"]
MESSAGE = "kind string, level long, slice long, block long, lines long, keys binary, sums binary"
MESSAGE_NAMES = ["kind", "level", "slice", "block", "lines", "keys", "sums"]
SLICE = MESSAGE + ", answer boolean, times array<double>"


def add_up(t: pa.Table) -> pa.Table:
    """The total sums of a slice's keys, and an answer to each block with those of its keys.

    The first block that has a key is told to answer for it. A slice of a stored
    model comes before all blocks.
    """
    rows = sorted(t.to_pylist(), key=lambda r: r["block"])
    keys = [unpack_keys(r["keys"]) for r in rows]
    sums = np.hstack([unpack(r["sums"], np.float64).reshape(r["lines"], -1) for r in rows])
    distinct, first, place = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    totals = np.array([np.bincount(place, line) for line in sums])
    owned = np.zeros(len(place))
    owned[first] = 1
    out, end = [], 0
    for r, k in zip(rows, keys):
        part, end = slice(end, end + len(k)), end + len(k)
        if r["block"] >= 0:
            found = np.vstack([totals[:, place[part]], owned[part]])
            out.append(r | {"answer": True, "lines": len(found), "keys": None, "sums": pack(found.ravel()), "times": None})
    some = totals[0] > 0
    times = np.bincount(np.minimum(totals[0][some], DISCOUNTED + 2).astype(int), minlength=DISCOUNTED + 2)[1:DISCOUNTED + 2]
    out.append(rows[0] | {"answer": False, "block": -1, "lines": len(totals), "keys": pack_keys(distinct[some]),
                          "sums": pack(np.ascontiguousarray(totals[:, some]).ravel()),
                          "times": [float(some.sum()), float(totals[0].sum()), *map(float, times)]})
    numbers = [(c, pa.int64()) for c in ("level", "slice", "block", "lines")]
    return pa.Table.from_pylist(out, pa.schema([("kind", pa.string()), *numbers, ("keys", pa.binary()), ("sums", pa.binary()),
                                                ("answer", pa.bool_()), ("times", pa.list_(pa.float64()))]))


def exchange(sent: DataFrame, path: str, stored: DataFrame | None) -> None:
    """Add up the blocks' messages slice by slice, with a stored model's if given, and write totals and answers."""
    if stored is not None:
        sent = sent.unionByName(stored.where("not answer").select(*MESSAGE_NAMES))
    (sent.groupBy("level", "slice").applyInArrow(add_up, SLICE)
     .write.partitionBy("level", "answer").parquet(path))


def score(docs: DataFrame, learn: Column | None = None, stored: KatzModel | None = None, order: int = ORDER
          ) -> tuple[DataFrame, KatzModel]:
    """Scores of all documents by a model of those that ``learn`` is true for, and that model.

    With a stored model and no ``learn`` its counts are used as they are. A row of scores has
    ``doc_id``, ``learned``, ``n_tokens``, ``n_known`` (tokens that the model has seen),
    ``train_tokens``, ``base_score`` (by single tokens with one added to each count) and
    ``score``, both as log10 of the text's chance.
    """
    if (learn is None) == (stored is None):
        raise ValueError("give either the documents to learn from or a stored model")
    spark = docs.sparkSession
    blocks = spark.read.parquet(write_stage(encode(docs, F.lit(False) if learn is None else learn)))
    size = blocks.agg(F.sum("n")).first()[0] or 0
    slices, order = (stored.slices, stored.order) if stored else (max(1, size // SLICE_TOKENS), order)
    model = KatzModel(spark, new_folder(spark), order, slices)

    def gram_counts(batches):
        for b in batches:
            for row in b.to_pylist():
                block = Block(row)
                for k in range(1, order + 1):
                    keys = block.of("gram", k)
                    yield from messages("gram", k, row["block"], keys.distinct, counted(keys.place, block.learned, len(keys.distinct))[None, :], slices)

    exchange(blocks.mapInArrow(gram_counts, MESSAGE), f"{model.folder}/gram", stored and stored.table("gram"))
    discounts = model.discounts()

    def answered(work, schema: str, upto: int) -> DataFrame:
        """work(row, block) for each block with the answers it got."""
        answers = model.table("gram").where(F.col("answer") & (F.col("level") <= upto)).select(*ANSWER)
        for k in range(2, upto if schema == MESSAGE else upto + 1):
            answers = answers.unionByName(model.table(f"context{k}").where("answer").select(*ANSWER))

        def each(left: pa.Table, right: pa.Table) -> pa.Table:
            row = left.to_pylist()[0]
            return pa.Table.from_batches(work(row, Block(row, right)))

        return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(each, schema)

    for k in range(2, order + 1):
        def context_sums(row, block, k=k):
            grams, contexts = block.of("gram", k), block.of("context", k)
            seen = block.answer("gram", k, 0)
            mine = np.flatnonzero((seen > 0) & (block.answer("gram", k, -1) > 0))
            first, size = grams.first()[mine], len(contexts.distinct)
            sums = np.array([counted(contexts.place, block.learned, size), np.zeros(size), np.zeros(size)])
            for part in parts(len(mine)):
                at = contexts.place[first[part]]
                np.add.at(sums[1], at, discounts.of(k, seen[mine[part]]))
                np.add.at(sums[2], at, block.chances(discounts, k - 1, first[part]))
            return messages("context", k, row["block"], contexts.distinct, sums, slices)

        exchange(answered(context_sums, MESSAGE, k), f"{model.folder}/context{k}", stored and stored.table(f"context{k}"))

    def text_scores(row, block):
        seen, place = block.answer("gram", 1, 0), block.of("gram", 1).place
        base = np.log10((seen + 1) / (discounts.tokens + discounts.vocabulary + 1))
        known, logs = (seen > 0).astype(np.int64), np.empty(len(place))
        for part in parts(len(place)):
            logs[part] = np.log10(block.chances(discounts, order, part))
        yield pa.record_batch([
            pa.array(block.ids, pa.int64()), pa.array(block.learned[block.starts] > 0), pa.array(block.sizes),
            pa.array(np.add.reduceat(known[place], block.starts)), pa.array(np.full(len(block.sizes), int(discounts.tokens))),
            pa.array(np.add.reduceat(base[place], block.starts)), pa.array(np.add.reduceat(logs, block.starts))],
            ["doc_id", "learned", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return answered(text_scores, "doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, "
                                 "base_score double, score double", order), model
