"""Token-id matrices for training, packed by best-fit decreasing.

A task turns its documents into token ids, ends each with the end-of-text id,
and cuts those longer than a row into row-sized parts, so no token is lost.
Parts are placed longest first, each into the row with the least room that
still fits it; a segment tree over the possible amounts of room finds that row.
Tasks pack on their own in groups of ``GROUP_TOKENS`` tokens, so nothing
shuffles and memory stays bounded; only the last rows of a group can be less full.

Each result row is one matrix of up to ``MATRIX_ROWS`` rows:

* ``ids`` and ``positions``: little-endian unsigned integers of ``id_bytes``
  bytes and of 4 bytes, row by row. Positions start at 0 with every segment.
* ``cu_seqlens``: cumulative segment lengths over the whole matrix. The unused
  end of a row is a segment of its own, filled with the end-of-text id.
* ``doc_ids`` and ``doc_offsets``: per segment its document and the number of
  that document's tokens before it; ``doc_offsets`` is -1 for unused ends.

Null and empty texts give one segment with only the end-of-text id.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROW_TOKENS = 2048
MATRIX_ROWS = 64
GROUP_TOKENS = 1 << 22
CACHED_WORDS = 1 << 19
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MATRIX = ("n_rows int, row_tokens int, id_bytes int, ids binary, positions binary, cu_seqlens array<int>, "
          "doc_ids array<long>, doc_offsets array<long>")


class Rooms:
    """Rows by the room they have left, as a segment tree whose nodes tell if any row lies below."""

    def __init__(self, row_tokens: int):
        self.size = 1 << row_tokens.bit_length()
        self.any = [False] * (2 * self.size)
        self.rows: list[list[int]] = [[] for _ in range(self.size)]

    def put(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        node = room + self.size
        while node and not self.any[node]:
            self.any[node] = True
            node >>= 1

    def take(self, least: int) -> tuple[int, int] | None:
        """Remove and return the row with the least room of ``least`` or more, and that room."""
        node = least + self.size
        if not self.any[node]:
            while node > 1 and (node & 1 or not self.any[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.any[2 * node] else 2 * node + 1
        room = node - self.size
        row = self.rows[room].pop()
        if not self.rows[room]:
            self.any[node] = False
            while node > 1 and not self.any[node ^ 1]:
                node >>= 1
                self.any[node] = False
        return row, room


def best_fit(lengths: list[int], row_tokens: int) -> list[list[int]]:
    """Rows of part numbers, longest parts first, so that no row holds more than row_tokens."""
    rooms, rows = Rooms(row_tokens), []
    for part in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        found = rooms.take(lengths[part])
        if found is None:
            rows.append([])
            found = len(rows) - 1, row_tokens
        row, room = found
        rows[row].append(part)
        rooms.put(room - lengths[part], row)
    return rows


def token_encoder(ranks: dict[bytes, int]):
    """A function from a text to its ids as bytes, which remembers the words it has encoded."""
    import tiktoken
    plain = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    kind = np.uint16 if len(ranks) < 1 << 16 else np.uint32
    known: dict[str, bytes] = {}

    def encode(text: str) -> bytes:
        if "  " in text:
            return np.array(plain(text), kind).tobytes()
        # No token crosses into a single space, so each word keeps its ids wherever it stands.
        first, *rest = text.split(" ")
        out = [np.array(plain(first), kind).tobytes()]
        for word in rest:
            ids = known.get(word)
            if ids is None:
                if len(known) >= CACHED_WORDS:
                    known.clear()
                ids = known[word] = np.array(plain(" " + word), kind).tobytes()
            out.append(ids)
        return b"".join(out)

    return encode, np.dtype(kind)


def matrices(parts: list[tuple[int | None, int, np.ndarray]], row_tokens: int, end: int,
             kind: np.dtype) -> Iterator[tuple]:
    rows = best_fit([len(ids) for _, _, ids in parts], row_tokens)
    for first in range(0, len(rows), MATRIX_ROWS):
        some = rows[first:first + MATRIX_ROWS]
        ids, lengths, docs, offsets = np.full((len(some), row_tokens), end, kind), [], [], []
        for r, row in enumerate(some):
            at = 0
            for part in row:
                doc, offset, tokens = parts[part]
                ids[r, at:at + len(tokens)] = tokens
                at += len(tokens)
                lengths.append(len(tokens))
                docs.append(doc)
                offsets.append(offset)
            if at < row_tokens:
                lengths.append(row_tokens - at)
                docs.append(None)
                offsets.append(-1)
        ends = np.cumsum(lengths)
        positions = np.arange(ends[-1]) - np.repeat(ends - lengths, lengths)
        yield (len(some), row_tokens, kind.itemsize, ids.tobytes(), positions.astype("<u4").tobytes(),
               [0, *ends.tolist()], docs, offsets)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: one base64 token and its id a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def packed_matrices(docs: DataFrame, rank_file: str, row_tokens: int = ROW_TOKENS) -> DataFrame:
    """The documents' tokens as packed matrices; write the result with ``.write.parquet``."""
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))
    schema = pa.schema([("n_rows", pa.int32()), ("row_tokens", pa.int32()), ("id_bytes", pa.int32()),
                        ("ids", pa.binary()), ("positions", pa.binary()), ("cu_seqlens", pa.list_(pa.int32())),
                        ("doc_ids", pa.list_(pa.int64())), ("doc_offsets", pa.list_(pa.int64()))])

    def pack(batches):
        encode, kind = token_encoder(shared.value)
        end = len(shared.value)
        stop, parts, held = np.array([end], kind).tobytes(), [], 0

        def flushed():
            for m in matrices(parts, row_tokens, end, kind):
                yield pa.record_batch([pa.array([v], f.type) for v, f in zip(m, schema)], schema=schema)

        for b in batches:
            for doc, text in zip(b.column("doc_id"), b.column("text")):
                ids = np.frombuffer(encode(text.as_py() or "") + stop, kind)
                parts += [(doc.as_py(), k, ids[k:k + row_tokens]) for k in range(0, len(ids), row_tokens)]
                held += len(ids)
                if held >= GROUP_TOKENS:
                    yield from flushed()
                    parts, held = [], 0
        if parts:
            yield from flushed()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("string").alias("text")).mapInArrow(pack, MATRIX)
