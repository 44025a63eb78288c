"""SentencePiece tokens with merge dropout, and their exact decoding.

The vocabulary of a merge-type (BPE) SentencePiece model is applied by an
agenda: of all neighbouring pieces that a vocabulary piece joins, the best
ranked pair joins first. Merge dropout skips each candidate taken from the agenda
with probability ``dropout``, independently at every place of every document.
The choices follow from the seed, the document's id and its text, so one seed
always gives the same tokens, on any machine and however the rows are spread,
while another seed gives other ones. Instead of a draw per candidate, the number
of candidates until the next skipped one is drawn. A task remembers how a word is
cut for given skips, which leaves every choice as free as without memory.

Decoding restores every text exactly from a table of tokens: characters outside the vocabulary, and
the character that marks spaces in pieces, are written as byte pieces. Null and
empty texts have no tokens. Strings of control pieces are ordinary text.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import releasing_memory
from .words import text_bytes

SPACE = "▁"
# A task remembers up to this many cuts, about 250 bytes each, of words up to a certain length.
CACHED_CUTS = 1 << 19
CACHED_LENGTH = 24
NEVER = 1 << 62
MASK = (1 << 64) - 1
TOKENS = "doc_id long, token_ids array<int>, n_tokens long, lossless boolean"


@dataclass
class Pieces:
    """The pieces of a model: ids of those that merges can reach, and the bytes that each id stands for."""

    ids: dict[str, int]
    ranks: dict[str, int]
    byte_ids: list[int]
    raw: list[bytes]

    @classmethod
    def load(cls, model_file: str) -> Pieces:
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=model_file)
        ids, scores, byte_ids, raw = {}, {}, [0] * 256, []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[3:5], 16)
                byte_ids[value] = i
                raw.append(bytes([value]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                raw.append(b"")
            else:
                ids[piece], scores[piece] = i, model.get_score(i)
                raw.append(piece.replace(SPACE, " ").encode())
        order = sorted(ids, key=lambda p: (-scores[p], ids[p]))
        return cls(ids, {p: k for k, p in enumerate(order)}, byte_ids, raw)

    def cut(self, word: str, left: int, gaps: Iterator[int]) -> tuple[list[int], int]:
        """The ids of one word's pieces, and how many candidates are left until the next skipped one.

        After left candidates one is skipped; gaps tells how many follow until the one after it.
        """
        rank_of, text, n = self.ranks.get, list(word), len(word)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [(r, i, p) for i in range(n - 1) if (r := rank_of(p := word[i:i + 2])) is not None]
        heapify(agenda)
        while agenda:
            _, i, piece = heappop(agenda)
            j = after[i]
            if j >= n or not text[i] or text[i] + text[j] != piece:
                continue
            if not left:
                left = next(gaps)
                continue
            left -= 1
            text[i], text[j] = piece, ""
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                longer = piece + text[k]
                if (r := rank_of(longer)) is not None:
                    heappush(agenda, (r, i, longer))
            h = before[i]
            if h >= 0:
                longer = text[h] + piece
                if (r := rank_of(longer)) is not None:
                    heappush(agenda, (r, h, longer))
        out = []
        for p in filter(None, text):
            if p in self.ids:
                out.append(self.ids[p])
            else:
                out.extend(self.byte_ids[b] for b in p.encode())
        return out, left

    def encoder(self, seed: int, dropout: float):
        """A function from a text and its document's id to the text's ids as 32-bit integers in one bytes object."""
        # No piece crosses a space or a line end, so the parts between them are cut on their own.
        # Nor does one join a letter to a mark that no piece has beside a letter.
        beside = {c for p in self.ids for a, b in zip(p, p[1:]) if a.isalpha() or b.isalpha() for c in (a, b)}
        marks = "".join(re.escape(c) for c in ",.;:!?" if c not in beside)
        word = rf"{SPACE}?[^\W\d_]+(?=[{marks}{SPACE}\n]|$)"
        parts = re.compile(rf"{word}|{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n")
        literal = np.array([self.byte_ids[b] for b in SPACE.encode()], np.int32).tobytes()
        # By word and the gaps before its skipped candidates: the ids, and the number of candidates after the last of those.
        known: dict[str, tuple[bytes, int]] = {}

        def remembered(key: str, word: str, skips: list[int]) -> tuple[bytes, int]:
            found = known.get(key)
            if found is None:
                if len(known) >= CACHED_CUTS:
                    known.clear()
                ids, left = self.cut(word, [*skips, NEVER][0], iter([*skips, NEVER][1:]))
                found = known[key] = array("i", ids).tobytes(), NEVER - left
            return found

        def drawn_gaps(text: str, doc_id: int | None) -> Iterator[int]:
            if dropout <= 0:
                yield from repeat(NEVER)
            bits = np.random.PCG64([seed & MASK, (doc_id or 0) & MASK, zlib.crc32(text.encode())])
            while True:
                even = ((bits.random_raw(256) >> np.uint64(11)) + 0.5) / (1 << 53)
                yield from (np.log(even) / np.log1p(-min(dropout, 1 - 1e-12))).astype(np.int64).tolist()

        def encode(text: str, doc_id: int | None = None) -> bytes:
            if not text:
                return b""
            find, out, gaps = known.get, [], drawn_gaps(text, doc_id)
            left = next(gaps)
            for k, plain in enumerate(text.split(SPACE)):
                if k:
                    out.append(literal)
                marked = plain.replace(" ", SPACE)
                for word in parts.findall(marked if k else SPACE + marked):
                    if len(word) > CACHED_LENGTH:
                        ids, left = self.cut(word, left, gaps)
                        out.append(array("i", ids).tobytes())
                        continue
                    ids, candidates = find(word) or remembered(word, word, [])
                    if candidates > left:
                        key, skips = word, []
                        while candidates > left:
                            skips.append(left)
                            key = f"{key} {left}"
                            left = next(gaps)
                            ids, candidates = remembered(key, word, skips)
                    left -= candidates
                    out.append(ids)
            return b"".join(out)

        return encode

    def decoder(self):
        """A function from many texts' ids and their counts to the texts' bytes and lengths."""
        pool = np.frombuffer(b"".join(self.raw), np.uint8)
        length = np.array([len(r) for r in self.raw])
        start = np.cumsum(length) - length

        def decode(ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            n = length[ids]
            ends = np.cumsum(n)
            data = pool[np.repeat(start[ids] - (ends - n), n) + np.arange(n.sum())]
            bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])]
            first = np.zeros(len(data), bool)
            first[bounds[:-1][counts > 0]] = True  # the space that precedes every text
            return data[~first], np.diff(bounds) - (counts > 0)

        return decode


def encode_documents(docs: DataFrame, model_file: str, seed: int = 1, dropout: float = 0.1) -> DataFrame:
    """One row per document: ``doc_id``, ``token_ids``, ``n_tokens``, and ``lossless`` once decoded and compared."""
    shared = docs.sparkSession.sparkContext.broadcast(Pieces.load(model_file))

    def encoded(batches):
        encode, decode = shared.value.encoder(seed, dropout), shared.value.decoder()
        for whole in batches:
            for first in range(0, whole.num_rows, 256):
                b = whole.slice(first, 256)
                column = b.column("text")
                rows = [encode(t.as_py() or "", i.as_py()) for t, i in zip(column, b.column("doc_id"))]
                counts = np.array([len(r) // 4 for r in rows], np.int64)
                ids = np.frombuffer(b"".join(rows), np.int32)
                data, lengths = decode(ids, counts)
                source, bounds = text_bytes(column)
                source = source[bounds[0]:bounds[-1]]
                same = lengths == np.diff(bounds)
                if not (same.all() and np.array_equal(data, source)):
                    ends = np.cumsum(lengths)
                    same = [bool(s) and np.array_equal(data[e - n:e], source[a - bounds[0]:z - bounds[0]])
                            for s, e, n, a, z in zip(same, ends, lengths, bounds[:-1], bounds[1:])]
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                yield pa.record_batch([b.column("doc_id"), pa.ListArray.from_arrays(offsets, pa.array(ids)),
                                       pa.array(counts), pa.array(same, pa.bool_())],
                                      ["doc_id", "token_ids", "n_tokens", "lossless"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("string").alias("text")).mapInArrow(releasing_memory(encoded), TOKENS)


def decode_documents(tokens: DataFrame, model_file: str) -> DataFrame:
    """The ``text`` of every row of ``doc_id`` and ``token_ids``; rows without tokens have an empty text."""
    shared = tokens.sparkSession.sparkContext.broadcast(Pieces.load(model_file))

    def decoded(batches):
        decode = shared.value.decoder()
        for whole in batches:
            for first in range(0, whole.num_rows, 256):
                b = whole.slice(first, 256)
                rows = b.column("token_ids")
                counts = rows.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
                data, lengths = decode(rows.flatten().to_numpy(zero_copy_only=False), counts)
                ends = np.cumsum(lengths)
                texts = [data[e - n:e].tobytes().decode() for e, n in zip(ends, lengths)]
                yield pa.record_batch([b.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return tokens.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("token_ids").cast("array<int>").alias("token_ids")
                         ).mapInArrow(decoded, "doc_id long, text string")
