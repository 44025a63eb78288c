"""Words of whole texts as 64-bit hashes, found for many texts at once.

A word is a run of ASCII letters and digits and of any characters beyond
ASCII, with A-Z lower-cased. In UTF-8 this is a property of single bytes, so
numpy finds and hashes the words of a batch without a loop over texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
CHUNK_BYTES = 2 << 20


def byte_values(ranges: list[tuple[int, int]]) -> np.ndarray:
    """For each byte its value within a word of bytes in these ranges, 0 if it ends one."""
    value = np.zeros(256, np.uint64)
    for low, high in ranges:
        value[low:high + 1] = np.arange(low, high + 1)
    value[0x41:0x5B] = value[0x61:0x7B]
    value[0] = 256 if ranges[0][0] == 0 else 0
    return value


WORD_BYTES = byte_values([(0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


class Powers:
    """Powers of the hash base and of its inverse modulo 2**64, made as needed."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, CHUNK_BYTES + 1)
            steps = np.full(size, BASE, np.uint64)
            steps[0] = 1
            self.up = np.cumprod(steps, dtype=np.uint64)
            steps[1:] = pow(BASE, -1, 1 << 64)
            self.down = np.cumprod(steps, dtype=np.uint64)
        return self.up[:n], self.down[:n]


@dataclass
class Words:
    """Word hashes of texts first_row, first_row + 1, ...; text i has hashes[bounds[i]:bounds[i + 1]]."""

    first_row: int
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """For each word the position of its text within these texts."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def plain_texts(column: pa.Array) -> pa.Array:
    """The texts with nulls as empty texts."""
    return pc.fill_null(column.cast(pa.large_string()), "")


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and where each text begins, with the end of the last."""
    column = plain_texts(column)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data, bounds


def chunks(bounds: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of up to 4,096 texts of about size bytes together; a longer text is a range of its own."""
    row = 0
    while row < len(bounds) - 1:
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, "right")) - 1)
        end = min(end, row + 4096)
        yield row, end
        row = end


def hashed_words(column: pa.Array, values: np.ndarray = WORD_BYTES) -> Iterator[Words]:
    """The words of all texts, a few megabytes of text at a time."""
    powers = Powers()
    data, bounds = text_bytes(column)
    for row, end in chunks(bounds):
        part = values[data[bounds[row]:bounds[end]]]
        edges = bounds[row:end + 1] - bounds[row]
        if not len(part):
            yield Words(row, np.zeros(0, np.uint64), np.zeros(end - row + 1, np.int64))
            continue
        inside = part > 0
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        cuts = edges[(edges > 0) & (edges < len(part))]
        first[cuts], last[cuts - 1] = inside[cuts], inside[cuts - 1]
        first, last = np.flatnonzero(first), np.flatnonzero(last)
        up, down = powers.upto(len(part) + 1)
        part *= up[:-1]
        np.cumsum(part, out=part)
        sums = part[last]
        sums[first > 0] -= part[first[first > 0] - 1]
        yield Words(row, mixed(sums * down[first]), np.searchsorted(first, edges))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of size words, and the text of each.

    A text of fewer words, but not none, has one run of all of them.
    """
    n, counts = len(words.hashes), words.counts
    sums = np.zeros(n, np.uint64)
    left = np.repeat(words.bounds[1:], counts) - np.arange(n)
    for i in range(size):
        step = words.hashes[i:] * np.uint64(pow(BASE, i + 1, 1 << 64))
        step[left[:n - i] <= i] = 0
        sums[:n - i] += step
    rows = words.rows()
    whole = (left >= size) | (left == counts[rows])
    return mixed(sums[whole]), rows[whole]
