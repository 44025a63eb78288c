"""Personal data in texts: exact patterns, and a linear-chain CRF for numbers written in other ways.

E-mail and IP addresses, payment cards and international phone numbers follow
fixed patterns. A conditional random field over the shapes of words finds what
the patterns miss, such as phone numbers without a country code and national
ids. It is trained from a small table of labelled sentences and decoded by
Viterbi over many lines at once. Only lines with a digit are decoded, as no
label is allowed before a word with one.

Positions count code points, ends are exclusive. Found spans never overlap
those of the patterns. Null and empty texts have no spans.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "id")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
DIGIT = re.compile(r"[0-9]")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"\S+")
LABELS = ("", "phone", "id")
FOUND = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"

# Invented sentences; {kind:text} marks personal data. Numbers that are none keep their plain look.
LABELLED = """
call {phone:(212) 555-0187} before noon
her number is {phone:555-867-5309} today
ring {phone:020 7946 0958} or write to us
fax {phone:030-5550-1234}, second floor
tel {phone:(044) 555 0133} for the office
reach me at {phone:555.014.7788} after six
mobile {phone:0170 5550199} or mail
phone {phone:01 55 50 12 34} in paris
the desk is {phone:212-555-0143}. ask for the list
number {phone:(0)20 5550 9981} is new
his social number is {id:078-05-1120} on file
ssn {id:219-09-9999} was printed
id {id:457-55-5462} and a photo
the form shows {id:078-05-1121} twice
in 1998 we sold 1200 units for 45 each
order 4845168114407329 was shipped on 2021-04-05
the total of 12 and 30 is 42 in all
version 3.11.4 came out in 2023
pages 120-135 and 140 of the book
room 204, floor 3, at 10:30 or 11:45
12,500 people and 3.5 million more
chapter 12 has 34 lines and 560 words
the hash 04dbebab91ab85687d33 ended the line
temperatures of 20 to 25 degrees in 2019
score 3-2 after 90 minutes
""".strip().splitlines()


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right: the run before each @ and the host names after it."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        host = DOMAIN.match(text, at + 1) if start < at else None
        if host:
            yield start, host.end()
            done = host.end()
        at = text.find("@", max(at + 1, done))


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans of the fixed patterns as (start, kind number, end), in order."""
    found = [(a, 0, b) for a, b in emails(text)] if "@" in text else []
    if DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in IP.finditer(text)
                  if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split("."))]
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(DIGIT.findall(m[0])) <= 15]
    return sorted(found)


def shape(word: str) -> str:
    """Digits as 9, letters as a, with runs of more than five cut to five."""
    plain = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]", "9", word.strip(",.;:!?\"'")))
    return re.sub(r"9{5,}", "99999", plain)[:24]


def features(words: list[str]) -> list[list[str]]:
    """Per word its shape, its neighbours' shapes, and whether it holds a digit."""
    shapes = ["", *map(shape, words), ""]
    return [[f"0{s}", f"-{before}", f"+{after}", f"9{'9' in s}", f"={before}|{s}", f"={s}|{after}"]
            for before, s, after in zip(shapes, shapes[1:], shapes[2:])]


@dataclass
class Crf:
    """Weights of features by label and of label pairs."""

    index: dict[str, int]
    emit: np.ndarray
    move: np.ndarray

    def scores(self, words: list[str]) -> np.ndarray:
        rows = [[i for f in fs if (i := self.index.get(f)) is not None] for fs in features(words)]
        out = np.array([self.emit[r].sum(axis=0) for r in rows])
        out[[not DIGIT.search(w) for w in words], 1:] = -1e9
        return out

    def decode(self, lines: list[list[str]]) -> list[np.ndarray]:
        """The best labels of every line, all lines stepping together, longest first."""
        scores = [self.scores(words) for words in lines]
        order = sorted(range(len(lines)), key=lambda k: -len(lines[k]))
        best = np.array([scores[k][0] for k in order])
        back = []
        for t in range(1, len(lines[order[0]])):
            n = sum(len(lines[k]) > t for k in order[:len(best)])
            if not n:
                break
            ways = best[:n, :, None] + self.move
            back.append(ways.argmax(axis=1))
            best[:n] = ways.max(axis=1) + np.array([scores[k][t] for k in order[:n]])
        out: list[np.ndarray] = [np.zeros(0, int)] * len(lines)
        for r, k in enumerate(order):
            path = [int(best[r].argmax())]
            for t in range(len(lines[k]) - 2, -1, -1):
                path.append(int(back[t][r, path[-1]]))
            out[k] = np.array(path[::-1])
        return out


def parsed(sentence: str) -> tuple[list[str], np.ndarray]:
    """Words and label numbers of a sentence with marked spans."""
    words, labels = [], []
    for kind, marked, plain in re.findall(r"\{(\w+):([^}]*)\}[^\s{]*|([^\s{]+)", sentence):
        for word in (marked or plain).split():
            words.append(word)
            labels.append(LABELS.index(kind))
    return words, np.array(labels)


def train(sentences: list[str], steps: int = 150, penalty: float = 0.02) -> Crf:
    """Maximum likelihood with a quadratic penalty, by gradient steps over all sentences."""
    table = [parsed(s) for s in sentences]
    index = {f: i for i, f in enumerate(sorted({f for words, _ in table for fs in features(words) for f in fs}))}
    rows = [[[index[f] for f in fs] for fs in features(words)] for words, _ in table]
    k = len(LABELS)
    emit, move = np.zeros((len(index), k)), np.zeros((k, k))
    speed = [np.full_like(emit, 1e-8), np.full_like(move, 1e-8)]
    for _ in range(steps):
        up = [-penalty * emit, -penalty * move]
        for (_, labels), line in zip(table, rows):
            score = np.array([emit[r].sum(axis=0) for r in line])
            n = len(line)
            ahead, behind = np.zeros((n, k)), np.zeros((n, k))
            ahead[0] = score[0]
            for t in range(1, n):
                ahead[t] = np.logaddexp.reduce(ahead[t - 1][:, None] + move, axis=0) + score[t]
                behind[n - 1 - t] = np.logaddexp.reduce(move + score[n - t] + behind[n - t], axis=1)
            total = np.logaddexp.reduce(ahead[-1])
            chance = np.eye(k)[labels] - np.exp(ahead + behind - total)
            for t, r in enumerate(line):
                up[0][r] += chance[t]
            for t in range(1, n):
                up[1] -= np.exp(ahead[t - 1][:, None] + move + score[t] + behind[t] - total)
                up[1][labels[t - 1], labels[t]] += 1
        for weights, step, seen in zip((emit, move), up, speed):
            seen += step ** 2
            weights += 0.5 * step / np.sqrt(seen)
    return Crf(index, emit, move)


def crf_spans(crf: Crf, texts: list[str], taken: list[list[tuple[int, int, int]]]) -> list[list[tuple[int, int, int]]]:
    """Spans that the field finds in each text outside those already taken."""
    lines, places = [], []
    for k, text in enumerate(texts):
        start = 0
        while DIGIT.search(text, start):
            at = DIGIT.search(text, start).start()
            begin, end = text.rfind("\n", start, at) + 1 or start, text.find("\n", at)
            end = len(text) if end < 0 else end
            words = list(WORD.finditer(text, begin, end))
            lines.append([m[0] for m in words])
            places.append((k, words))
            start = end
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if not lines:
        return found
    # Starts of the taken spans, and how far those up to each one reach.
    starts = [[a for a, _, _ in sorted(spans)] for spans in taken]
    reach = [list(accumulate((b for _, _, b in sorted(spans)), max)) for spans in taken]
    for (k, words), labels in zip(places, crf.decode(lines)):
        t = 0
        while t < len(labels):
            end = t + 1
            while end < len(labels) and labels[end] == labels[t]:
                end += 1
            if labels[t]:
                text = texts[k][words[t].start():words[end - 1].end()]
                a = words[t].start() + len(text) - len(text.lstrip(",.;:!?\"'"))
                b = a + len(text.strip(",.;:!?\"'"))
                before = bisect_left(starts[k], b)
                if not before or reach[k][before - 1] <= a:
                    found[k].append((a, KINDS.index(LABELS[labels[t]]), b))
            t = end
    return found


def joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{a}:{b}" for a, kind, b in sorted(spans))


def find_personal_data(docs: DataFrame, sentences: list[str] | None = None) -> DataFrame:
    """One row per document: counts and a digest of the pattern spans, and all spans as ``kind:start:end``."""
    shared = docs.sparkSession.sparkContext.broadcast(train(sentences or LABELLED))

    def find(batches):
        for whole in batches:
            for first in range(0, whole.num_rows, 1000):
                b = whole.slice(first, 1000)
                texts = [t or "" for t in b.column("text").to_pylist()]
                base = [pattern_spans(t) for t in texts]
                more = crf_spans(shared.value, texts, base)
                counts = [pa.array([sum(s[1] == kind for s in spans) for spans in base], pa.int64()) for kind in range(4)]
                yield pa.record_batch(
                    [b.column("doc_id"), *counts,
                     pa.array([hashlib.sha256(joined(s).encode()).hexdigest() for s in base], pa.string()),
                     pa.array([joined(s + m) for s, m in zip(base, more)], pa.string())],
                    ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("string").alias("text")).mapInArrow(find, FOUND)
