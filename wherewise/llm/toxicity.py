"""Toxic documents, told by which of two zstandard dictionaries compresses their words better.

Training fills one dictionary with words typical of toxic texts and one with
the words of ordinary texts. A window is one word between fixed text that both
dictionaries compress alike, so the difference of its two compressed lengths
is what the toxic dictionary saves on that word or on a stem it shares. A
passage's evidence is the sum of the bytes that its distinct words save, over
words that save at least a certain share of their length. A document has the
evidence of its strongest passage of ``PASSAGE`` words, so that a few such words
far apart in a long text do not add up. That share and the
threshold are calibrated on the training texts; a document at the threshold
scores 0.7.

Only texts enter a score. Training takes a bounded sample of labelled texts:
at most ``SAMPLE`` of each class, chosen by a hash of their id. Scoring reads
every document whole. Null and empty texts score 0. Rows with a null label are
not used; a document labelled twice counts as toxic if either label says so.
Without toxic training texts every document scores 0.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass, replace

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import packed_rows, releasing_memory, unpacked_rows

SAMPLE = 4000
DICTIONARY_BYTES = 8192
CACHED_WORDS = 1 << 18
PASSAGE = 200
TOXIC_SCORE = 0.7
WORD = re.compile(r"[^\W\d_]+")
# Both dictionaries hold the opening text, so a window always compresses; the
# closing bytes are there because zstandard starts no match in the last eight.
OPENING, CLOSING = b"the quick brown fox jumps over the lazy dog ", b" " + b"\n" * 9


def strongest_passage(words: list[str], gains: dict[str, int]) -> int:
    """The largest sum of gains over the distinct words of any ``PASSAGE`` words in a row."""
    hits = [(i, w) for i, w in enumerate(words) if w in gains]
    inside, total, best, first = Counter(), 0, 0, 0
    for i, word in hits:
        total += 0 if inside[word] else gains[word]
        inside[word] += 1
        while hits[first][0] <= i - PASSAGE:
            gone = hits[first][1]
            inside[gone] -= 1
            total -= 0 if inside[gone] else gains[gone]
            first += 1
        best = max(best, total)
    return best


def without_near_copies(texts: list[str]) -> list[set[str]]:
    """The words of each text that shares under a fifth of its five-word runs with earlier ones."""
    seen, kept = set(), []
    for text in texts:
        words = WORD.findall(text.lower())
        runs = {hash(tuple(words[i:i + 5])) for i in range(max(1, len(words) - 4))}
        if 5 * len(runs & seen) <= len(runs):
            kept.append(set(words))
        seen |= runs
    return kept


def typical_words(of: list[set[str]], against: list[set[str]]) -> list[str]:
    """Words far more common in the first texts than chance allows, the most telling last."""
    inside, outside = Counter(w for t in of for w in t), Counter(w for t in against for w in t)
    a_all, b_all = len(of), max(1, len(against))

    def surprise(a: int, b: int) -> float:
        if a / a_all <= 8 * b / b_all:
            return 0.0
        p = (a + b) / (a_all + b_all)
        part = lambda k, n: (k * math.log(k / n / p) if k else 0) + ((n - k) * math.log((n - k) / n / (1 - p))
                                                                     if n > k else 0)
        return 2 * (part(a, a_all) + part(b, b_all))

    least = 2 * math.log(max(2, len(inside)))
    scored = {w: surprise(a, outside[w]) for w, a in inside.items()}
    return sorted((w for w, s in scored.items() if s > least), key=lambda w: (scored[w], w))


def spelled(word: str) -> str:
    """The word after its first four letters, so that a shared stem saves more than a shared ending."""
    return f"{word[:4]}|{word}"


def dictionary(words: list[str]) -> bytes:
    """Dictionary text of the last words, nearest last, with the opening text at its end."""
    return " ".join(["", *map(spelled, words), ""]).encode()[-DICTIONARY_BYTES:] + OPENING


@dataclass
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    share: float = 0.5
    threshold: float = math.inf

    def scorer(self):
        """A function from a text to its evidence, which remembers the words it has compressed."""
        shape = zstandard.ZstdCompressionParameters(
            window_log=16, hash_log=13, chain_log=13, search_log=5, min_match=4, strategy=zstandard.STRATEGY_GREEDY,
            write_content_size=False, write_checksum=False, write_dict_id=False, format=zstandard.FORMAT_ZSTD1_MAGICLESS)
        lengths = []
        for content in (self.ordinary, self.toxic):
            d = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            d.precompute_compress(compression_params=shape)
            lengths.append(zstandard.ZstdCompressor(compression_params=shape, dict_data=d).compress)
        ordinary, toxic = lengths
        empty = len(ordinary(OPENING + CLOSING))
        saved: dict[str, int] = {}

        def evidence(text: str | None) -> int:
            words, gains = WORD.findall((text or "").lower()), {}
            for word in set(words):
                gain = saved.get(word)
                if gain is None:
                    if len(saved) >= CACHED_WORDS:
                        saved.clear()
                    window = OPENING + spelled(word).encode() + CLOSING
                    cost = len(ordinary(window))
                    gain = cost - len(toxic(window))
                    gain = saved[word] = gain if gain > 1 and gain >= self.share * (cost - empty) else 0
                if gain:
                    gains[word] = gain
            return strongest_passage(words, gains) if gains else 0

        return evidence

    def score(self, evidence: int) -> float:
        return evidence / (evidence + self.threshold * (1 / TOXIC_SCORE - 1)) if evidence else 0.0


def dictionaries(toxic_texts: list[str], ordinary_texts: list[str]) -> ToxicityModel | None:
    toxic, ordinary = without_near_copies(toxic_texts), without_near_copies(ordinary_texts)
    words = typical_words(toxic, ordinary) if toxic else []
    common = Counter(w for t in ordinary for w in t)
    return ToxicityModel(dictionary(words), dictionary(sorted(common, key=lambda w: (common[w], w)))) if words else None


def fit(toxic_texts: list[str], ordinary_texts: list[str]) -> ToxicityModel:
    """Dictionaries of all texts, with the limits that suit one half to dictionaries of the other."""
    model = dictionaries(toxic_texts, ordinary_texts)
    half = dictionaries(toxic_texts[::2], ordinary_texts[::2])
    if not model:
        return ToxicityModel(OPENING, OPENING)
    toxic_texts, ordinary_texts = (toxic_texts[1::2], ordinary_texts[1::2]) if half else (toxic_texts, ordinary_texts)
    best = -1.0
    for share in (0.4, 0.5, 0.6):
        evidence = replace(half or model, share=share).scorer()
        found, wrong = (sorted(map(evidence, texts)) for texts in (toxic_texts, ordinary_texts))
        for limit in sorted({*found, *wrong} - {0}):
            hits, errors = len(found) - bisect_left(found, limit), len(wrong) - bisect_left(wrong, limit)
            # A clean text lost weighs as much as four toxic ones missed.
            quality = hits / max(1, len(found)) - 4 * errors / max(1, len(wrong))
            if quality > best:
                best, model = quality, replace(model, share=share, threshold=limit)
    return model


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Fit on at most ``sample`` labelled texts of each class."""
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("toxic"))
    chosen = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for k in (0, 1)]
    texts = (docs.select("doc_id", F.col("text").cast("string").alias("text")).where("text is not null")
             .join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").groupBy("doc_id", "toxic").agg(F.max("text").alias("text")))
    by_class: tuple[list[str], list[str]] = ([], [])
    for row in texts.orderBy("doc_id").toLocalIterator():
        by_class[row["toxic"]].append(row["text"])
    return fit(by_class[1], by_class[0])


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per document: ``doc_id``, ``score`` and ``predicted`` (1 if the score is 0.7 or more)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches):
        evidence = shared.value.scorer()
        for b in batches:
            scores = [shared.value.score(evidence(t)) for t in b.column("text").to_pylist()]
            yield pa.record_batch([b.column("doc_id"), pa.array(scores, pa.float64()),
                                   pa.array([int(s >= TOXIC_SCORE) for s in scores], pa.int32())],
                                  ["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        releasing_memory(scored), "doc_id long, score double, predicted int")


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents that score below 0.7, with the columns they came with."""
    shared, text = docs.sparkSession.sparkContext.broadcast(model), f"c{docs.columns.index('text')}"
    rows = packed_rows(docs)

    def clean(batches):
        evidence = shared.value.scorer()
        for b in batches:
            texts = pc.struct_field(b.column("row"), text).to_pylist()
            yield b.filter(pa.array([shared.value.score(evidence(t)) < TOXIC_SCORE for t in texts], pa.bool_()))

    return unpacked_rows(rows.mapInArrow(releasing_memory(clean), rows.schema), docs.columns)
