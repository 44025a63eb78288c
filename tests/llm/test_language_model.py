"""Katz backoff against a plain version with dictionaries that sums up all chances."""

import math
import os
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from wherewise.llm import jobs
from wherewise.llm.language_model import score

from .conftest import SMALL

TEXTS = ["the cat sat on the mat", "The cat ate", "a dog sat on the cat and the dog ate the mat", "", None, "the",
         "on on on on on on on on on on", "a b é \t the\ncat", "the cat sat on the mat"]


def tokens_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(SMALL)) + [None]


class PlainKatz:
    """The same model by its definition, for a few texts."""

    def __init__(self, texts, order):
        self.counts = [Counter() for _ in range(order + 1)]
        for text in texts:
            tokens = ["<s>"] * (order - 1) + tokens_of(text)
            for i in range(order - 1, len(tokens)):
                for k in range(1, order + 1):
                    self.counts[k][tuple(tokens[i - k + 1:i + 1])] += 1
        self.left = [None, *(self.discounts(Counter(c.values())) for c in self.counts[1:])]
        self.followers = [defaultdict(dict) for _ in range(order + 1)]
        for k in range(1, order + 1):
            for gram, n in self.counts[k].items():
                self.followers[k][gram[:-1]][gram[-1]] = n
        self.vocabulary = [g[0] for g in self.counts[1]]

    @staticmethod
    def discounts(times):
        most = 6 * times[6] / times[1] if times[1] else 1
        left = {}
        for r in range(1, 6):
            ratio = ((r + 1) * times[r + 1] / (r * times[r]) - most) / (1 - most) if times[r] and most < 1 else 0
            left[r] = r * ratio if 0 < ratio < 1 else r - 0.5
        return left

    def chance(self, token, context):
        k = len(context) + 1
        after = self.followers[k].get(context, {})
        total, kept = sum(after.values()), sum(self.left[k].get(n, n) for n in after.values())
        total += kept == total
        if token in after:
            return self.left[k].get(after[token], after[token]) / total
        spare = 1 - kept / total
        return spare if k == 1 else spare * self.chance(token, context[1:]) / (1 - sum(self.chance(t, context[1:]) for t in after))

    def score(self, text, order):
        tokens = ["<s>"] * (order - 1) + tokens_of(text)
        return sum(math.log10(self.chance(tokens[i], tuple(tokens[i - order + 1:i]))) for i in range(order - 1, len(tokens)))


@pytest.mark.parametrize("order", [1, 2, 3])
def test_equals_the_definition(documents, order):
    new = ["the cat sat by the dog", "zebra", "on the on the mat", None]
    docs = documents(list(enumerate(TEXTS + new)))
    scores, model = score(docs, F.col("doc_id") < len(TEXTS), order=order)
    plain = PlainKatz(TEXTS, order)
    for context in list(plain.followers[order]) + [("never", "seen")[:order - 1]]:
        assert sum(plain.chance(t, context) for t in plain.vocabulary + ["unknown"]) == pytest.approx(1)
    known = {g[0] for g in plain.counts[1]}
    n, v = sum(plain.counts[1].values()), len(known)
    rows = {r["doc_id"]: r for r in scores.collect()}
    assert len(rows) == len(TEXTS + new)
    for i, text in enumerate(TEXTS + new):
        tokens, r = tokens_of(text), rows[i]
        assert (r["learned"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            i < len(TEXTS), len(tokens), sum(t in known for t in tokens), n)
        assert r["base_score"] == pytest.approx(sum(math.log10((plain.counts[1][t,] + 1) / (n + v + 1)) for t in tokens))
        assert r["score"] == pytest.approx(plain.score(text, order), abs=1e-9)
    again, _ = score(documents(list(enumerate(new))), stored=model)
    assert {r["doc_id"]: r["score"] for r in again.collect()} == {
        i: pytest.approx(rows[len(TEXTS) + i]["score"], abs=1e-9) for i in range(len(new))}


def test_nothing_to_learn_from(documents):
    scores, _ = score(documents([(None, "a b"), (1, None), (1, "a b")]), F.lit(None).cast("boolean"))
    assert sorted((r["n_tokens"], r["n_known"], r["train_tokens"], r["base_score"], r["score"]) for r in scores.collect()) == [
        (1, 0, 0, 0.0, 0.0), (3, 0, 0, 0.0, 0.0), (3, 0, 0, 0.0, 0.0)]
    scores, _ = score(documents([]), F.lit(True))
    assert scores.collect() == []


def test_long_text(documents):
    text = " ".join(str(i * i % 1009) for i in range(300_000))
    scores, _ = score(documents([(1, text), (2, "1 4 9")]), F.lit(True))
    rows = {r["doc_id"]: r for r in scores.collect()}
    assert rows[1]["n_tokens"] == rows[1]["n_known"] == 300_001 and rows[1]["score"] > rows[1]["base_score"]


def test_held_out_documents_of_a_whole_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = jobs.language_scores(spark, folder).collect()
    texts = {r["doc_id"]: r["text"] for r in jobs.table(spark, folder, "documents").collect()}
    counts = Counter(t for i, text in texts.items() if zlib.crc32(str(i).encode()) % 7 != 2 for t in tokens_of(text))
    assert {r["doc_id"]: r["n_known"] for r in rows} == {i: sum(t in counts for t in tokens_of(x)) for i, x in texts.items()}
    assert {r["train_tokens"] for r in rows} == {sum(counts.values())}
    held = [r for r in rows if r["held_out"]]
    assert held and sum(r["score"] for r in held) > sum(r["base_score"] for r in held)
