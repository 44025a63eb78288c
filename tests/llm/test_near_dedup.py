import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wherewise.llm import near_dedup

from .conftest import words_of


def prose(rnd, n):
    return [f"{rnd.choice('bcdfgklmnprst')}{rnd.choice('aeiou')}{rnd.randint(0, 400)}" for _ in range(n)]


def edited(rnd, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rnd.randrange(len(words))] = f"new{rnd.randint(0, 10**6)}"
    return words


@pytest.fixture(scope="module")
def corpus():
    """Groups of near copies, a chain, copies in other case, and texts that only share a passage."""
    rnd, texts, groups = random.Random(11), [], []
    for size in (2, 3, 5, 40):
        base = prose(rnd, 300)
        groups.append(range(len(texts), len(texts) + size))
        texts += [" ".join(edited(rnd, base, 2 if k else 0)) for k in range(size)]
    shared = prose(rnd, 60)
    alone = range(len(texts), len(texts) + 80)
    texts += [" ".join(prose(rnd, 120) + shared + prose(rnd, 120)) for _ in alone]
    return texts, groups, alone


def test_classes_of_near_copies(documents, corpus):
    texts, groups, alone = corpus
    rows = list(enumerate(texts)) + [(900 + k, texts[0].upper() + "!") for k in range(30)]
    got = {r.doc_id: r for r in near_dedup.mark_near_duplicates(documents(rows).repartition(4)).collect()}
    assert len(got) == len(rows)
    for g in groups:
        assert {got[i].class_id for i in g} == {g[0]}
    assert {got[900 + k].class_id for k in range(30)} == {0} and got[0].class_size == 32
    assert all(got[i].class_size == 1 and got[i].kept for i in alone)
    assert Counter(r.class_id for r in got.values() if r.kept).most_common(1)[0][1] == 1


def test_drop_keeps_one_of_each_class(documents, corpus):
    texts, groups, alone = corpus
    rows = list(enumerate(texts)) + [(0, texts[0]), (None, texts[1]), (500, None), (501, ""), (502, "!?"), (503, "a b"),
                                     (504, "A, b"), (None, "only null ids"), (None, "only null ids")]
    docs = documents(rows)
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = sorted(str(r.doc_id) for r in kept.collect())
    assert ids == sorted(map(str, [*(g[0] for g in groups), *alone, 500, 502, 503, None]))


def test_samples_agree_as_often_as_texts_are_similar():
    rnd = np.random.default_rng(3)
    sampler, n = near_dedup.Sampler(), 2000
    hashes = np.sort(rnd.integers(1, 2**52, 60).astype(np.uint64))
    u, v = rnd.uniform(.5, 9, 60).astype(np.float32), rnd.uniform(.5, 9, 60).astype(np.float32)
    a, b = (sampler.samples(hashes, w, np.zeros(60, int), n)[0] for w in (u, v))
    expected = np.minimum(u, v).sum() / np.maximum(u, v).sum()
    assert abs((a == b).mean() - expected) < 0.05
    short = [x.tobytes() for w in (u, v) for x in near_dedup.short_hashes(hashes, w)]
    assert near_dedup.similarity(*short) == pytest.approx(expected, abs=1e-6)


def plain_shingles(texts):
    """Weighted shingles by their words, with weights from plain counts."""
    texts = [words_of(t) for t in texts]
    documents = Counter(w for t in texts for w in set(t))
    idf = {w: max(0.1, math.log((len(texts) + 1) / n) + 0.1) for w, n in documents.items()}
    out = []
    for t in texts:
        runs = Counter(tuple(t[i:i + 5]) for i in range(max(1, len(t) - 4)))
        out.append({run: n * sum(idf[w] for w in run) / len(run) for run, n in runs.items()})
    return out


def plain_similarity(a, b):
    shared = sum(min(w, b[s]) for s, w in a.items() if s in b)
    return shared / (sum(a.values()) + sum(b.values()) - shared)


def brute_force_classes(texts):
    """The least text of each text's class, from the similarities of all pairs."""
    shingles = plain_shingles(texts)
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if root[i] != root[j] and plain_similarity(shingles[i], shingles[j]) >= 0.8:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def test_very_long_texts(documents):
    rnd, texts = random.Random(8), []
    for _ in range(60):
        words = prose(rnd, 20_000)
        texts += [" ".join(words), " ".join(edited(rnd, words, 30))]
    kept = near_dedup.drop_near_duplicates(documents(list(enumerate(texts))).repartition(8)).select("doc_id").collect()
    assert sorted(r.doc_id for r in kept) == list(range(0, 120, 2))


def test_repeated_shingles_count_in_full(spark, documents):
    texts = ["one two three four five six " * n for n in (20_000, 2_000, 19_000)] + ["something else entirely here now"]
    docs = documents(list(enumerate(texts)))
    weights = spark.sparkContext.broadcast(near_dedup.WordWeights(docs))
    keyed = near_dedup.bucket_keys(docs, weights).cache()
    rows = {bytes(r.node): r for r in near_dedup.shingles_of(docs, keyed.select("node"), weights).collect()}
    first, tenth, most = [rows[bytes(r.node)] for r in keyed.orderBy("doc_id").limit(3).collect()]
    close = lambda a, b: near_dedup.similarity(a.hashes, a.weights, b.hashes, b.weights)
    assert close(first, tenth) == pytest.approx(0.1, abs=1e-3) and close(first, most) == pytest.approx(0.95, abs=1e-3)


def test_share_of_similar_pairs_found(documents):
    """Pairs around the threshold, compared with all pairs of the table."""
    rnd, texts = random.Random(21), []
    for k in range(150):
        words = prose(rnd, 150)
        texts += [" ".join(words), " ".join(edited(rnd, words, k % 12))]
    shingles = plain_shingles(texts)
    similar = {(i, j) for i in range(len(texts)) for j in range(i + 1, len(texts)) if plain_similarity(shingles[i], shingles[j]) >= 0.8}
    got = {r.doc_id: r.class_id for r in near_dedup.mark_near_duplicates(documents(list(enumerate(texts)))).collect()}
    found = {(i, j) for i, j in similar if got[i] == got[j]}
    assert len(similar) > 50 and len(found) >= 0.97 * len(similar)
    assert all(got[i] == i or (got[i], i) in similar for i in got)


@pytest.mark.parametrize("chains, length, strangers", [(1, 3, 60), (6, 12, 60)])
def test_one_bucket_equals_brute_force(spark, documents, chains, length, strangers):
    """Chains whose neighbours alone are linked, among texts that share a long passage."""
    rnd, texts = random.Random(4), []
    shared = prose(rnd, 80)
    for _ in range(chains):
        words = prose(rnd, 200)
        for k in range(length):
            texts.append(" ".join(words))
            words[k * 6:k * 6 + 6] = prose(rnd, 6)
    texts += [" ".join(prose(rnd, 60) + shared + prose(rnd, 60)) for _ in range(strangers)]
    docs = documents(list(enumerate(texts)))
    weights = spark.sparkContext.broadcast(near_dedup.WordWeights(docs))
    keyed = near_dedup.bucket_keys(docs, weights).withColumn("bands", F.array(F.lit(1).cast("long"))).cache()
    roots = {bytes(r.node): bytes(r.root) for r in near_dedup.linked_classes(docs, keyed, weights).collect()}
    nodes = {r.doc_id: bytes(r.node) for r in keyed.collect()}
    found = [roots.get(nodes[i], nodes[i]) for i in range(len(texts))]
    expected = brute_force_classes(texts)
    assert [found.index(r) for r in found] == expected
    assert len(set(expected)) == chains + strangers


@pytest.mark.parametrize("local_links", [0, near_dedup.LOCAL_LINKS])
def test_classes_join_chains(spark, monkeypatch, local_links):
    monkeypatch.setattr(near_dedup, "LOCAL_LINKS", local_links)
    name = lambda k: f"{k:04d}".encode()
    pairs = [(name(k), name(k + 1)) for k in range(60)] + [(name(200), name(150)), (name(180), name(150))]
    got = near_dedup.classes(spark.createDataFrame(pairs, "node binary, hub binary")).collect()
    assert {bytes(r.node): bytes(r.root) for r in got} == {
        **{name(k): name(0) for k in range(1, 61)}, name(200): name(150), name(180): name(150)}


def test_word_weights_count_documents(documents):
    texts = ["rare common common", "common", "common other", None, ""]
    weights = near_dedup.WordWeights(documents(list(enumerate(texts))))
    assert len(weights.words) == 4 and sorted(words_of(" ".join(filter(None, texts))))[0] == "common"
    assert np.isclose(weights.weights.min(), np.log(6 / 3) + .1, atol=1e-5)


def test_word_weights_do_not_depend_on_partitions(documents, monkeypatch):
    monkeypatch.setattr(near_dedup, "RARE", 100)
    rnd = random.Random(2)
    fill = [" ".join(f"w{rnd.randrange(10**9)}" for _ in range(6000)) for _ in range(398)]
    texts = ["few", "two words", "two more"] + fill + ["four"] * 4
    one, many = (near_dedup.WordWeights(documents(list(enumerate(texts))).repartition(n)) for n in (1, 7))
    assert np.array_equal(one.words, many.words) and np.array_equal(one.weights, many.weights)
    of = lambda w, word: w.of(next(near_dedup.hashed_words(pa.array([word]))).hashes)[0]
    # Four of 405 documents are just below one in a hundred and weigh as much as any rarer word.
    assert of(one, "four") == of(one, "few") == of(one, "unseen") == np.float32(np.log(100) + .1)


def test_empty_table(documents):
    assert near_dedup.mark_near_duplicates(documents([])).count() == 0
    assert near_dedup.drop_near_duplicates(documents([])).count() == 0


def test_few_rows_are_read_in_few_partitions(spark):
    table = near_dedup.gathered(spark.range(5000).repartition(40))
    assert table.rdd.getNumPartitions() == 2
    assert sorted(r.id for r in table.collect()) == list(range(5000))


def test_rare_shingles_of_one_class_make_no_rows(spark):
    def text(node, root, hashes):
        return (node * 16, np.array(hashes, np.uint32).tobytes(), np.ones(len(hashes), np.float32).tobytes(), float(len(hashes)),
                root * 16)

    texts = [text(b"a", b"a", range(10)), text(b"b", b"a", range(10)), text(b"c", b"c", [2, *range(50, 59)]),
             text(b"d", b"d", range(90, 100))]
    shingles = spark.createDataFrame(texts, "node binary, hashes binary, weights binary, total double, root binary")
    for table in (shingles.coalesce(1), shingles.repartition(4)):
        found = near_dedup.rare_buckets(table).collect()
        assert sorted((bytes(r.node[:1]), r.bucket, r.before) for r in found) == [(b"a", 2, 2.), (b"b", 2, 2.), (b"c", 2, 0.)]
    assert near_dedup.rare_buckets(shingles.limit(0)).count() == 0
