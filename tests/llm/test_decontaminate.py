import hashlib
import random

import pytest

from wherewise.llm import decontaminate

from .conftest import words_of


def expected(rows, items):
    out = []
    for i, t in rows:
        words, hit, found = words_of(t), set(), set()
        for item, text in items:
            w = words_of(text)
            size = min(10, len(w))
            for a in range(len(w) - size + 1) if w else ():
                for b in range(len(words) - size + 1):
                    if words[b:b + size] == w[a:a + size]:
                        hit.update(range(b, b + size))
                        found.add(str("" if item is None else item))
        ids = ",".join(sorted(found))
        out.append((i, len(words), len(hit), len(found), hashlib.sha256(ids.encode()).hexdigest(), bool(hit)))
    return sorted(out, key=str)


@pytest.fixture
def case():
    rnd = random.Random(3)
    words = [f"w{i}" for i in range(8)] + ["É", "été", "X9"]
    text = lambda n: " ".join(rnd.choice(words) + rnd.choice(["", ",", ".\n"]) for _ in range(n))
    items = [(k, text(rnd.randint(1, 25) if k % 3 else rnd.randint(10, 30))) for k in range(12)]
    items += [(2, "w1 w2 once"), (None, "lonely w3 words"), (90, ""), (91, None), (92, "...")]
    rows = [(i, text(rnd.randint(0, 60))) for i in range(60)]
    rows += [(100 + k, f"{text(5)} {t} {text(4)} {(t or '').upper()}") for k, (_, t) in enumerate(items)]
    rows += [(5, None), (5, None), (None, ""), (7, items[0][1]), (7, items[0][1])]
    return rows, items


@pytest.mark.parametrize("block", [1_000_000, 40])
def test_equals_brute_force(spark, documents, case, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "BLOCK_WINDOWS", block)
    rows, items = case
    table = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.mark_leaks(documents(rows).repartition(3), table).drop("items")
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows, items)


def test_drop_keeps_clean_rows(spark, documents, case):
    rows, items = case
    items = [(k, t) for k, t in items if len(words_of(t)) >= 10]
    docs = documents(rows)
    kept = decontaminate.drop_leaks(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert kept.schema.fieldNames() == docs.schema.fieldNames()
    clean = [r[0] for r in expected(rows, items) if not r[5]]
    assert sorted(map(str, (r.doc_id for r in kept.collect()))) == sorted(map(str, clean))


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.mark_leaks(documents([]), none).count() == 0
    assert [r.n_hit for r in decontaminate.mark_leaks(documents([(1, "some words")]), none).collect()] == [0]
    assert decontaminate.drop_leaks(documents([(1, "some words")]), none).count() == 1
