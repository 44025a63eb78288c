import hashlib
from collections import defaultdict

from wherewise.llm import exact_dedup, key_filter

from .conftest import SMALL

TEXTS = ["Same text", "same TEXT", "SAME text", "É", "é", "", None, "once", "x" * 300_000, "X" * 300_000, " same text"]


def expected(rows):
    groups = defaultdict(list)
    for i, t in rows:
        groups[(t or "").translate(SMALL)].append(i)
    return sorted((i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest())
                  for t, g in groups.items() for i in g)


def test_marks_equal_brute_force(documents):
    rows = [(i * 7 % 1000, TEXTS[i] if i < len(TEXTS) else f"text {i % 400}") for i in range(1000)]
    got = exact_dedup.mark_duplicates(documents(rows).repartition(5))
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, got.collect())) == expected(rows)


def test_small_filter_only_adds_work(documents, monkeypatch):
    monkeypatch.setattr(key_filter, "MAX_BITS", 1 << 10)
    monkeypatch.setattr(key_filter, "SLICE_BITS", 1 << 8)
    rows = [(i, f"text {i % 900}") for i in range(1000)]
    assert sorted(map(tuple, exact_dedup.mark_duplicates(documents(rows)).collect())) == expected(rows)


def test_repeated_and_null_ids(documents):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b"), (2, "c")]
    got = sorted(map(tuple, exact_dedup.mark_duplicates(documents(rows)).select(
        "doc_id", "keep_id", "group_size", "kept").collect()), key=str)
    assert got == sorted([(1, 1, 3, True), (1, 1, 3, False), (None, 1, 3, False), (None, None, 2, True),
                          (None, None, 2, False), (2, 2, 1, True)], key=str)


def test_drop_keeps_whole_rows(documents):
    rows = [(i, TEXTS[i % len(TEXTS)]) for i in range(40)] + [(None, "null id")] * 2 + [(3, "q"), (3, "q")]
    docs = documents(rows)
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.schema.fieldNames() == docs.schema.fieldNames()
    best = {}
    for i, t in rows:
        key = (t or "").translate(SMALL)
        best[key] = max(best.get(key, -1), -1 if i is None else i)
    assert sorted(-1 if r.doc_id is None else r.doc_id for r in kept.collect()) == sorted(best.values())


def test_empty_table(documents):
    assert exact_dedup.mark_duplicates(documents([])).count() == 0
    assert exact_dedup.drop_duplicates(documents([])).count() == 0
