"""Whitening against eigenvectors from numpy and exact whole-number sums."""

import math
import os

import numpy as np
import pytest

from wherewise.llm import jobs
from wherewise.llm.whitening import orthogonal_columns, pivoted_cholesky, principal_components, whiten

SCHEMA = "vec_id long, embedding array<float>, n string, component string, x int"


@pytest.fixture
def vectors(spark):
    return lambda rows: spark.createDataFrame([(i, v, "a", "b", 1) for i, v in rows], SCHEMA)


def expected(rows, count=16):
    """Whole-number vectors by id, their count, sums, eigenvalues and eigenvectors."""
    good = [(i, tuple(math.floor(64 * float(np.float32(c))) + 1_000_000 for c in v)) for i, v in rows
            if v is not None and all(c is not None and math.isfinite(c) for c in v)]
    fit = sorted({x for _, x in good})
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    y = np.array([[(n * c - s) / n for c, s in zip(x, sums)] for x in fit])
    values, axes = np.linalg.eigh(y.T @ y / n)
    return good, n, sums, values[::-1][:count], axes[:, ::-1][:, :count], float(np.trace(y.T @ y / n))


def check(found, rows, count=16):
    good, n, sums, values, axes, trace = expected(rows, count)
    left = sorted((r["vec_id"], r["component"], r["deviation"], r["whitened"]) for r in found)
    assert len(left) == len(good) * len(values) and {r["n"] for r in found} == {n}
    signs = {}
    right = []
    for i, x in good:
        centred = np.array([(n * c - s) / n for c, s in zip(x, sums)])
        for k, w in enumerate(centred @ axes / np.sqrt(values)):
            right.append((i, k + 1, sum((n * c - s) ** 2 for c, s in zip(x, sums)), float(w)))
    for a, b in zip(left, sorted(right)):
        assert a[:3] == b[:3]
        if abs(b[3]) > 1e-6:
            assert signs.setdefault(a[1], a[3] * b[3] > 0) == (a[3] * b[3] > 0)
        assert abs(abs(a[3]) - abs(b[3])) < 1e-7
    for r in found:
        assert r["explained"] == pytest.approx(values[r["component"] - 1] / trace, rel=1e-9) and r["identity_error"] < 1e-9


def test_matches_eigenvectors_with_copies_and_bad_rows(vectors):
    random = np.random.default_rng(5)
    spread = np.array([9.0, 5.0, 3.0, 2.0, 1.0])
    rows = [(i, [float(c) for c in random.normal(size=5) * spread]) for i in range(200)]
    rows += [(1000 + i, rows[3][1]) for i in range(90)]
    odd = [(2000, None), (2001, [1.0, None, 2.0, 3.0, 4.0]), (2002, [1.0, float("nan"), 0.0, 0.0, 0.0]),
           (2003, [float("inf"), 0.0, 0.0, 0.0, 0.0])]
    check(whiten(vectors(rows + odd)).collect(), rows)
    check(whiten(vectors(rows), components=2).collect(), rows, 2)


def test_other_lengths_and_huge_entries_are_dropped(vectors):
    rows = [(i, [float(i % 7), float(i % 5)]) for i in range(40)]
    found = whiten(vectors(rows + [(100, [1.0]), (101, []), (102, [1e30, 0.0])])).collect()
    check(found, rows)


def test_no_spread_gives_no_components(vectors):
    assert whiten(vectors([])).collect() == []
    assert whiten(vectors([(1, None), (2, [None])])).collect() == []
    assert whiten(vectors([(1, [1.0, 2.0]), (2, [1.0, 2.0])])).collect() == []


def test_components_stop_at_the_rank(vectors):
    rows = [(i, [float(i), 2.0 * i, -float(i)]) for i in range(10)]
    found = whiten(vectors(rows)).collect()
    assert {r["component"] for r in found} == {1} and all(r["explained"] == pytest.approx(1.0) for r in found)


def test_large_sums_stay_exact(vectors):
    rows = [(i, [float(i * 2 ** 36), float(-i)]) for i in range(1, 9)]
    good, n, sums, *_ = expected(rows)
    found = {r["vec_id"]: int(r["deviation"]) for r in whiten(vectors(rows)).collect()}
    assert found == {i: sum((n * c - s) ** 2 for c, s in zip(x, sums)) for i, x in good}


def test_factor_and_rotations():
    random = np.random.default_rng(1)
    for size in (1, 2, 5, 16, 33):
        base = random.normal(size=(size, size + 3)) * np.logspace(0, -4, size)[:, None]
        a = base @ base.T
        factor = pivoted_cholesky(a)
        assert np.allclose(factor @ factor.T, a, rtol=1e-12, atol=1e-15)
        u = orthogonal_columns(factor)
        lengths = np.sqrt((u * u).sum(axis=0))
        assert np.allclose(u.T @ u / np.outer(lengths, lengths), np.eye(size), atol=1e-12)
        values, axes = principal_components(a)
        assert np.allclose(a @ axes, axes * values, atol=1e-13 * values[0])


def test_whole_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = [(r["vec_id"], r["embedding"]) for r in jobs.table(spark, folder, "embeddings").collect()]
    check(jobs.whitened_embeddings(spark, folder).collect(), rows)
