"""Whitened coordinates against numpy's eigenvectors of the whole covariance matrix."""

import numpy as np
import pytest

from sluice.llm.whitening import whiten


def covariance(x):
    """In exact whole numbers up to the last division."""
    x = x.astype(object)
    y = x * len(x) - x.sum(axis=0)
    return y, (y.T @ y / len(x) ** 3).astype(float)


def check(spark, rows, width, least=1e-9):
    got = whiten(spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, vector array<long>, n string").repartition(3)).collect()
    kept = [(i, v) for i, v in rows if v and len(v) == width and None not in v]
    x = np.array([v for _, v in kept])
    y, v = covariance(x)
    values, vectors = np.linalg.eigh(v)
    values, vectors = values[::-1], vectors[:, ::-1]
    rank = int((values > values[0] * 1e-12).sum())
    assert {r.component for r in got} == set(range(1, min(8, rank) + 1))
    assert {r.n for r in got} == {len(x)} and {r.identity_error < 1e-9 for r in got} == {True}
    assert sorted((r.vec_id or 0, int(r.deviation)) for r in got if r.component == 1) == sorted(
        (i or 0, d) for (i, _), d in zip(kept, (y ** 2).sum(axis=1)))
    at = {i: row for row, (i, _) in enumerate(kept)}
    for k in range(1, min(8, rank) + 1):
        mine = [r for r in got if r.component == k]
        assert mine[0].explained == pytest.approx(values[k - 1] / values.sum(), rel=1e-9)
        expected = y.astype(float) / len(x) @ vectors[:, k - 1] / values[k - 1] ** 0.5
        expected = np.array([expected[at[r.vec_id]] for r in mine])
        found = np.array([r.whitened for r in mine])
        assert min(np.abs(found - expected).max(), np.abs(found + expected).max()) < least


def test_coordinates_equal_eigenvectors(spark):
    rng = np.random.default_rng(5)
    x = np.floor(rng.standard_normal((300, 20)) @ np.diag(1.3 ** np.arange(20)) * 50).astype(int) + 100_000
    rows = [(i, v) for i, v in enumerate(x.tolist())] + [(3, x[3].tolist())]
    rows += [(900, None), (901, []), (902, [None] + [1] * 19), (903, [5, 6]), (904, [None])]
    check(spark, rows, 20)


def test_rows_of_low_rank_and_few_entries(spark):
    rng = np.random.default_rng(6)
    x = rng.integers(-9, 9, (50, 3)) @ rng.integers(-9, 9, (3, 12))
    check(spark, list(enumerate(x.tolist())), 12)
    check(spark, list(enumerate(rng.integers(0, 1000, (40, 2)).tolist())), 2)
    check(spark, [(0, [1 << 39, 0]), (1, [0, 5]), (2, [-7, 1 << 38])], 2)


def test_equal_variances_are_all_found(spark):
    corners = [[(i >> b & 1) * 10 for b in range(10)] for i in range(1024)]
    got = whiten(spark.createDataFrame(list(enumerate(corners)), "vec_id long, vector array<long>")).where("vec_id = 0").collect()
    assert sorted(r.component for r in got) == list(range(1, 9))
    assert all(r.explained == pytest.approx(0.1) and r.identity_error < 1e-9 for r in got)


def test_nothing_to_whiten(spark):
    frame = lambda rows: spark.createDataFrame(rows, "vec_id long, vector array<long>")
    assert whiten(frame([])).count() == whiten(frame([(1, None)])).count() == whiten(frame([(1, [2, 3])] * 4)).count() == 0
