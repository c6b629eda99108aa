"""Whitening against a plain eigen decomposition; all rows are made up for the test."""

import numpy as np
import pytest

from tidemark.llm.whitening import whiten


def whitened(spark, rows, **options):
    table = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>, component string").repartition(3)
    return sorted(whiten(table, **options).collect(), key=lambda r: (r.vec_id is None, r.vec_id or 0, r.component))


def test_components_equal_the_eigenvectors_of_the_covariance(spark):
    rng = np.random.default_rng(1)
    x = (rng.normal(size=(300, 5)) * [900, 400, 90, 20, 5] @ np.linalg.qr(rng.normal(size=(5, 5)))[0] + 100_000).astype(int)
    got = whitened(spark, [(i, row.tolist(), "") for i, row in enumerate(x)], components=4)
    apart = len(x) * x - x.sum(0)
    values, basis = np.linalg.eigh(apart.T / len(x) @ (apart / len(x)) / len(x))
    expected = apart / len(x) @ basis[:, :0:-1] / np.sqrt(values[:0:-1])
    found = np.array([r.whitened for r in got]).reshape(-1, 4)
    assert np.abs(found * np.sign(found[0]) - expected * np.sign(expected[0])).max() < 1e-8
    assert [r.deviation for r in got[::4]] == [sum(v * v for v in row) for row in apart.tolist()]
    assert np.allclose([r.explained for r in got[:4]], values[:0:-1] / values.sum(), rtol=1e-9)
    assert {r.n for r in got} == {300} and got[0].identity_error < 1e-9


def test_a_tiny_variance_beside_a_huge_one_keeps_its_digits(spark):
    rows = [(i, [10 ** 9 * (i % 2), (i // 2) % 2, i // 4], "") for i in range(8)]
    got = whitened(spark, rows, components=3)
    assert got[0].identity_error < 1e-6
    assert [r.explained for r in got[:3]] == pytest.approx([1, 1e-18, 1e-18], rel=1e-4)


def test_odd_rows(spark):
    rows = [(None, [1, 2], "a"), (1, [3], "b"), (1, [3], "b"), (2, None, None), (3, [4, None], ""), (4, [], "")]
    got = whitened(spark, rows)
    assert [(r.vec_id, r.component, r.n) for r in got] == [(1, 1, 3)] * 2 + [(1, 2, 3)] * 2 + [(None, 1, 3), (None, 2, 3)]
    # The three vectors lie on a line, so the second component has no variance.
    assert [r.whitened is None for r in got] == [False, False, True, True, False, True]
    assert all(r.whitened is None and r.deviation == 0 for r in whitened(spark, [(1, [5, 5], ""), (2, [5, 5], "")]))
    assert whitened(spark, []) == []


def test_deviations_beyond_64_bits_are_exact(spark):
    rows = [(i, [i * 10 ** 12], "") for i in range(3)]
    assert [int(r.deviation) for r in whitened(spark, rows)] == [9 * 10 ** 24, 0, 9 * 10 ** 24]
