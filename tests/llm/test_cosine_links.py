"""Similar vectors against all pairs; all rows are made up for the test."""

import numpy as np
import pytest

from tidemark.llm.cosine_links import near_duplicate_vectors


def found(spark, rows, **options):
    table = spark.createDataFrame(rows, "vec_id bigint, vector array<float>, copies string")
    return sorted(map(tuple, near_duplicate_vectors(table, **options).collect()), key=str)


def all_pairs(x, cosine):
    """(id, links, lowest id reached, kept) from the full matrix of cosines."""
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    linked = (unit @ unit.T >= cosine) & ~np.eye(len(x), dtype=bool)
    low = np.arange(len(x))
    while True:
        new = np.minimum(low, np.where(linked, low, len(x)).min(1))
        if (new == low).all():
            return sorted(((i, int(linked[i].sum()), int(low[i]), low[i] == i) for i in range(len(x))), key=str)
        low = new


@pytest.mark.parametrize("block", [None, 70])
def test_links_equal_all_pairs(spark, block):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(25, 40))
    x = (centres[rng.integers(0, 25, 400)] + rng.normal(size=(400, 40)) * rng.choice([.05, .3, .5], (400, 1))).astype("f4")
    x[100:200] = x[50]  # copies
    x[200:320] = x[0] + rng.normal(size=(120, 40)).astype("f4") * .1  # a dense group
    assert found(spark, list(zip(range(400), x.tolist(), [""] * 400)), block=block) == all_pairs(x.astype(float), 0.9)


def test_a_cosine_at_the_threshold_links(spark):
    rows = [(1, [1, 0, 0, 0, 0, 0]), (2, [9, 4, 1, 1, 1, 0]), (3, [8.99, 4, 1, 1, 1, 0])]
    assert found(spark, [(i, [float(c) for c in v], "") for i, v in rows]) == [(1, 1, 1, True), (2, 2, 1, False), (3, 1, 1, False)]


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None, ""), (2, [0.0, 0.0], ""), (3, [nan, 1.0], ""), (4, [inf, 1.0], ""), (5, [None, 1.0], ""), (6, [], ""),
            (7, [1e-38, 0.0], ""), (7, [1e38], ""), (None, [2.0, 0.0, 0.0], ""), (None, None, ""), (8, [-1.0], "")]
    alone = [(i, 0, i, True) for i in (1, 2, 3, 4, 5, 6, 8)]
    assert found(spark, rows) == sorted([*alone, (7, 2, 7, True), (7, 2, 7, True), (None, 2, 7, False), (None, 0, None, True)], key=str)
    assert found(spark, []) == []
