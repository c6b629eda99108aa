"""Fingerprints and groups of near duplicates against plain comparisons of all pairs."""

import numpy as np
import pytest
import xxhash

from tidemark.operators.components import connected_components
from tidemark.llm.simhash import keep_one_of_each, near_duplicates, near_forest, near_links, text_fingerprint


def roots(n, pairs):
    """Smallest reachable member of each of n nodes."""
    low = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            m = min(low[a], low[b])
            changed |= low[a] != m or low[b] != m
            low[a] = low[b] = m
    return low


def clustered(rng, n):
    """Made-up codes: random centres, each with copies that differ in a few bits."""
    centres = rng.integers(0, 2**64, n // 8, dtype=np.uint64)
    codes = rng.choice(centres, n)
    for _ in range(4):
        codes ^= np.where(rng.random(n) < 0.6, np.uint64(1) << rng.integers(0, 64, n, dtype=np.uint64), np.uint64(0))
    return np.unique(codes)


def near_pairs(codes, radius):
    apart = np.bitwise_count(codes[:, None] ^ codes[None, :])
    return [(a, b) for a, b in zip(*np.nonzero(apart <= radius), strict=True) if a < b]


def test_fingerprint_is_the_bitwise_majority():
    words = "a B c d e f".split()
    shingles = [" ".join(words[i:i + 4]).lower().encode() for i in range(3)]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    expected = sum(1 << k for k in range(64) if sum(h >> k & 1 for h in hashes) * 2 > 3)
    assert text_fingerprint(b"a B\tc\n d  e f", 4, 42) == expected
    assert text_fingerprint(b"A b", 4, 42) == xxhash.xxh64_intdigest(b"a b", 42)
    assert text_fingerprint(b" \n", 4, 42) == text_fingerprint(b"", 4, 42) == 0


@pytest.mark.parametrize("radius", [0, 3, 4])
def test_index_connects_what_all_pairs_connect(radius):
    codes = clustered(np.random.default_rng(radius), 1200)
    place = {int(c): i for i, c in enumerate(codes)}
    a, b = near_forest(codes, np.zeros(len(codes), np.int64), radius)
    found = [(place[int(x)], place[int(y)]) for x, y in zip(a, b, strict=True)]
    assert roots(len(codes), found) == roots(len(codes), near_pairs(codes, radius))
    assert len(found) < len(codes)


@pytest.mark.parametrize("crowd", [100_000, 3])
def test_dealing_loses_no_link(spark, crowd):
    codes = clustered(np.random.default_rng(7), 600)
    place = {int(c): i for i, c in enumerate(codes.view(np.int64))}
    df = spark.createDataFrame([(c,) for c in place], "code bigint")
    links = [(place[r.a], place[r.b]) for r in near_links(df, 4, crowd).collect()]
    assert roots(len(codes), links) == roots(len(codes), near_pairs(codes, 4))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 51), (7, 7), (None, 3)], "a long, b long")
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(1, 41), 0), 51: 50}


def test_odd_rows_and_keeping_one_of_each(spark):
    long = " ".join(f"w{i}" for i in range(3000))
    rows = [(5, long, "x"), (3, long.upper(), "y"), (3, long.upper(), "y"), (9, None, "z"), (8, "", None),
            (None, "only here stands this text", "q"), (4, "quite another text of some words", "r")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    found = sorted((r.doc_id or -1, r.component_id) for r in near_duplicates(docs).collect())
    assert found == [(-1, None), (3, 3), (3, 3), (4, 4), (5, 3), (8, 8), (9, 8)]
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or -1 for r in kept.collect()) == [-1, 3, 4, 8]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_component_stays_where_ids_repeat_or_are_null(spark):
    text = lambda word: " ".join(f"{word}{k}" for k in range(40))
    rows = [(1, text("a")), (2, text("a")), (2, text("b")), (2, text("c")), (None, text("d")), (None, text("d")),
            (None, text("e")), (None, text("b"))]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text[0]) for r in kept) == [(0, "d"), (0, "e"), (1, "a"), (2, "b"), (2, "c")]
