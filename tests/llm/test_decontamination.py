"""Benchmark items in documents against a comparison of every window with every item."""

import random
from collections import Counter

from tidemark.llm.decontamination import Benchmark, drop_contaminated, find_benchmark_items

WORDS = [f"w{k}" for k in range(400)]


def plain(doc, items, similarity=0.8):
    found, words = set(), doc.lower().split()
    for i, item in items:
        wanted = item.lower().split()
        n, w = len(wanted), min(5, len(wanted))
        bag = lambda x: Counter(tuple(x[k:k + w]) for k in range(len(x) - w + 1))
        for start in range(max(1, len(words) - n + 1)):
            a, b = bag(words[start:start + n]), bag(wanted)
            if a and (a & b).total() / (a | b).total() >= similarity:
                found.add(i)
    return found


def test_windows_equal_a_plain_comparison():
    rng = random.Random(4)
    items = [(k, " ".join(rng.choices(WORDS, k=rng.randint(3, 60)))) for k in range(40)]
    index, leaks = Benchmark(items, 0.8), 0
    for _ in range(150):
        part = rng.choice(items)[1].split()
        for _ in range(rng.randint(0, 2)):
            part[rng.randrange(len(part))] = rng.choice(WORDS)
        doc = " ".join([*rng.choices(WORDS, k=rng.randint(0, 80)), *part, *rng.choices(WORDS, k=rng.randint(0, 80))])
        expected = plain(doc, items)
        leaks += len(expected)
        assert {i for i, _ in index.matches(doc)} == expected
    assert leaks > 60


def test_odd_rows(spark):
    rng = random.Random(6)
    item = " ".join(rng.choices(WORDS, k=40))
    docs = spark.createDataFrame([(1, f"before it, {item.upper()} and after", 5), (2, None, 5), (2, "", None),
                                  (None, item, 1), (3, " ".join(rng.choices(WORDS, k=30_000)), 1)],
                                 "doc_id long, text string, similarity int")
    benchmark = spark.createDataFrame([(7, item), (7, item), (8, None), (9, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_benchmark_items(docs, benchmark).collect()} == {(1, 7), (None, 7)}
    kept = drop_contaminated(docs, benchmark)
    assert kept.schema == docs.schema
    assert sorted(r.doc_id for r in kept.collect()) == [2, 2, 3]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 5
