"""The prefix tree against plain counting of all beginnings; all turns are made up for the test."""

import random
from collections import defaultdict
from hashlib import sha256

import pyarrow as pa
import pytest

from tidemark.llm import prefix_trie


def counted(talks):
    """The nodes of {id: [(role, text), ...]} by listing every beginning."""
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for start in members:
        if start:
            children[start[:-1]].append(start)
    leaves, saved, rows = {}, {}, []
    for start in sorted(members, key=len, reverse=True):
        below, ids = children[start], members[start]
        leaves[start] = sum(leaves[c] for c in below) or 1
        saved[start] = sum(saved[c] for c in below) + (len(ids) - 1) * (len(start[-1][1].split()) if start else 0)
        ends = ",".join(str(c) for c in sorted(ids) if len(talks[c]) == len(start))
        rows.append((min(ids), len(start), min(members[start[:-1]]) if start else None, len(ids), len(below),
                     leaves[start], saved[start], sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def random_talks(seed, n):
    rng = random.Random(seed)
    texts = ["", "yes", "yes it is", "no no"]
    return {c: [("user", rng.choice(texts)) for _ in range(rng.choice([0, 1, 2, 3, 9]))] for c in range(n)}


def found(spark, talks):
    rows = [(c, t, role, text, "") for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, depth string").repartition(3)
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id bigint")
    return sorted(map(tuple, prefix_trie.conversation_prefixes(table, ids).collect()), key=str)


def test_nodes_equal_counted_beginnings(spark):
    talks = random_talks(1, 300)
    talks[500] = [("user", str(k)) for k in range(2000)]  # a long conversation that leaves the others at once
    talks[501] = talks[500][:1500]
    assert found(spark, talks) == counted(talks)


@pytest.mark.parametrize("held", [0, 5, 60])
def test_forests_merge_across_any_boundaries(monkeypatch, held):
    monkeypatch.setattr(prefix_trie, "HELD", held)
    talks = random_talks(held, 200)

    def path(turns):
        return bytes(16) + b"".join(sha256(text.encode()).digest()[:16] for _, text in turns)
    rows = sorted(({"path": path(t), "words": [len(text.split()) for _, text in t], "goes_on": False, "conv_id": c}
                   for c, t in talks.items()), key=lambda r: (r["path"], r["conv_id"]))
    out = pa.Table.from_batches(list(prefix_trie.range_forests(iter(pa.Table.from_pylist(rows).to_batches(7))))).to_pylist()
    spines = sorted((r for r in out if r["path"] is not None), key=lambda r: r["path"])
    merged = [r for b in prefix_trie.merge_forests(iter(pa.Table.from_pylist(spines).to_batches())) for r in b.to_pylist()]
    low = {r["id"]: r["low"] for r in merged}
    nodes = merged + [r for r in out if r["path"] is None]
    assert sorted(((r["low"], r["depth"], r["parent_low"] if r["parent_id"] is None else low[r["parent_id"]], r["n_convs"],
                    r["n_children"], r["n_leaves"], r["saved_tokens"], r["ends"]) for r in nodes), key=str) == counted(talks)


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, 1, "user", "a b"), (2, 0, "", ""), (2, 3, "user", "a b"), (None, 0, "user", "x"),
            (3, 1, "user", "a b"), (3, 1, "user", "a b")]
    table = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    got = sorted(map(tuple, prefix_trie.conversation_prefixes(table).collect()), key=str)
    assert got == counted({1: [("", ""), ("user", "a b")], 2: [("", ""), ("user", "a b")], 3: [("user", "a b")] * 2})
    assert prefix_trie.conversation_prefixes(table.limit(0)).collect() == []
