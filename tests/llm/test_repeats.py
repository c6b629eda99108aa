"""Repeated strings against a count of every string of every text."""

import random
from collections import Counter

import pytest

from tidemark.llm import repeats
from tidemark.llm.repeats import remove_repeats


def plain(texts, length):
    """(remaining bytes, removed, runs) of each text."""
    counts = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if counts[t[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out.append((bytes(c for c, g in zip(t, gone, strict=True) if not g), sum(gone), runs))
    return out


@pytest.mark.parametrize("slice_bytes", [1 << 20, 512])
def test_removal_equals_a_plain_count(spark, monkeypatch, slice_bytes):
    monkeypatch.setattr(repeats, "SLICE", slice_bytes)
    rng = random.Random(slice_bytes)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 8)))
    text = lambda n: " ".join(word() for _ in range(n))
    passages = [text(rng.randint(20, 200)) for _ in range(12)]
    texts = [" ".join([text(rng.randint(0, 60)), rng.choice(passages)[rng.randint(0, 50):rng.randint(60, 900)],
                       text(rng.randint(0, 60)), rng.choice(passages)]) for _ in range(60)]
    texts += [texts[0], texts[0], "a" * 700, "ab" * 300, "", None, text(10), passages[1] * 2, "x" * 199, "y" * 200, "y" * 200]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as spans")
    found = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in remove_repeats(docs.repartition(3)).collect()}
    expected = plain([(t or "").encode() for t in texts], 200)
    assert [k for k in found if found[k] != expected[k]] == []
    assert len(found) == len(texts)
    # Almost every anchor counts as crowded here.
    again = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in remove_repeats(docs.repartition(3), crowd=1).collect()}
    assert again == found
    assert remove_repeats(docs.limit(0)).count() == 0


def test_strings_of_crowded_anchors_are_sent_once():
    shared = bytes(range(100, 110))
    regions = [(bytes([k]) + shared, b"%d" % k, 7) for k in range(50)]
    rows = list(repeats.string_rows(regions, 10))
    sent = [r for r in rows if r[1]]
    assert len(sent) == len({r[1] for r in sent}) == 51
    assert sorted(r[2:] for r in rows if not r[1]) == sorted((b"%d" % k, 8, 18) for k in range(50))
