"""Stupid-backoff scores against a plain count of n-grams. All texts are made up for the test."""

import random
from collections import Counter
from math import log

import pytest

from tidemark.llm.lm_scoring import score_documents


def plain_scores(texts, order):
    """The mean log score of each text, from counts of all the other texts."""
    words = [tuple((t or "").split()) for t in texts]
    own = [Counter(w[i:i + n] for n in range(1, order + 1) for i in range(len(w) - n + 1)) for w in words]
    counts = sum(own, Counter())
    scores = []
    for w, mine in zip(words, own, strict=True):
        def score(context, word):
            gram = (*context, word)
            others = counts[gram] - mine[gram]
            if not context:
                return max(others, 0.5) / max(sum(map(len, words)) - len(w), 1)
            return others / (counts[context] - mine[context]) if others else 0.4 * score(context[1:], word)
        total = sum(log(score(w[max(0, i + 1 - order):i], x)) for i, x in enumerate(w))
        scores.append(total / len(w) if w else None)
    return scores


@pytest.mark.parametrize("order, block", [(2, 1 << 23), (3, 200), (1, 1)])
def test_scores_equal_a_plain_count(spark, order, block):
    rng = random.Random(8)
    texts = [" ".join(rng.choices("abcdefghijk", k=rng.randint(1, 30))) for _ in range(40)] + ["x y", None, "", " \n"]
    texts += [texts[0], texts[0], "é b a"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").selectExpr("*", "1 as block", "2 as score")
    found = {r.doc_id: r for r in score_documents(docs.repartition(3), order, block).collect()}
    assert len(found) == len(texts)
    for k, expected in enumerate(plain_scores(texts, order)):
        assert found[k].score == (None if expected is None else pytest.approx(expected))
        assert found[k].n_words == len((texts[k] or "").split())


def test_tables_with_little_text(spark):
    docs = spark.createDataFrame([(None, "a a"), (None, None)], "doc_id int, text string")
    assert sorted(map(tuple, score_documents(docs).collect()), key=str) == [
        (None, 0, None), (None, 2, pytest.approx((log(0.5) + log(0.4 * 0.5)) / 2))]
    assert score_documents(docs.limit(0)).count() == 0
