"""Text statistics against a plain count, and the verdict on made-up texts."""

import math
import random
import re
from collections import Counter

import pytest

from tidemark.llm.quality import judge_quality

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LABELS = "doc_id long, quality int"


def counted(text):
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) by a plain count."""
    text = text or ""
    words = WORDS.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORDS.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def test_statistics_equal_a_plain_count(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choice(["a", "b", "é", "😀", "#", " ", "  ", "\n", "\t", "\x0b", " ", "<", "a b a\n"])
                     for _ in range(rng.randint(0, 300))) for _ in range(150)]
    texts += [None, "", " \n ", "w " * 60_000, "a b a b a b", *texts[:5]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string") \
        .selectExpr("*", "'x' as _q", "'y' as score", "'z' as half")
    found = judge_quality(docs, spark.createDataFrame([], LABELS)).collect()
    assert len(found) == len(texts)
    for r in found:
        expected = counted(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, texts[r.doc_id]
        assert r.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
        # Without trusted documents, only the hard limits decide.
        assert r.kept != r.base_failed and (r._q, r.half, r.score, r.threshold) == ("x", "z", 0.0, None)
    assert judge_quality(docs.limit(0), spark.createDataFrame([], LABELS)).count() == 0


def made_up(rng, vocabulary):
    return " ".join(rng.choice(vocabulary) for _ in range(120))


def test_score_is_the_mean_log_ratio(spark):
    rng = random.Random(6)
    texts = [made_up(rng, [f"w{j}" for j in range(k % 4, k % 4 + 6)]) for k in range(12)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(k, 1) for k in range(6)] + [(5, 0), (None, 1), (99, 1)], LABELS)
    buckets = 1 << 14  # so many that these few n-grams don't share one

    def grams(text):
        words = text.split()
        return words + list(zip([None, *words], words, strict=False))
    raw, good = (Counter(g for t in part for g in grams(t)) for part in (texts, texts[:5]))

    def ratio(g):
        plain = (raw[g] + 1) / (raw.total() + buckets)
        return math.log((good[g] + buckets * plain) / (good.total() + buckets) / plain)
    for r in judge_quality(docs, labels, buckets=buckets).collect():
        of = grams(texts[r.doc_id])
        assert r.score == pytest.approx(sum(map(ratio, of)) / len(of), abs=1e-6)


def test_every_trusted_text_is_learned_from(spark):
    rng = random.Random(8)
    texts = [f"{rng.choice('abcd')} {rng.choice('efgh')}" for _ in range(21_000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    trusted = texts[:20_500]
    labels = spark.createDataFrame([(k, 1) for k in range(len(trusted))], LABELS)
    buckets = 1 << 14

    def grams(text):
        first, second = text.split()
        return [first, second, (None, first), (first, second)]
    raw, good = (Counter(g for t in part for g in grams(t)) for part in (texts, trusted))

    def ratio(g):
        plain = (raw[g] + 1) / (raw.total() + buckets)
        return math.log((good[g] + buckets * plain) / (good.total() + buckets) / plain)
    for text, score in judge_quality(docs, labels, buckets=buckets).select("text", "score").distinct().collect():
        assert score == pytest.approx(sum(map(ratio, grams(text))) / 4, abs=1e-9)


def test_unlabelled_clean_texts_stay_and_noise_goes(spark):
    # Two made-up languages, one of them rare, and noise; a few clean texts have a label.
    rng = random.Random(7)
    common, rare = ([f"{c}{k}" for k in range(150)] for c in "cr")
    rows = [(k, made_up(rng, common if k % 5 else rare), "clean") for k in range(400)]
    rows += [(k, made_up(rng, [f"{rng.random():.9f}" for _ in range(200)]), "noise") for k in range(400, 440)]
    docs = spark.createDataFrame(rows * 2, "doc_id long, text string, kind string")
    labels = spark.createDataFrame([(k, 1) for k in range(0, 400, 3)] + [(k, 0) for k in range(400, 410)], LABELS)
    kept = {(r.kind, r.kept): r["count"] for r in judge_quality(docs, labels).groupBy("kind", "kept").count().collect()}
    # A limit learned from 134 texts may cost a few others.
    assert kept.get(("noise", True), 0) == 0 and kept["clean", True] >= 0.98 * 800
