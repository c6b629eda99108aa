"""Personal data: patterns against plain regular expressions, the tagger's gradient, and odd rows."""

import random
import re

import numpy as np
import pytest

from tidemark.llm.pii import (
    KINDS,
    Finder,
    best_apart,
    find_personal_data,
    fitted,
    loosened,
    passes_luhn,
    pattern_spans,
    redact,
)
from tidemark.llm.tagger import Tagger

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub(r"\D", "", m.group())
            good = {"email": True, "ip": all(int(p) <= 255 for p in m.group().split(".")) if kind == "ip" else True,
                    "card": 13 <= len(digits) <= 19 and passes_luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
            if good:
                found.append((KINDS.index(kind), *m.span()))
    return found


def data(rng):
    """Made-up personal data of a random kind."""
    d = lambda n: "".join(rng.choices("0123456789", k=n))
    card = d(15)
    card += next(c for c in "0123456789" if passes_luhn(card + c))
    return rng.choice([f"user{d(2)}@host{d(1)}.example.org", f"{rng.randrange(256)}.{rng.randrange(256)}.0.1",
                       " ".join(card[k:k + 4] for k in range(0, 16, 4)), card, f"+{d(2)} ({d(3)}) {d(3)}-{d(4)}"])


def test_patterns_equal_plain_regular_expressions():
    rng = random.Random(5)
    for _ in range(4000):
        parts = [data(rng) if rng.random() < 0.3 else rng.choice([*"a1.@+-_ %(", "é", "12", "@b.c", "a@b", " "])
                 for _ in range(rng.randint(0, 14))]
        text = "".join(parts)
        assert pattern_spans(text) == plain_spans(text), text
    assert pattern_spans("1" * 200_000 + "a" * 200_000 + "@") == []


def test_gradient_of_the_tagger():
    rng = np.random.default_rng(1)
    tagger = Tagger(2, hidden=3)
    tagger.weights = {k: v.astype(np.float64) for k, v in tagger.weights.items()}
    windows, gold = rng.integers(0, 130, (4, 6)), np.array([[0, 1, 2, 0, 3, 4]] * 4)

    def loss():
        scores, moves = tagger.emissions(windows).astype(float), tagger._moves().astype(float)
        total = scores[:, 0]
        for t in range(1, 6):
            total = np.log(np.exp(total[:, :, None] + moves).sum(1)) + scores[:, t]
        path = np.take_along_axis(scores, gold[..., None], 2).sum((1, 2)) + moves[gold[:, :-1], gold[:, 1:]].sum(1)
        return (np.log(np.exp(total).sum(1)) - path).mean()

    for name, gradient in tagger._gradients(windows, gold).items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        value = tagger.weights[name][at]
        tagger.weights[name][at] = value + 0.01
        up = loss()
        tagger.weights[name][at] = value - 0.01
        down = loss()
        tagger.weights[name][at] = value
        assert gradient[at] == pytest.approx((up - down) / 0.02, rel=0.05, abs=1e-3), name


def texts(rng, n):
    words = ["the", "order", "number", "is", "12", "from", "2024", "and", "call", "write to", "3.5", "at", "home"]
    return [" ".join(data(rng) if rng.random() < 0.1 else rng.choice(words) for _ in range(60)) for _ in range(n)]


def test_tagger_finds_held_out_spans_and_looser_ones():
    finder = Finder.fit(texts(random.Random(1), 400))
    held_out = texts(random.Random(2), 60)
    proposed = finder._proposals(held_out)
    spans = [(k, s) for k, t in enumerate(held_out) for s in pattern_spans(t) if s[0] != 2]
    found = {(k, kind, a) for k, p in enumerate(proposed) for (kind, a, _), _ in p}
    assert sum((k, s[0], s[1]) in found for k, s in spans) / len(spans) > 0.7
    loose = [t.replace("@", " @ ") for t in held_out]
    added = [s for _, more in finder.find(loose) for s in more]
    assert sum(s[0] == 0 for s in added) > 10


def test_looser_spellings_of_every_kind_are_found_with_the_fitted_limits():
    finder, rng, found = Finder.fit(texts(random.Random(1), 200)), random.Random(3), {k: [] for k in range(len(KINDS))}
    for _ in range(300):
        datum = data(rng)
        kind = pattern_spans(datum)[0][0]
        datum = loosened(kind, datum, rng)
        text = f"the order is from home and {datum} write to call at home"
        found[kind].append((kind, 27, 27 + len(datum)) in finder.find([text])[0][1])
    assert all(sum(hits) > 0.7 * len(hits) for hits in found.values()), {k: (sum(h), len(h)) for k, h in found.items()}


def test_proposals_are_checked_and_moved_to_the_edges():
    # Made-up numbers; the second one's last digit is wrong.
    assert fitted(2, "no 4111.1111.1111.1111 m", 4, 24) == (2, 3, 22)
    assert fitted(2, "no 4111.1111.1111.1112 m", 3, 22) is None
    assert fitted(0, "to jane.doe @ example.org.", 7, 25) == (0, 3, 25)


def test_best_apart_takes_the_highest_total():
    assert best_apart([((0, 0, 5), 3.0), ((0, 4, 9), 5.0), ((0, 9, 12), 1.0), ((0, 5, 9), 1.5)]) == [(0, 4, 9), (0, 9, 12)]


def test_odd_rows(spark):
    rows = [(1, "write to a.b@example.org or +49 (30) 123-4567", "x"), (1, None, None), (None, "", "z"),
            (2, "plain words " * 50_000 + "10.0.0.1", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, base string")
    found = [len(r.base) for r in find_personal_data(docs).collect()]
    assert found == [2, 0, 0, 1]
    clean = redact(docs)
    assert clean.columns == docs.columns
    texts = [r.text for r in clean.collect()]
    assert texts[:3] == ["write to [email] or [phone]", None, ""]
    assert texts[3].endswith("plain words [ip]")
    assert redact(docs.limit(0)).count() == 0
