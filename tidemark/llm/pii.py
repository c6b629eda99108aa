"""Personal data in texts: exact patterns, and a trained tagger for looser spellings.

Patterns find well-formed email addresses, IP addresses, card numbers and phone
numbers. A character tagger trained on such spans, part of them rewritten more
loosely, adds spans that the patterns miss. It reads overlapping windows. What
it proposes is moved to the edges of the datum, must have the right digits or
signs, and must reach its kind's limit, which held-out texts set. From what all
windows of a text propose, the set of spans without overlaps and with the
highest total score is chosen. Pattern spans always stay, and a tagger span
that touches one is left out.

Places count code points, ends are exclusive. Null and empty texts have no
spans. Very long texts are read whole, a bounded number of windows at a time.
Repeated rows give equal results.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_right
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrow import add_columns, utf8_texts
from tidemark.llm.tagger import Tagger, char_classes

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # kind, start, end

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match ends where its last run of digits ends, so none starts inside a run.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

WINDOW = 96
BATCH = 2048
# The share of right spans that each kind's limit keeps up on held-out texts.
PRECISION = 0.95


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [2 * int(d) if k % 2 else int(d) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Well-formed spans, leftmost first within each kind; matches that fail a check are dropped."""
    spans, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            last = found.end()
            spans.append((0, start, last))
        at = text.find("@", max(at + 1, last))
    spans += [(1, *m.span()) for m in ADDRESS.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.group().split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(d := _digits(m.group())) <= 19 and passes_luhn(d):
            spans.append((2, *m.span()))
    spans += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m.group())) <= 15]
    return spans


def loosened(kind: int, text: str, rng: random.Random) -> str:
    """The same datum as people also write it, which the patterns don't match."""
    if kind == 0:
        return text.replace("@", rng.choice([" @ ", "@ ", " @"]))
    if kind == 1:
        return text.replace(".", rng.choice([" . ", ". ", "[.]"]))
    if kind == 2:
        digits = _digits(text)
        return rng.choice([".", "  ", "/"]).join(digits[k:k + 4] for k in range(0, len(digits), 4))
    return rng.choice(["00", "(+)", "+ "]) + text[1:]


def training_windows(texts: Iterable[str], length: int = 64, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Windows around digits and at signs with the tags of their spans, half of these loosened."""
    rng, windows, tags = random.Random(seed), [], []
    for text in texts:
        spans = sorted(pattern_spans(text), key=lambda s: (s[1], s[0]))
        pieces, labels, at = [], [], 0
        for kind, start, end in spans:
            if start < at:
                continue
            datum = text[start:end] if rng.random() < 0.5 else loosened(kind, text[start:end], rng)
            pieces += [text[at:start], datum]
            labels += [np.zeros(start - at, np.int64), np.r_[2 * kind + 1, np.full(len(datum) - 1, 2 * kind + 2)]]
            at = end
        text, label = "".join([*pieces, text[at:]]), np.concatenate([*labels, np.zeros(len(text) - at, np.int64)])
        marks, at = [m.start() for m in re.finditer("[0-9@]", text)], -length
        for mark in marks:
            if mark - at >= length // 2:
                at = mark
                first = max(0, mark - rng.randrange(length))
                windows.append(_classes(text[first:first + length], length))
                tags.append(np.pad(label[first:first + length], (0, length - len(label[first:first + length]))).astype(np.int8))
    return np.array(windows, np.uint8).reshape(-1, length), np.array(tags, np.int8).reshape(-1, length)


def _classes(text: str, length: int) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return char_classes(np.pad(codes, (0, max(0, length - len(codes))))).astype(np.uint8)


def _runs(tags: np.ndarray, margin: np.ndarray) -> Iterable[tuple[int, int, int, int, float]]:
    """(window, kind, start, end, score) of every tagged span."""
    first = (tags > 0) & ((tags % 2 == 1) | (np.pad(tags, ((0, 0), (1, 0)))[:, :-1] == 0))
    for row, start in zip(*np.nonzero(first), strict=True):
        end, kind = start + 1, (tags[row, start] - 1) // 2
        while end < tags.shape[1] and tags[row, end] == 2 * kind + 2:
            end += 1
        yield int(row), int(kind), int(start), int(end), float(margin[row, start:end].mean())


def fitted(kind: int, text: str, start: int, end: int) -> Span | None:
    """A proposed span moved to the edges of its datum, or None if that can't be of the kind."""
    if kind == 0:
        at = text.find("@", start, end)
        if at < 0:
            return None
        first = at - 1 if text[at - 1:at] == " " else at
        start = first
        while start > max(0, at - WINDOW) and text[start - 1] in LOCAL:
            start -= 1
        found = re.compile(" ?" + DOMAIN.pattern[1:]).match(text, at + 1)
        return (kind, start, found.end()) if found and start < first else None
    while start < end and text[start] not in "(+0123456789":
        start += 1
    while end > start and not "0" <= text[end - 1] <= "9":
        end -= 1
    # Longer runs of digits than a window are no datum.
    for _ in range(WINDOW):
        start -= start < end and "0" <= text[start] <= "9" and "0" <= text[start - 1:start] <= "9"
        end += start < end and "0" <= text[end:end + 1] <= "9"
    digits = _digits(text[start:end])
    if kind == 1:
        numbers = re.findall("[0-9]+", text[start:end])
        good = len(numbers) == 4 and all(len(n) <= 3 and int(n) <= 255 for n in numbers)
    elif kind == 2:
        good = 13 <= len(digits) <= 19 and passes_luhn(digits)
    else:
        good = 9 <= len(digits.removeprefix("00")) <= 15
    return (kind, start, end) if good else None


def lowest_limit(scored: list[tuple[float, bool]]) -> float:
    """The lowest score from which on a share of ``PRECISION`` is right.

    It is 0 if that holds for all spans, and infinite if for none.
    """
    limit, right = float("inf"), 0
    for n, (score, good) in enumerate(sorted(scored, key=lambda x: (-x[0], x[1])), 1):
        right += good
        if right >= PRECISION * n:
            limit = score if n < len(scored) else 0.0
    return limit


def best_apart(found: Iterable[tuple[Span, float]]) -> list[Span]:
    """The spans without overlaps whose scores add up to the most."""
    found = sorted(found, key=lambda x: x[0][2])
    ends, totals, choice = [s[2] for s, _ in found], [0.0], []
    for k, ((_, start, _), score) in enumerate(found):
        before = bisect_right(ends, start, 0, k)
        take = totals[before] + score > totals[-1]
        choice.append((take, before))
        totals.append(totals[before] + score if take else totals[-1])
    chosen, k = [], len(found)
    while k:
        take, before = choice[k - 1]
        if take:
            chosen.append(found[k - 1][0])
        k = before if take else k - 1
    return chosen[::-1]


class Finder:
    """Finds the spans of texts with the patterns and a trained tagger."""

    def __init__(self, tagger: Tagger | None, limits: list[float]):
        self.tagger, self.limits = tagger, limits

    @classmethod
    def fit(cls, texts: list[str], steps: int = 300) -> Finder:
        """Train on the texts' own pattern spans; without any, only the patterns are used.

        Every fourth text is held out. Its data, loosened in several ways, set
        the limit of each kind; a kind that they don't have is left to the patterns.
        """
        windows, gold = training_windows(t for k, t in enumerate(texts) if k % 4)
        if not gold.any():
            return cls(None, [])
        tagger, scored = Tagger(len(KINDS)).fit(windows, gold, steps), [[] for _ in KINDS]
        for seed in range(1, 4):
            windows, gold = training_windows(texts[::4], WINDOW, seed)
            right = {x[:4] for x in _runs(gold, np.zeros(gold.shape))}
            for at in range(0, len(windows), 512):
                for row, kind, start, end, score in _runs(*tagger.decode(windows[at:at + 512])):
                    # Classes of ASCII characters are their codes, so the window can be read as text.
                    span = fitted(kind, windows[at + row].tobytes().decode("latin-1"), start, end)
                    if span and start > 0 and end < WINDOW:
                        scored[kind].append((score, (at + row, *span) in right))
        return cls(tagger, [lowest_limit(s) for s in scored])

    def _proposals(self, texts: list[str]) -> list[list[tuple[Span, float]]]:
        """What the tagger finds in overlapping windows.

        Every kind has a digit or an at sign, so windows without one are passed over.
        """
        found, windows, places = [[] for _ in texts], [], []

        def flush() -> None:
            if not windows:
                return
            for row, kind, start, end, score in _runs(*self.tagger.decode(np.array(windows))):
                text, first = places[row]
                # A span that a window cuts off is whole in one of its neighbours.
                cut = first and start == 0 or end == WINDOW and first + WINDOW < len(texts[text])
                if score >= self.limits[kind] and not cut:
                    span = fitted(kind, texts[text], first + start, min(first + end, len(texts[text])))
                    if span:
                        found[text].append((span, score * (span[2] - span[1])))
            windows.clear()
            places.clear()

        for k, text in enumerate(texts):
            last = -1
            for mark in re.finditer("[0-9@]", text):
                part = mark.start() // (WINDOW // 2)
                for n in range(max(last + 1, part - 1), part + 1):
                    windows.append(_classes(text[n * WINDOW // 2:n * WINDOW // 2 + WINDOW], WINDOW))
                    places.append((k, n * WINDOW // 2))
                last = part
                if len(windows) >= BATCH:
                    flush()
        flush()
        return found

    def find(self, texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
        """For each text the pattern spans, and the spans that the tagger adds."""
        results, more = [], self._proposals(texts) if self.tagger else [[] for _ in texts]
        for text, proposed in zip(texts, more, strict=True):
            base = sorted(pattern_spans(text))
            taken = np.zeros(0, np.int64)
            if proposed and base:
                taken = np.unique(np.concatenate([np.arange(a, b) for _, a, b in base]))
            free = [p for p in proposed if np.searchsorted(taken, p[0][1]) == np.searchsorted(taken, p[0][2])]
            results.append((base, sorted(best_apart(free))))
        return results


def fit_finder(docs: DataFrame, sample_docs: int = 500, sample_chars: int = 10_000) -> Finder:
    """Train on the first ``sample_chars`` characters of about ``sample_docs`` texts.

    Only texts with a digit next to another sign of personal data are of use; of
    these the ones with the lowest hashes are taken, so that the sample is stable.
    """
    useful = docs.where(F.col("text").rlike(r"@|\+[0-9]|[0-9][ .-][0-9]")).select(F.xxhash64("text").alias("h"), "text")
    # Hashes are chosen first: only they, not texts, come from every task.
    chosen = useful.select("h").distinct().orderBy("h").limit(sample_docs)
    rows = useful.join(F.broadcast(chosen), "h").dropDuplicates(["h"]) \
        .orderBy("h").select(F.substring("text", 1, sample_chars))
    return Finder.fit([r[0] for r in rows.collect()])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``base`` and ``added``: arrays of spans (kind, start, end) by kind, then start."""
    finder = docs.sparkSession.sparkContext.broadcast(fit_finder(docs))
    kind = "array<struct<kind:string,start:int,end:int>>"

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        found = finder.value.find([t.decode("utf-8", "replace") for t in utf8_texts(batch)])
        item = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return [pa.array([[{"kind": KINDS[k], "start": a, "end": b} for k, a, b in row[side]] for row in found], item)
                for side in (0, 1)]
    return add_columns(docs, f"base {kind}, added {kind}", compute)


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind in brackets."""
    finder = docs.sparkSession.sparkContext.broadcast(fit_finder(docs))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = [None if t is None else t.decode("utf-8", "replace")
                 for t in batch.column("text").cast(pa.binary()).to_pylist()]
        clean = []
        for text, (base, added) in zip(texts, finder.value.find([t or "" for t in texts]), strict=True):
            out, at = [], 0
            for kind, start, end in sorted(base + added, key=lambda s: (s[1], -s[2])):
                if start >= at:
                    out += [text[at:start], f"[{KINDS[kind]}]"]
                at = max(at, end)
            clean.append(None if text is None else "".join(out) + text[at:])
        return [pa.array(clean, pa.string())]
    return add_columns(docs, "text string", compute).select(*docs.columns)
