"""Language identification with interpolated Kneser-Ney character models.

Texts are folded to lower-case letters with one blank between words. Each
language has a model of character n-grams; the n-grams of all languages lie in
one sorted hash array per order, with a column of log probabilities for each
language, so that a single binary search serves them all. The language with the
lowest cross-entropy per character wins. A text that its best model predicts
worse than nearly all of that model's own training texts is marked as rejected.

Null texts, empty ones and those without a letter are ``und``, with score 0.
Repeated rows are judged alike. Without any labelled text every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.arrow import add_columns, utf8_texts

UNDETERMINED = "und"
ORDER = 4
DISCOUNT = 0.75
SLICE_CHARS = 1 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)
LETTERS = np.array([chr(c).isalpha() for c in range(0x110000)])


def folded(texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts, blank before, between and after words; and each one's text."""
    lowered = [f" {t.lower()} " for t in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(lowered)), np.fromiter(map(len, lowered), np.int64, len(lowered)))
    codes = np.where(LETTERS[codes], codes, 0)
    keep = np.r_[True, (codes[1:] != 0) | (codes[:-1] != 0) | (owner[1:] != owner[:-1])]
    return codes[keep].astype(np.uint64), owner[keep]


def ngram_hashes(codes: np.ndarray, order: int = ORDER) -> list[np.ndarray]:
    """For k = 0 to ``order``: a hash of the k characters that end at each place."""
    hashes = [np.zeros(len(codes), np.uint64)]
    for _ in range(order):
        hashes.append((np.r_[np.uint64(0), hashes[-1][:-1]] + np.uint64(1)) * MIX + codes + np.uint64(1))
        hashes[-1] ^= hashes[-1] >> np.uint64(29)
    return hashes


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class LanguageModel:
    """Sorted n-gram hashes per order, with log probabilities and back-off weights by language."""

    languages: list[str]
    grams: list[np.ndarray]
    probabilities: list[np.ndarray]
    contexts: list[np.ndarray]
    weights: list[np.ndarray]
    limits: np.ndarray

    @classmethod
    def fit(cls, texts: dict[str, list[str]], accepted: float = 0.99) -> LanguageModel:
        """Models of the languages' texts; ``accepted`` is the share of such texts that isn't rejected.

        Every fifth text of a language is kept out of its model and sets the limit,
        unless it has fewer than five.
        """
        names = sorted(texts)
        held_out = {name: t[::5] if len(t) > 4 else t for name, t in texts.items()}
        texts = {name: [s for k, s in enumerate(t) if k % 5 or len(t) < 5] for name, t in texts.items()}
        tables = [[] for _ in range(ORDER + 1)]
        for name in names:
            hashes = ngram_hashes(folded(texts[name])[0])
            counts = None
            for k in range(ORDER, 0, -1):
                before = np.r_[np.uint64(0), hashes[k - 1][:-1]]
                keys, first, raw = np.unique(hashes[k], return_index=True, return_counts=True)
                if counts is not None:  # lower orders count the characters seen before an n-gram
                    raw = np.zeros(len(keys), np.int64)
                    np.add.at(raw, np.searchsorted(keys, counts), 1)
                    raw = np.maximum(raw, 1)
                counts = hashes[k - 1][first]
                tables[k].append((keys, before[first], hashes[k - 1][first], raw))
        floor = np.log(1 / max(2, len({c for t in texts.values() for s in t for c in s})))
        model = cls(names, [np.zeros(1, np.uint64)], [np.full((1, len(names)), floor)], [], [], np.zeros(0))
        if names:
            own = []
            for k in range(1, ORDER + 1):
                model._add_order(tables[k])
            for i, name in enumerate(names):
                entropy, _ = model.cross_entropy(held_out[name])
                own.append(np.quantile(entropy[:, i], accepted))
            model.limits = np.array(own)
        return model

    def _add_order(self, tables: list[tuple]) -> None:
        keys, first = np.unique(np.concatenate([t[0] for t in tables]), return_index=True)
        before = np.concatenate([t[1] for t in tables])[first]
        shorter = np.concatenate([t[2] for t in tables])[first]
        contexts = np.unique(before)
        weights, seen = np.ones((len(contexts), len(tables))), np.zeros((len(keys), len(tables)))
        for i, (own, own_before, _, counts) in enumerate(tables):
            at = np.searchsorted(contexts, own_before)
            total = np.bincount(at, counts, len(contexts))
            kinds = np.bincount(at, minlength=len(contexts))
            weights[:, i] = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1)
            seen[np.searchsorted(keys, own), i] = (counts - DISCOUNT) / total[at]
        lower = np.exp(self.probabilities[-1][_find(self.grams[-1], shorter)[0]])
        self.grams.append(keys)
        self.contexts.append(contexts)
        self.weights.append(np.log(weights))
        self.probabilities.append(np.log(seen + weights[np.searchsorted(contexts, before)] * lower))

    def _log_probabilities(self, hashes: list[np.ndarray]) -> np.ndarray:
        """One row a character, one column a language; shorter n-grams serve where longer ones are unknown."""
        out = np.zeros((len(hashes[0]), len(self.languages)))
        left = np.arange(len(hashes[0]))
        for k in range(ORDER, -1, -1):
            at, known = _find(self.grams[k], hashes[k][left])
            out[left[known]] += self.probabilities[k][at[known]]
            left = left[~known]
            if not len(left):
                break
            before = np.where(left > 0, hashes[k - 1][left - 1], 0).astype(np.uint64)
            at, known = _find(self.contexts[k - 1], before)
            out[left[known]] += self.weights[k - 1][at[known]]
        return out

    def cross_entropy(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Nats per character of each text under each language, and its number of letters."""
        total, letters = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), np.int64)
        size = np.zeros(len(texts), np.int64)
        pieces = [(k, t[a:a + SLICE_CHARS]) for k, t in enumerate(texts) for a in range(0, len(t), SLICE_CHARS)]
        at = 0
        while at < len(pieces):
            end, chars = at, 0
            while end < len(pieces) and (end == at or chars + len(pieces[end][1]) <= SLICE_CHARS):
                chars += len(pieces[end][1])
                end += 1
            codes, owner = folded(t for _, t in pieces[at:end])
            found = self._log_probabilities(ngram_hashes(codes))
            start = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            texts_at = np.array([k for k, _ in pieces[at:end]])
            np.add.at(total, texts_at, np.add.reduceat(found, start))
            np.add.at(letters, texts_at, np.add.reduceat((codes != 0).astype(np.int64), start))
            np.add.at(size, texts_at, np.diff(np.r_[start, len(owner)]))
            at = end
        return -total / np.maximum(size, 1)[:, None], letters

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The language, a score from 0 to 1 and whether the best model rejects each text."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
        entropy, letters = self.cross_entropy(texts)
        best = entropy.argmin(1)
        lowest = entropy[np.arange(len(texts)), best]
        # The posterior under equal priors, as if the text had at most 50 characters.
        score = 1 / np.exp(np.minimum(letters, 50)[:, None] * (lowest[:, None] - entropy)).sum(1)
        none = letters == 0
        names = [UNDETERMINED if n else self.languages[b] for n, b in zip(none, best, strict=True)]
        return names, np.where(none, 0, score), none | (lowest > self.limits[best])


def training_texts(labelled: DataFrame, most: int, most_chars: int) -> dict[str, list[str]]:
    """At most ``most`` whole texts (doc_id, text, lang) a language, chosen by hash.

    No text is added to those of a language once they have ``most_chars`` characters.
    """
    labelled = labelled.where("lang is not null and text is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    before = F.sum("chars").over(order.rowsBetween(Window.unboundedPreceding, -1))
    chosen = (labelled.select("doc_id", "lang", F.length("text").alias("chars"))
              .withColumn("n", F.row_number().over(order)).where(F.col("n") <= most)
              .withColumn("before", before).where(F.coalesce("before", F.lit(0)) < most_chars).select("doc_id").distinct())
    # Ids alone are sent: at most ``most`` for each of the languages in use.
    rows = labelled.join(F.broadcast(chosen), "doc_id", "left_semi").select("lang", "text")
    texts: dict[str, list[str]] = {}
    for row in rows.toLocalIterator():
        texts.setdefault(row.lang, []).append(row.text)
    return texts


def identify_languages(docs: DataFrame, labelled: DataFrame, *, train_docs: int = 500,
                       train_chars: int = 1_000_000) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``rejected``, learned from ``labelled``.

    The models are fitted on a bounded sample of whole texts: at most ``train_docs``
    for each language, and none beyond ``train_chars`` characters in all. Whole texts
    are judged, however long. The score is the posterior of the language under equal
    priors, as if the text had at most 50 letters. Of languages that fit equally well
    the first by name is taken. An empty table gives an empty result, and without
    labelled texts every language is ``und``. Input columns with the names of the new
    ones are replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(
        LanguageModel.fit(training_texts(labelled, train_docs, train_chars)))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        names, score, rejected = model.value.predict([t.decode("utf-8", "replace") for t in utf8_texts(batch)])
        return [pa.array(names, pa.string()), pa.array(score), pa.array(rejected)]
    return add_columns(docs, "lang_pred string, score double, rejected boolean", compute)
