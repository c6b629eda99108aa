"""Stupid-backoff language-model scores of documents, computed relationally.

The n-gram counts of the corpus are a table partitioned by hash, to which the
n-grams of the documents are joined. A document's own n-grams are taken off the
counts, so a text isn't predicted from itself. A word after its context has the
relative frequency that the rest of the corpus gives it. Where the rest doesn't
know the n-gram, the context loses its first word and the score is multiplied by
the back-off factor. A word that the rest doesn't know counts as half a word.

Most n-grams occur in one document only, so a row for each would be far larger
than the texts. Documents are dealt into blocks of a few megabytes, and a block
sends its different n-grams packed: sorted hashes, cut into ranges, with their
numbers. The task of a range adds up what all blocks sent and answers each with
the totals, in the same order. So a word that all texts share is one entry a block.

Null and empty texts have no words and a null score. Very long texts are whole in
one block. Repeated rows are separate texts, each known to the others; rows equal
in id and text are scored in one task. An empty table gives an empty result.
Other columns are left out.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrow import utf8_texts
from tidemark.operators.components import stored
from tidemark.storage import run_dir

BACK_OFF = 0.4
BLOCK = 1 << 23


def packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers by place of their bytes; equal high bytes then shrink when rows are compressed."""
    return numbers.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()


def n_grams(texts: list[bytes], order: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The text of each word, and for 1 to ``order`` words the hash of the n-gram that ends there.

    Where a text has fewer words up to there, the hash is that of its shorter n-gram.
    """
    words = [t.split() for t in texts]
    text = np.repeat(np.arange(len(texts)), [len(w) for w in words])
    digest = xxhash.xxh3_64_intdigest
    one = np.fromiter((digest(w) for ws in words for w in ws), np.uint64, len(text))
    grams = [one]
    for n in range(1, order):
        longer = grams[-1].copy()
        # The n-gram before this word, and the word.
        inside = np.flatnonzero(text[n:] == text[:-n]) + n
        mixed = (grams[-1][inside - 1] ^ (grams[-1][inside - 1] >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + one[inside]
        longer[inside] = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
        grams.append(longer)
    return text, grams


def _ranges(grams: np.ndarray, count: int) -> np.ndarray:
    """Where each of ``count`` equal ranges of hashes starts in a sorted array."""
    return np.searchsorted(grams, np.array([k * 2 ** 64 // count for k in range(count)], np.uint64))


def _request(count: int, order: int) -> Callable[[pa.Table], pa.Table]:
    """The different n-grams of a block, by range."""
    def run(table: pa.Table) -> pa.Table:
        _, grams = n_grams([t for b in table.to_batches() for t in utf8_texts(b)], order)
        different, numbers = np.unique(_all(grams), return_counts=True)
        starts = _ranges(different, count)
        ends = np.r_[starts[1:], len(different)]
        filled = np.flatnonzero(ends > starts)
        return pa.table({
            "part": pa.array(filled), "block": pa.array([table["block"][0].as_py()] * len(filled), pa.int64()),
            "grams": pa.array([packed(different[starts[k]:ends[k]]) for k in filled], pa.binary()),
            "numbers": pa.array([packed(numbers[starts[k]:ends[k]]) for k in filled], pa.binary())})
    return run


def _all(grams: list[np.ndarray]) -> np.ndarray:
    """The n-grams of all lengths; those that a text's start cuts short are there once."""
    return np.concatenate([grams[0], *(longer[longer != shorter] for shorter, longer in zip(grams, grams[1:], strict=False))])


def _answer(table: pa.Table) -> pa.Table:
    """The totals over all blocks of the n-grams that each block sent."""
    grams, numbers = ([unpacked(v.as_py()) for v in table[name]] for name in ("grams", "numbers"))
    _, which = np.unique(np.concatenate(grams), return_inverse=True)
    totals = np.bincount(which, np.concatenate(numbers))[which].astype(np.uint64)
    cuts = np.cumsum([len(g) for g in grams])[:-1]
    return pa.table({"block": table["block"], "part": table["part"],
                     "totals": pa.array([packed(t) for t in np.split(totals, cuts)], pa.binary())})


def _score(order: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The sums of the log scores of a block's texts, without the size of the corpus."""
    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        text, grams = n_grams([t for b in docs.to_batches() for t in utf8_texts(b)], order)
        different = np.unique(_all(grams))
        answers = answers.sort_by("part")
        totals = np.concatenate([np.zeros(0, np.uint64), *(unpacked(v.as_py()) for v in answers["totals"])]).astype(np.int64)
        others = []
        for gram in grams:
            which = np.searchsorted(different, gram)
            _, own, numbers = np.unique(which * docs.num_rows + text, return_inverse=True, return_counts=True)
            others.append(totals[which] - numbers[own])
        place = np.arange(len(text)) - np.searchsorted(text, text)
        score, single = np.log(np.maximum(others[0], 0.5)), np.ones(len(text))
        for n in range(1, order):
            longer = place >= n
            known = np.flatnonzero(longer & (others[n] > 0))
            score[longer] += np.log(BACK_OFF)
            score[known] = np.log(others[n][known] / others[n - 1][known - 1])
            single[known] = 0
        sums = [np.bincount(text, w, docs.num_rows) for w in (None, score, single)]
        return pa.table({"doc_id": docs["doc_id"], "n_words": pa.array(sums[0].astype(np.int64)),
                         "known": pa.array(sums[1].astype(float)), "single": pa.array(sums[2].astype(float))})
    return run


def score_documents(docs: DataFrame, order: int = 2, block: int = BLOCK) -> DataFrame:
    """(doc_id, n_words, score): the mean log score of each document's words.

    ``order`` is the number of words in the longest n-gram, ``block`` the bytes
    of text that are handled at once.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = size // block + 1
    dealt = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(count)).alias("block"))
    blocks = dealt.groupBy("block")
    sent = blocks.applyInArrow(_request(count, order), "part bigint, block bigint, grams binary, numbers binary")
    answers = sent.groupBy("part").applyInArrow(_answer, "block bigint, part bigint, totals binary")
    schema = docs.select("doc_id").schema.add("n_words", "long").add("known", "double").add("single", "double")
    found = stored(blocks.cogroup(answers.groupBy("block")).applyInArrow(_score(order), schema),
                   f"{run_dir(docs.sparkSession, 'lm-scores')}/sums")
    total = found.agg(F.sum("n_words")).first()[0] or 0
    rest = F.greatest(F.lit(total) - F.col("n_words"), F.lit(1))
    return found.select("doc_id", "n_words", F.when(
        F.col("n_words") > 0, (F.col("known") - F.col("single") * F.log(rest)) / F.col("n_words")).alias("score"))
