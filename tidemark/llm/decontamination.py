"""Benchmark items that documents contain, whole or nearly so.

Texts are read as sequences of lower-cased words, and compared by their
shingles of five words (a shorter item is one shingle). For each item, windows
of its number of words slide over a document. A window that could reach the
wanted similarity gets a SimHash fingerprint. A multi-index over blocks of bits
gives every item fingerprint within the radius, and the exact weighted Jaccard
similarity of the shingles decides.

Null and empty texts contain nothing, and items without words are never found.
Repeated rows are judged alike. An empty benchmark leaves every document clean.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrow import utf8_texts

WORD = re.compile(r"\w+")
SHINGLE = 5
BITS = 64
# At a similarity of 0.8 about 10 of 64 bits differ, with a deviation of 3.
RADIUS = 24
BLOCK_ITEMS = 5000
SLICE_WORDS = 1 << 20


def _hashes(ids: np.ndarray, width: int) -> np.ndarray:
    """A well-mixed hash of every ``width`` neighbouring word numbers."""
    mixed = np.zeros(max(0, len(ids) - width + 1), np.uint64)
    for k in range(width):
        mixed = (mixed + ids[k:k + len(mixed)].astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(29))


def _fingerprint(shingles: np.ndarray) -> int:
    ones = np.unpackbits(shingles.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(0, np.int64)
    return int(np.packbits(2 * ones > len(shingles), bitorder="little").view(np.uint64)[0])


def weighted_jaccard(a: Counter, b: Counter) -> float:
    """The common part of two bags over their union."""
    common = sum(min(n, b[x]) for x, n in a.items())
    return common / (a.total() + b.total() - common)


class Benchmark:
    """An index over the fingerprints of benchmark items, apart for each number of words."""

    def __init__(self, items: Iterable[tuple[object, str | None]], similarity: float):
        self.similarity, self.words, self.items = similarity, {}, []
        sizes = defaultdict(list)
        for item_id, text in items:
            words = WORD.findall((text or "").lower())
            if words:
                ids = np.array([self.words.setdefault(w, len(self.words) + 1) for w in words])
                shingles = _hashes(ids, min(SHINGLE, len(ids)))
                sizes[len(ids)].append(len(self.items))
                self.items.append((item_id, Counter(shingles.tolist()), _fingerprint(shingles)))
        self.known = {w: np.unique(np.array([s for n in sizes if min(SHINGLE, n) == w for i in sizes[n]
                                             for s in self.items[i][1]], np.uint64))
                      for w in {min(SHINGLE, n) for n in sizes}}
        cuts = [BITS * k // (RADIUS + 1) for k in range(RADIUS + 2)]
        self.blocks = [(a, (1 << (b - a)) - 1) for a, b in zip(cuts, cuts[1:], strict=False)]
        self.index = {n: defaultdict(list) for n in sorted(sizes)}
        for n, members in sizes.items():
            for i in members:
                for block, (low, mask) in enumerate(self.blocks):
                    self.index[n][block, self.items[i][2] >> low & mask].append(i)

    def _near(self, size: int, code: int) -> set[int]:
        """The items of ``size`` words within the radius: at least one block of bits is the same."""
        index = self.index[size]
        return {i for block, (low, mask) in enumerate(self.blocks) for i in index.get((block, code >> low & mask), ())
                if (self.items[i][2] ^ code).bit_count() <= RADIUS}

    def _search(self, ids: np.ndarray, best: dict[int, float]) -> None:
        for width, known in self.known.items():
            shingles = _hashes(ids, min(width, len(ids)))
            at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
            hits = known[at] == shingles
            if not hits.any():
                continue
            total = np.r_[0, np.cumsum(hits)]
            for size in (n for n in self.index if min(SHINGLE, n) == width):
                wanted = size - width + 1
                span = min(wanted, len(shingles))
                # A similarity of s needs a common part of s / (1 + s) of both bags.
                least = self.similarity * (wanted + span) / (1 + self.similarity) - 1e-9
                for start in np.flatnonzero(total[span:] - total[:len(total) - span] >= least):
                    window = shingles[start:start + span]
                    bag = None
                    for i in self._near(size, _fingerprint(window)):
                        bag = bag or Counter(window.tolist())
                        similar = weighted_jaccard(bag, self.items[i][1])
                        if similar >= self.similarity:
                            best[i] = max(similar, best.get(i, 0.0))

    def matches(self, text: str) -> list[tuple[object, float]]:
        """(item id, similarity of the best window) of every item that the text contains."""
        number, best = self.words.get, {}
        words = (m.group() for m in WORD.finditer(text.lower())) if len(text) > 8 * SLICE_WORDS \
            else WORD.findall(text.lower())
        ids = np.fromiter((number(w, 0) for w in words), np.int64)
        longest = max(self.index, default=0)
        for start in range(0, len(ids) if longest else 0, SLICE_WORDS):
            self._search(ids[start:start + SLICE_WORDS + longest], best)
        return [(self.items[i][0], similar) for i, similar in sorted(best.items())]


def _blocks(docs: DataFrame, benchmark: DataFrame, similarity: float) -> Iterator:
    """The benchmark in broadcast parts of about ``BLOCK_ITEMS`` items each."""
    parts = max(1, -(-benchmark.count() // BLOCK_ITEMS))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    for k in range(parts):
        rows = benchmark.where(part == k).select("item_id", "text").collect()
        yield docs.sparkSession.sparkContext.broadcast(Benchmark([tuple(r) for r in rows], similarity))


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """(doc_id, item_id, similarity): one row for each item that a row of ``docs`` contains."""
    kinds = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, " \
            f"item_id {benchmark.schema['item_id'].dataType.simpleString()}, similarity double"
    found = None
    for index in _blocks(docs, benchmark, similarity):
        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(k, *m) for k, text in enumerate(utf8_texts(batch))
                        for m in index.value.matches(text.decode("utf-8", "replace"))]
                if rows:
                    at, items, similar = zip(*rows, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(at)), pa.array(items), pa.array(similar)],
                        names=["doc_id", "item_id", "similarity"])
        part = docs.select("doc_id", "text").mapInArrow(search, kinds)
        found = part if found is None else found.union(part)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` without the rows whose text contains a benchmark item."""
    for index in _blocks(docs, benchmark, similarity):
        def clean(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([not index.value.matches(text.decode("utf-8", "replace"))
                                             for text in utf8_texts(batch)], pa.bool_()))
        docs = docs.mapInArrow(clean, docs.schema)
    return docs
