"""Near-duplicate documents by SimHash fingerprints and a Gray-order index.

Each text gets a 64-bit fingerprint of its word shingles. Fingerprints that
differ in few bits are found in two steps. Spark deals every distinct
fingerprint out by several pieces of its bits: two that differ in at most
``radius`` bits agree on at least one of ``radius + 1`` pieces, so they meet in
one group. Within a group a hierarchical index does the search: fingerprints
are sorted by Gray rank, which places similar ones side by side, and the bits
that neighbours share are factored out into upper nodes. A search adds up the
differences on its way down and leaves a whole branch once they exceed the
radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrow import add_columns, utf8_texts
from tidemark.operators.components import connected_components, stored
from tidemark.storage import run_dir

BITS = 64
FAN_OUT = 8
FRONTIER = 1 << 20
SLICE = 1 << 18


def text_fingerprint(text: bytes, shingle: int, seed: int) -> int:
    """The majority of each bit over the XXH64 values of the text's shingles; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [n - 1 for n in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(n + 1 for n in ends[:-1])]
    ends = ends[shingle - 1:] or ends[-1:]
    digest, total = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for at in range(0, len(ends), SLICE):
        hashes = np.array([digest(joined[a:b], seed) for a, b in zip(
            starts[at:at + SLICE], ends[at:at + SLICE], strict=False)], "<u8")
        total += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(0, np.int64)
    return int(np.packbits(2 * total > len(ends), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4, seed: int = 42) -> DataFrame:
    """``docs`` with the column ``code``: the fingerprint as a signed 64-bit number."""
    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        codes = [text_fingerprint(text, shingle, seed) for text in utf8_texts(batch)]
        return [pa.array(np.array(codes, np.uint64).view(np.int64))]
    return add_columns(docs, "code bigint", compute)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _levels(codes: np.ndarray, groups: np.ndarray) -> list[dict]:
    """The index from its leaves up; the last level has one node for each group.

    ``shared`` marks the bits on which everything below a node agrees, less
    those that the node above has taken over; ``last`` is the last code below.
    """
    level = {"bits": codes, "shared": np.full(len(codes), ~np.uint64(0)),
             "group": groups, "last": np.arange(len(codes))}
    levels = [level]
    while len(level["group"]) > 1 and (level["group"][1:] == level["group"][:-1]).any():
        group, bits, shared = level["group"], level["bits"], level["shared"]
        first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        inner = np.arange(len(group)) - np.repeat(first, np.diff(np.r_[first, len(group)]))
        start = np.flatnonzero(inner % FAN_OUT == 0)
        size = np.diff(np.r_[start, len(group)])
        agreed = np.bitwise_and.reduceat(shared & ~(bits ^ np.repeat(bits[start], size)), start)
        level["shared"] = shared & ~np.repeat(agreed, size)
        level = {"bits": bits[start], "shared": agreed, "group": group[start],
                 "last": level["last"][start + size - 1], "start": start, "size": size}
        levels.append(level)
    return levels


def unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the trees of each pair; a root is the lowest place of its tree."""
    while len(a):
        for side in (a, b):
            while (up := parent[side] != side).any():
                side[up] = parent[side[up]]
        apart = a != b
        a, b = np.minimum(a[apart], b[apart]), np.maximum(a[apart], b[apart])
        parent[b] = a


def near_forest(codes: np.ndarray, groups: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all codes of a group connected by steps of at most ``radius`` bits.

    There are fewer links than codes, however many pairs are near each other.
    """
    order = np.lexsort((gray_rank(codes), groups))
    codes, groups = codes[order], groups[order]
    levels, parent = _levels(codes, groups), np.arange(len(codes))
    top = levels[-1]
    for at in range(0, len(codes), FRONTIER // FAN_OUT):
        query = np.arange(at, min(len(codes), at + FRONTIER // FAN_OUT))
        node = np.searchsorted(top["group"], groups[query])
        spent = np.bitwise_count((codes[query] ^ top["bits"][node]) & top["shared"][node])
        waiting = [(len(levels) - 1, query, node, spent)]
        while waiting:
            depth, query, node, spent = waiting.pop()
            near = (spent <= radius) & (levels[depth]["last"][node] > query)
            query, node, spent = query[near], node[near], spent[near]
            if not len(query):
                continue
            if depth == 0:
                unite(parent, query.copy(), node.copy())
                continue
            if len(query) > FRONTIER // FAN_OUT:
                half = len(query) // 2
                waiting += [(depth, query[:half], node[:half], spent[:half]),
                            (depth, query[half:], node[half:], spent[half:])]
                continue
            size, below = levels[depth]["size"][node], levels[depth - 1]
            child = np.repeat(levels[depth]["start"][node] - np.r_[0, np.cumsum(size)[:-1]], size) \
                + np.arange(size.sum())
            query, spent = np.repeat(query, size), np.repeat(spent, size)
            spent = spent + np.bitwise_count((codes[query] ^ below["bits"][child]) & below["shared"][child])
            waiting.append((depth - 1, query, child, spent))
    linked = np.flatnonzero(parent != np.arange(len(codes)))
    return codes[linked], codes[parent[linked]]


def _pieces(code: Column, width: int, count: int) -> Column:
    """The low ``width`` bits of ``code`` cut into ``count`` numbered pieces."""
    cuts = [width * k // count for k in range(count + 1)]
    return F.array(*(F.struct(F.lit(k).alias("piece"), F.shiftrightunsigned(code, low).bitwiseAND(
        F.lit((1 << (high - low)) - 1)).alias("bits")) for k, (low, high) in enumerate(zip(cuts, cuts[1:], strict=False))))


def near_links(codes: DataFrame, radius: int, crowd: int = 100_000) -> DataFrame:
    """(a, b): links between distinct ``code`` values that connect all within ``radius`` bits.

    A group of over ``crowd`` codes is dealt out again by pieces of the bits
    that its members need not share, so that no task gets it whole.
    """
    count, code = radius + 1, F.col("code")
    dealt = codes.select("code", F.inline(_pieces(code, BITS, count)))
    crowded = dealt.groupBy("piece", "bits").count().where(F.col("count") > crowd).drop("count")

    def others(piece: int) -> Column:
        low, high = BITS * piece // count, BITS * (piece + 1) // count
        below = code.bitwiseAND(F.lit((1 << low) - 1))
        above = F.lit(0) if high == BITS else F.shiftleft(F.shiftrightunsigned(code, high), low)
        return _pieces(below.bitwiseOR(above), BITS - high + low, count)

    again = F.coalesce(*(F.when(F.col("piece") == k, others(k)) for k in range(count)))
    fine = dealt.join(crowded, ["piece", "bits"]).select("code", "piece", "bits", F.explode(again).alias("i")) \
        .select("code", F.xxhash64("piece", "bits", "i.piece", "i.bits").alias("meets"))
    rest = dealt.join(crowded, ["piece", "bits"], "left_anti") \
        .select("code", F.xxhash64("piece", "bits").alias("meets"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(b.column(0).to_numpy().view(np.uint64), b.column(1).to_numpy()) for b in batches]
        if rows:
            a, b = near_forest(*(np.concatenate(x) for x in zip(*rows, strict=True)), radius)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])
    return rest.union(fine).repartition("meets").mapInArrow(search, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4, seed: int = 42) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that steps of at most ``radius``
    differing bits reach. Null and empty texts have fingerprint zero and are
    linked like any other. Rows that repeat an id are each returned. Rows with
    a null id count as members, but never name a component. An empty table
    gives an empty result; other columns are left out.
    """
    folder = run_dir(docs.sparkSession, "near-duplicates")
    coded = stored(fingerprints(docs.select("doc_id", "text"), shingle, seed).drop("text"), f"{folder}/codes")
    lowest = coded.groupBy("code").agg(F.min("doc_id").alias("low"))
    roots = connected_components(near_links(lowest, radius), "near-duplicate-links")
    placed = lowest.join(roots, F.col("code") == F.col("node"), "left") \
        .select("code", "low", F.coalesce("root", "code").alias("root"))
    named = placed.groupBy("root").agg(F.min("low").alias("component_id"))
    return coded.join(placed.join(named, "root").select("code", "component_id"), "code") \
        .select("doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` without near duplicates: of each component the smallest id stays, once.

    Ids may repeat or be null, so a row is known by its id and a digest of its
    text. A row without an id only stays where no other row of its component has one.
    """
    digest = F.unhex(F.md5(F.coalesce("text", F.lit("")).cast("binary")))
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", digest.alias("digest"))
    others = near_duplicates(docs.select(row.alias("doc_id"), "text"), shingle, radius) \
        .where("doc_id != component_id").select("doc_id.*").distinct().alias("o")
    return docs.withColumn("_digest", digest).alias("d") \
        .join(others, F.expr("d.doc_id <=> o.doc_id and d._digest = o.digest"), "left_anti") \
        .dropDuplicates(["doc_id", "_digest"]).select(*docs.columns)
