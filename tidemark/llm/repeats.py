"""Removal of long byte strings that occur more than once in a corpus.

Equal strings of ``length`` bytes must meet without sending every position over
the network. Each such string names an anchor: its ``GRAM`` bytes with the
lowest hash. Equal strings name equal anchors at equal offsets, and neighbouring
strings mostly share theirs, so a text has one anchor in about 85 bytes. The
bytes of all strings that share an anchor are its region.

1. Hashes of regions are dealt out. A region that occurs twice is repeated
   throughout. One whose anchor has other regions around it may be repeated in
   part, and is open.
2. The bytes of open regions meet by anchor, and are compared by bucket-pointer
   refinement as in suffix sorting: positions start in buckets of equal 8-grams,
   and buckets are refined by the bucket of a later offset. Every round reuses
   the buckets of the one before, so the compared length doubles.
   Anchors with very many different regions don't meet in one task: digests of
   their strings are dealt out instead.
3. The repeated stretches of each text are merged and cut out.

Texts are UTF-8 bytes; null counts as empty. Shorter texts than ``length`` stay
whole. Rows with equal texts are copies of each other, also if they repeat an id.
"""

from __future__ import annotations

import hashlib
import struct
from collections import Counter
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrow import add_columns, utf8_texts
from tidemark.operators.components import stored
from tidemark.storage import run_dir

GRAM = 32
SLICE = 1 << 20
COMPARED = 1 << 20
STRINGS = 1000


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each position on."""
    hashes, size = data.astype(np.uint64) + np.uint64(1), 1
    while size < GRAM:
        hashes = hashes[:-size] * np.uint64(0x9E3779B97F4A7C15) + hashes[size:]
        hashes ^= hashes >> np.uint64(32)
        size *= 2
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor hash, first start, last start) of each run of strings that share an anchor."""
    hashes = _gram_hashes(data)
    # The place breaks ties between equal hashes, so the leftmost of them wins.
    ranks = hashes & ~np.uint64(SLICE * 2 - 1) | np.arange(len(hashes), dtype=np.uint64)
    width, size = length - GRAM + 1, 1
    while 2 * size <= width:
        ranks = np.minimum(ranks[:-size], ranks[size:])
        size *= 2
    if width > size:
        ranks = np.minimum(ranks[:size - width], ranks[width - size:])
    place = (ranks & np.uint64(SLICE * 2 - 1)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
    return hashes[place[first]], first, np.r_[first[1:], len(place)] - 1


def text_regions(text: bytes, length: int) -> Iterator[tuple[int, int, int]]:
    """(anchor hash, start, size) of every region of a text."""
    data = np.frombuffer(text, np.uint8)
    for at in range(0, len(data) - length + 1, SLICE):
        found = anchors(data[at:at + SLICE + length - 1], length)
        for anchor, first, last in zip(*(x.tolist() for x in found), strict=True):
            yield anchor, at + first, last - first + length


def repeated_starts(regions: list[bytes], length: int) -> list[np.ndarray]:
    """For each of some distinct regions: the starts of strings that another one has too."""
    data = np.frombuffer(b"".join(regions), np.uint8)
    bucket, n, size = np.zeros(len(data) + length, np.uint64), len(data), 8
    for k in range(size):
        bucket[:n - k] |= data[k:].astype(np.uint64) << np.uint64(8 * k)
    while size < length:
        # The last step overlaps, so that it ends at the length exactly.
        later = min(size, length - size)
        order = np.argsort(bucket[:n])
        ranked = bucket[order]
        bucket[order] = np.cumsum(np.r_[False, ranked[1:] != ranked[:-1]], dtype=np.uint32)
        del order, ranked
        later_ids = bucket[later:n + later].copy()
        bucket[:n] <<= np.uint64(32)
        bucket[:n] |= later_ids
        size += later
    sizes = np.fromiter(map(len, regions), np.int64, len(regions))
    first = np.cumsum(sizes) - sizes
    inside = np.arange(len(data)) - np.repeat(first, sizes) <= np.repeat(sizes - length, sizes)
    places = np.flatnonzero(inside)
    _, which, counts = np.unique(bucket[places], return_inverse=True, return_counts=True)
    places = places[counts[which] > 1]
    cuts = np.searchsorted(places, np.r_[first, len(data)])
    return [places[a:b] - s for a, b, s in zip(cuts, cuts[1:], first, strict=False)]


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans (start, end) in order, with those that touch made one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def string_rows(regions: list[tuple[bytes, bytes, int]], length: int) -> Iterator[tuple[int, bytes, bytes, int, int]]:
    """(deal, digest, text_id, start, end) of the strings of some regions (data, text_id, start).

    Each different string is sent once. What is repeated among these regions is
    known already, and has an empty digest.
    """
    seen: dict[bytes, tuple[int, int]] = {}
    known: dict[int, list[int]] = {}
    for k, (data, _, _) in enumerate(regions):
        for at in range(len(data) - length + 1):
            first = seen.setdefault(xxhash.xxh3_128_digest(data[at:at + length]), (k, at))
            if first != (k, at):
                for region, place in (first, (k, at)):
                    ends = known.setdefault(region, [place, place])
                    ends[:] = min(ends[0], place), max(ends[1], place)
    for digest, (k, at) in seen.items():
        _, name, start = regions[k]
        yield int.from_bytes(digest[:8], "little", signed=True), digest, name, start + at, start + at + length
    for k, (low, high) in known.items():
        _, name, start = regions[k]
        yield xxhash.xxh3_64_intdigest(name, start) - (1 << 63), b"", name, start + low, start + high + length


def repeated_spans(docs: DataFrame, length: int = 200, crowd: int = 10_000) -> DataFrame:
    """(text_id, start, end): the stretches of each different text that repeated strings cover.

    ``docs`` has the columns ``text`` and ``_text_id``, a digest of the text. An
    anchor with over ``crowd`` different regions is compared by digests of strings.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("text_id").to_pylist()
            # Copies of a text are sent once a batch, with their number.
            copies, texts = Counter(names), dict(zip(names, utf8_texts(batch), strict=True))
            rows = [(anchor, xxhash.xxh3_128_digest(text[a:a + size]), name, a, size, copies[name])
                    for name, text in texts.items() for anchor, a, size in text_regions(text, length)]
            # One row of each region meets those of other batches. The others are known to be
            # repeated, have no region, and go anywhere.
            total, met = Counter(), set()
            for row in rows:
                total[row[1]] += row[5]
            for k in range(0, len(rows), 100_000):
                out = []
                for n, (anchor, region, name, a, size, _) in enumerate(rows[k:k + 100_000]):
                    new = region not in met
                    met.add(region)
                    deal, other = struct.unpack("<qq", region) if new else (k + n, None)
                    out.append((anchor, deal, other, name, a, size, total[region] if new else 2))
                anchor, *rest = zip(*out, strict=True)
                types = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.array(anchor, np.uint64).view(np.int64)), *map(pa.array, rest, types)],
                    names=["anchor", "deal", "region", "text_id", "start", "size", "copies"])

    def sort_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [b for b in batches if b.num_rows]
        if not tables:
            return
        table = pa.Table.from_batches(tables)
        # Both halves of a digest tell regions apart; rows without one are known to be repeated.
        known = table["region"].is_null().to_numpy()
        deal, other = table["deal"].to_numpy(), table["region"].fill_null(0).to_numpy()
        order = np.lexsort((other, deal, known))
        new = np.r_[True, (np.diff(deal[order]) != 0) | (np.diff(other[order]) != 0) | (np.diff(known[order]) != 0)]
        region = np.empty(len(order), np.int64)
        region[order] = np.cumsum(new) - 1
        repeated = known | (np.bincount(region, table["copies"].to_numpy())[region] > 1)
        open_rows = order[new & ~known[order]]
        for rows, is_open in ((np.flatnonzero(repeated), False), (open_rows, True)):
            part = table.select(["anchor", "text_id", "start", "size"]).take(pa.array(rows))
            yield from part.append_column("open", pa.array(np.full(len(rows), is_open))).to_batches(100_000)

    regions = docs.select(F.col("_text_id").alias("text_id"), "text").mapInArrow(
        cut, "anchor bigint, deal bigint, region bigint, text_id binary, start bigint, size bigint, copies bigint")
    sorted_out = stored(regions.repartition("deal").mapInArrow(
        sort_out, "anchor bigint, text_id binary, start bigint, size bigint, open boolean"),
        run_dir(docs.sparkSession, "repeated-regions"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come in order of anchor; whole anchors are compared, as many at a time as fit."""
        waiting: dict[tuple[int, bytes], tuple[bytes, int]] = {}
        size, last, string = 0, None, None

        def found() -> Iterator[pa.RecordBatch]:
            starts = repeated_starts([data for _, data in waiting], length)
            # All strings of a region hold its anchor, so what they cover is one stretch.
            rows = [(name, at + int(s[0]), at + int(s[-1]) + length)
                    for (name, at), s in zip(waiting.values(), starts, strict=True) if len(s)]
            if rows:
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows, strict=True))], names=["text_id", "start", "end"])

        strings: dict[bytes, tuple[bytes, int, int]] = {}
        for batch in batches:
            again = []
            for row in batch.to_pylist():
                if row["end"] is not None:
                    # Equal digests are dealt out by equal numbers, so they follow one another.
                    place = (row["text_id"], row["start"], row["end"])
                    if row["data"] and row["data"] not in strings:
                        if row["anchor"] != string:
                            strings.clear()
                        string, strings[row["data"]] = row["anchor"], place
                    else:
                        again += [place, strings.get(row["data"], place)]
                    continue
                if size > COMPARED and row["anchor"] != last:
                    yield from found()
                    waiting.clear()
                    size = 0
                last = row["anchor"]
                # The same region comes once for each copy of its text.
                waiting.setdefault((last, row["data"]), (row["text_id"], row["start"]))
                size += len(row["data"])
            if again:
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*set(again), strict=True))],
                                                 names=["text_id", "start", "end"])
        if waiting:
            yield from found()

    # Only anchors with several different regions are of use. Few can be crowded, so these are broadcast.
    opened = sorted_out.where("open").drop("open")
    kinds = opened.groupBy("anchor").count()
    crowded = F.broadcast(kinds.where(F.col("count") > crowd).select("anchor"))
    few = kinds.where(F.col("count").between(2, crowd)).select("anchor")
    wanted = opened.join(crowded, "anchor", "left_anti").join(few, "anchor").withColumn("crowded", F.lit(False)) \
        .unionByName(opened.join(crowded, "anchor").withColumn("crowded", F.lit(True))) \
        .groupBy("text_id").agg(F.collect_list(F.struct("anchor", "start", "size", "crowded")).alias("places"))

    types = (pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64())

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, many = [], []
            for name, text, places in zip(batch.column("_text_id").to_pylist(), utf8_texts(batch),
                                          batch.column("places").to_pylist(), strict=True):
                for p in places or ():
                    data = text[p["start"]:p["start"] + p["size"]]
                    if p["crowded"]:
                        many.append((data, name, p["start"]))
                    else:
                        rows.append((p["anchor"], data, name, p["start"], None))
            parts = (string_rows(many[k:k + STRINGS], length) for k in range(0, len(many), STRINGS))
            rows = chain(rows, chain.from_iterable(parts))
            while part := list(islice(rows, 10_000)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*part, strict=True), types, strict=True)],
                    names=["anchor", "data", "text_id", "start", "end"])

    # All rows and columns are joined, just as ``remove_repeats`` does, so that Spark deals the texts out once for both.
    partly = docs.join(wanted.withColumnRenamed("text_id", "_text_id"), "_text_id", "left").mapInArrow(
        fetch, "anchor bigint, data binary, text_id binary, start bigint, end bigint") \
        .repartition("anchor").sortWithinPartitions("anchor") \
        .mapInArrow(compare, "text_id binary, start bigint, end bigint")
    return sorted_out.where("not open").select("text_id", "start", F.expr("start + size").alias("end")).union(partly)


def remove_repeats(docs: DataFrame, length: int = 200, crowd: int = 10_000) -> DataFrame:
    """``docs`` with ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans``."""
    def name(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([hashlib.blake2b(t, digest_size=16).digest() for t in utf8_texts(batch)], pa.binary())]

    named = add_columns(docs, "_text_id binary", name)
    spans = repeated_spans(named, length, crowd).groupBy(
        F.col("text_id").alias("_text_id")).agg(F.collect_set(F.struct("start", "end")).alias("_repeated"))

    def remove(batch: pa.RecordBatch) -> list[pa.Array]:
        rows = []
        for text, spans in zip(utf8_texts(batch), batch.column("_repeated").to_pylist(), strict=True):
            gone = merged([(s["start"], s["end"]) for s in spans or ()])
            ends = [0, *(b for _, b in gone)]
            kept = b"".join(text[a:b] for a, b in zip(ends, [*(a for a, _ in gone), len(text)], strict=True))
            rows.append((kept, len(text), len(text) - len(kept), len(gone)))
        columns = zip(*rows, strict=True) if rows else [()] * 4
        return [pa.array(x, t) for x, t in zip(columns, (pa.binary(), *[pa.int64()] * 3), strict=True)]
    joined = named.join(spans, "_text_id", "left")
    return add_columns(joined, "kept binary, n_bytes bigint, n_removed bigint, n_spans bigint", remove) \
        .drop("_text_id", "_repeated")
