"""The prefix tree of conversations: what they share from their first turns on.

Training on many conversations with equal beginnings can read each beginning
once. The tree shows where they part and what sharing saves.

1. Each conversation becomes a path of turn digests. It ends with the first turn
   that no other conversation has at that place. What follows belongs to this
   conversation alone and is answered row by row, so long conversations stay in
   many rows.
2. Paths are dealt into ranges and sorted. Neighbours share their longest common
   prefix (LCP). Union-find joins neighbours from the deepest LCP up, and every
   merge creates a branching node or widens the one already there.
3. A range only knows its own members, so nodes on its first and last path are
   open. The forest of a range is contracted to these two paths, which hold what
   hangs off them. The same union-find over the paths of all ranges, in order,
   merges them across the boundaries.

A null role or text is empty. Turns are ordered by number, null first, and those
with equal numbers by a digest of role and text. Turns without a conversation id
are left out. Repeated turns are turns of their own. Without any conversation the
result is empty. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b, sha256
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.components import stored
from tidemark.llm.quality import words_of
from tidemark.storage import run_dir

STEP = 16
ROOT = "00" * STEP
HELD = 200_000
NOBODY = (1 << 63) - 1
EMPTY = sha256(b"").hexdigest()
NODE = ("low bigint, depth int, parent_low bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
        "saved_tokens bigint, ends string, id binary, parent_id binary")
NODE_TYPES = pa.schema([("low", pa.int64()), ("depth", pa.int32()), ("parent_low", pa.int64()), ("n_convs", pa.int64()),
                        ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()),
                        ("ends", pa.string()), ("id", pa.binary()), ("parent_id", pa.binary())])
HANG = ("words", "n", "low", "children", "leaves", "saved", "ends")
HANG_TYPE = pa.list_(pa.struct([(name, pa.string() if name == "ends" else pa.int64()) for name in HANG]))


@dataclass
class Trie:
    """Sorted, different paths, with one place for each of their turns.

    A node is the place of the first path that has it. Before ``fold`` the values
    of a place cover what hangs off it outside of these paths, afterwards its
    whole subtree.
    """

    paths: list[bytes] = field(default_factory=list)
    start: list[int] = field(default_factory=list)
    words: list[int] = field(default_factory=list)
    n: list[int] = field(default_factory=list)
    low: list[int] = field(default_factory=list)
    children: list[int] = field(default_factory=list)
    leaves: list[int] = field(default_factory=list)
    saved: list[int] = field(default_factory=list)
    ends: list[str | None] = field(default_factory=list)
    up: list[int] = field(default_factory=list)

    def append(self, path: bytes, cells: list[tuple]) -> None:
        self.start.append(len(self.words))
        self.paths.append(path)
        for name, values in zip(HANG, zip(*cells, strict=True), strict=True):
            getattr(self, name).extend(values)

    def attach(self, place: int, to: int) -> None:
        """Add the values of a place to another one."""
        self.n[to] += self.n[place]
        self.low[to] = min(self.low[to], self.low[place])
        self.children[to] += self.children[place]
        self.leaves[to] += self.leaves[place]
        self.saved[to] += self.saved[place]
        self.ends[to] = self.ends[to] or self.ends[place]

    def _hang(self, child: int, parent: int) -> None:
        """Complete a node and count its subtree in its parent's."""
        if not self.children[child]:
            self.leaves[child] = 1
        self.saved[child] += (self.n[child] - 1) * self.words[child]
        if parent >= 0:
            self.up[child] = parent
            self.n[parent] += self.n[child]
            self.low[parent] = min(self.low[parent], self.low[child])
            self.children[parent] += 1
            self.leaves[parent] += self.leaves[child]
            self.saved[parent] += self.saved[child]

    def fold(self) -> None:
        """Join neighbouring paths from the deepest common prefix up."""
        depth = [len(p) // STEP for p in self.paths]
        shared = [common(a, b) for a, b in pairwise(self.paths)]
        self.up, group = [-1] * len(self.words), list(range(len(self.paths)))

        def close(path: int, level: int) -> None:
            """Complete the chain of a component from its top node to the one below ``level``."""
            for place in range(self.start[path] + depth[path] - 1, self.start[path] + level - 1, -1):
                self._hang(place, place - 1)

        for i in sorted(range(len(shared)), key=lambda i: -shared[i]):
            first, level = i, shared[i]
            while group[first] != first:
                group[first] = group[group[first]]
                first = group[first]
            close(first, level)
            depth[first] = level
            node = self.start[first] + level - 1
            # Edges of equal depth come from left to right, so the right component hangs below.
            below = self.start[i + 1] + level
            close(i + 1, level + 1)
            self._hang(below, node)
            group[i + 1] = first
        close(0, 1)
        self._hang(0, -1)

    def path_to(self, place: int) -> list[int]:
        """The nodes from the root to a place."""
        way = [place]
        while self.up[way[-1]] >= 0:
            way.append(self.up[way[-1]])
        return way[::-1]

    def node(self, place: int, depth: int, parent_low: int | None, own: bytes | None, parent: bytes | None) -> tuple:
        return (self.low[place], depth, parent_low, self.n[place], self.children[place], self.leaves[place],
                self.saved[place], self.ends[place] or EMPTY, own, parent)


def common(a: bytes, b: bytes) -> int:
    """The number of turns that two paths share at their start."""
    n, most = 0, min(len(a), len(b)) // STEP
    while n < most and a[n * STEP:(n + 1) * STEP] == b[n * STEP:(n + 1) * STEP]:
        n += 1
    return n


def prefix_id(path: bytes, depth: int) -> bytes:
    return blake2b(path[:(depth + 1) * STEP], digest_size=16).digest()


def contract(trie: Trie) -> Iterator[pa.RecordBatch]:
    """The finished nodes of a range, and its first and last path with what hangs off them."""
    trie.fold()
    ways = {0: trie.path_to(len(trie.paths[0]) // STEP - 1), len(trie.paths) - 1: trie.path_to(
        trie.start[-1] + len(trie.paths[-1]) // STEP - 1)}
    ids = {place: prefix_id(trie.paths[k], depth) for k, way in ways.items() for depth, place in enumerate(way)}
    rows = []
    for k, first in enumerate(trie.start):
        for depth in range(len(trie.paths[k]) // STEP):
            place = first + depth
            if trie.up[place] >= 0 and place not in ids:
                above = ids.get(trie.up[place])
                rows.append(trie.node(place, depth, None if above else trie.low[trie.up[place]], None, above))
    # An open node keeps what hangs off it outside of the two paths.
    whole = {p: (trie.n[p], trie.children[p], trie.leaves[p], trie.saved[p]) for p in ids}
    for place, (n, children, leaves, saved) in whole.items():
        trie.saved[place] -= (n - 1) * trie.words[place]
        if not children:
            trie.leaves[place] = 0
        if (above := trie.up[place]) >= 0:
            trie.n[above] -= n
            trie.children[above] -= 1
            trie.leaves[above] -= leaves
            trie.saved[above] -= saved
    spines, seen = [], set()
    for k, way in ways.items():
        cells = [(trie.words[p], 0, NOBODY, 0, 0, 0, None) if p in seen else tuple(
            getattr(trie, name)[p] for name in HANG) for p in way]
        seen.update(way)
        spines.append((trie.paths[k], [dict(zip(HANG, cell, strict=True)) for cell in cells]))
    paths, cells = zip(*spines, strict=True)
    for at in range(0, len(rows), 10_000):
        part = rows[at:at + 10_000]
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(x, t) for x, t in zip(zip(*part, strict=True), NODE_TYPES.types, strict=True)),
             pa.nulls(len(part), pa.binary()), pa.nulls(len(part), HANG_TYPE)], [*NODE_TYPES.names, "path", "cells"])
    yield pa.RecordBatch.from_arrays([*(pa.nulls(len(paths), t) for t in NODE_TYPES.types), pa.array(paths, pa.binary()),
                                      pa.array(cells, HANG_TYPE)], [*NODE_TYPES.names, "path", "cells"])


def range_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (path, words, goes_on, conv_id) come sorted; members of a path follow one another."""
    trie, path, cells, ids = Trie(), None, [], None

    def add() -> None:
        if path is not None:
            cells[-1][-1] = ids.hexdigest() if ids else None
            trie.append(path, cells)

    for batch in batches:
        for row in batch.to_pylist():
            number = str(row["conv_id"]).encode()
            if row["path"] == path:
                cells[-1][1] += 1
                ids.update(b"," + number)
                continue
            add()
            if len(trie.words) > HELD:
                yield from contract(trie)
                trie = Trie()
            path, ids = row["path"], None if row["goes_on"] else sha256(number)
            cells = [[w, 0, NOBODY, 0, 0, 0, None] for w in (0, *row["words"])]
            cells[-1][1:5] = 1, row["conv_id"], int(row["goes_on"]), int(row["goes_on"])
    add()
    if trie.paths:
        yield from contract(trie)


def merge_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes on the contracted paths of all ranges, which come sorted."""
    trie, way = Trie(), []
    for batch in batches:
        for row in batch.to_pylist():
            kept = common(trie.paths[-1], row["path"]) if trie.paths else 0
            trie.append(row["path"], [tuple(cell[name] for name in HANG) for cell in row["cells"]])
            first = trie.start[-1]
            for depth in range(kept):  # These nodes belong to an earlier path.
                trie.attach(first + depth, way[depth])
            way = way[:kept] + list(range(first + kept, len(trie.words)))
    if not trie.paths:
        return
    trie.fold()
    rows = []
    for path, first in zip(trie.paths, trie.start, strict=True):
        for depth in range(len(path) // STEP):
            above = trie.up[first + depth]
            if above >= 0 or first + depth == 0:
                rows.append(trie.node(first + depth, depth, trie.low[above] if above >= 0 else None,
                                      prefix_id(path, depth), None))
    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(
        zip(*rows, strict=True), NODE_TYPES.types, strict=True)], NODE_TYPES.names)


def conversation_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each different sequence of first turns in ``turns`` (conv_id, turn, role, text).

    The root is the sequence of no turns. ``conversations`` (conv_id) may list
    further conversations, which have no turns. Columns: ``conv_id`` (the smallest
    conversation with this beginning), ``depth``, ``parent_conv_id`` (that of the
    beginning without its last turn), ``n_convs``, ``n_children``, ``n_leaves`` (beginnings
    in the subtree that nothing continues), ``saved_tokens`` (words of the subtree
    that needn't be read again) and ``ends_sha256`` (a digest of the ids of the
    conversations that end here, in order, joined by commas).
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "digest")
    folder = run_dir(turns.sparkSession, "conversation-prefixes")
    placed = stored(
        turns.where("conv_id is not null").select(F.col("conv_id").cast("bigint"), "turn", digest.alias("digest"),
                                                  F.size(words_of(text)).alias("words"))
        .select("conv_id", F.row_number().over(order).alias("depth"), "digest", "words",
                F.lead("words").over(order).isNotNull().alias("goes_on")), f"{folder}/turns")
    alone = placed.groupBy("depth", "digest").agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id")) \
        .where("n = 1").groupBy("conv_id").agg(F.min("depth").alias("alone"))
    placed = placed.join(alone, "conv_id", "left")

    way = F.sort_array(F.collect_list(F.struct("depth", "digest", "words", "goes_on")))
    paths = placed.where("alone is null or depth <= alone").groupBy("conv_id").agg(way.alias("way"))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("bigint")).where("conv_id is not null").distinct()
        paths = paths.join(ids, "conv_id", "full")
    way = F.coalesce("way", F.array().cast(paths.schema["way"].dataType))
    paths = paths.select(
        F.unhex(F.concat(F.lit(ROOT), F.array_join(way["digest"], ""))).alias("path"), way["words"].alias("words"),
        F.coalesce(F.try_element_at(way, F.lit(-1))["goes_on"], F.lit(False)).alias("goes_on"), "conv_id")
    cells = ", ".join(f"{name}: {'string' if name == 'ends' else 'bigint'}" for name in HANG)
    forests = stored(paths.repartitionByRange("path").sortWithinPartitions("path", "conv_id").mapInArrow(
        range_forests, f"{NODE}, path binary, cells array<struct<{cells}>>"), f"{folder}/forests")
    # Two paths for each range: few rows, however many conversations there are.
    merged = stored(forests.where("path is not null").select("path", "cells").repartition(1)
                    .sortWithinPartitions("path").mapInArrow(merge_forests, NODE), f"{folder}/merged")
    above = merged.select(F.col("id").alias("parent_id"), F.col("low").alias("merged_low"))
    nodes = forests.where("path is null").drop("path", "cells").join(above, "parent_id", "left") \
        .withColumn("parent_low", F.coalesce("parent_low", "merged_low")).unionByName(merged, allowMissingColumns=True)
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    rest = placed.where("depth > alone").select(
        "conv_id", F.col("depth").cast("bigint"), F.col("conv_id").alias("parent_conv_id"), one.alias("n_convs"),
        F.col("goes_on").cast("bigint").alias("n_children"), one.alias("n_leaves"), none.alias("saved_tokens"),
        F.when(F.col("goes_on"), F.lit(EMPTY)).otherwise(F.sha2(F.col("conv_id").cast("string"), 256)).alias("ends_sha256"))
    return nodes.select(
        F.col("low").alias("conv_id"), F.col("depth").cast("bigint"), F.col("parent_low").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", F.col("ends").alias("ends_sha256")).unionByName(rest)
