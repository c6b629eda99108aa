"""Near-duplicate embeddings: all pairs whose cosine reaches a threshold.

No key brings similar vectors of many dimensions together without missing some,
so all different vectors are compared, in tiles. What makes that cheap:

* Copies of a vector are one row with a number, however many there are.
* Vectors have length 1 and are turned to their principal axes, largest first.
  A tile adds up the products of the leading axes. The rest of a cosine is at
  most the product of the two vectors' remaining lengths. A pair is left as soon
  as that can't reach the threshold, which for most is after the first axes.
* A tile gives the number of links of each vector and a forest that joins the
  linked ones, never its pairs.

The vectors are dealt into blocks, and every pair of blocks is one group of rows.
Blocks grow with the square root of the table up to a fixed size, so tasks are
bounded. Work grows with the square of the number of different vectors.

Vectors that are null, zero, or hold null or non-finite entries are linked with
nothing. Shorter vectors count as filled up with zeros. Rows that repeat an id
are each returned. Rows with a null id are members, but never name a component.
An empty table gives an empty result; other columns are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrow import add_columns
from tidemark.operators.components import connected_components, stored
from tidemark.llm.simhash import unite
from tidemark.llm.vectors import is_finite, matrix, summed, width_of
from tidemark.storage import run_dir

TILE = 1024
AXES = 16
PAIRS = 1 << 17
SLACK = 1e-9
BLOCK = (8_192, 65_536)


def scaled(column: pa.Array, width: int) -> np.ndarray:
    """The vectors of a column divided by powers of two, so that squares neither vanish nor overflow."""
    rows = matrix(column, width).astype(float) + 0.0
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(1, initial=0))[1][:, None])


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.sqrt(np.square(rows).sum(1))[:, None]


class Tiles:
    """Vectors with their products along principal axes, compared by ranges of rows."""

    def __init__(self, rows: np.ndarray, axes: np.ndarray, cosine: float):
        self.rows, self.cosine = rows, cosine
        self.lengths = np.sqrt(np.square(rows).sum(1))
        self.turned = unit(rows) @ axes
        self.steps = range(AXES, max(rows.shape[1], AXES) + AXES, AXES)
        rest = [np.sqrt(np.square(self.turned[:, k:]).sum(1)) for k in self.steps]
        self.rest = np.array(rest).T

    def pairs(self, left: slice, right: slice) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The linked rows of two ranges, some pairs at a time."""
        a, b, least = self.turned[left], self.turned[right], self.cosine - SLACK
        scores = a[:, :AXES] @ b[:, :AXES].T
        i, j = np.nonzero(scores + np.outer(self.rest[left, 0], self.rest[right, 0]) >= least)
        done = 0
        if 8 * len(i) > scores.size:  # Where many are similar, one product of the tile is cheaper.
            scores += a[:, AXES:] @ b[:, AXES:].T
            i, j = np.nonzero(scores >= least)
            done = len(self.steps)
        for at in range(0, len(i), PAIRS):
            x, y = i[at:at + PAIRS], j[at:at + PAIRS]
            score, x, y = scores[x, y], x + left.start, y + right.start
            for k, step in list(enumerate(self.steps))[1:] if not done else ():
                score = score + np.einsum("ij,ij->i", self.turned[x, step - AXES:step], self.turned[y, step - AXES:step])
                near = score + self.rest[x, k] * self.rest[y, k] >= least
                score, x, y = score[near], x[near], y[near]
            # Rounding decides within the slack, so the given vectors are multiplied there.
            edge = np.flatnonzero(score < self.cosine + SLACK)
            score[edge] = (self.rows[x[edge]] * self.rows[y[edge]]).sum(1) / (self.lengths[x[edge]] * self.lengths[y[edge]])
            yield x[score >= self.cosine], y[score >= self.cosine]


def link_counts(tiles: Tiles, first: int, copies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number of links, lowest linked row) of each row.

    The first ``first`` rows are compared with all others, or with each other if there are none.
    """
    n = len(copies)
    links, parent = np.zeros(n, np.int64), np.arange(n)
    for low in range(0, first, TILE):
        left = slice(low, min(low + TILE, first))
        for start in range(first if first < n else low, n, TILE):
            for x, y in tiles.pairs(left, slice(start, min(start + TILE, n))):
                if first == n:
                    x, y = x[x < y], y[x < y]
                np.add.at(links, x, copies[y])
                np.add.at(links, y, copies[x])
                unite(parent, x.copy(), y.copy())
    return links, parent


def cosine_links(different: DataFrame, cosine: float, block: int | None = None) -> DataFrame:
    """(a, b, links) over ``different`` vectors (node, vector, copies), whose nodes are distinct.

    Rows with a null ``b`` give a number of linked copies to be added up; the
    others are links that connect every two vectors with at least this cosine.
    """
    width, n = width_of(different, "vector"), different.count()

    def spread(batch: pa.RecordBatch) -> np.ndarray:
        rows = unit(scaled(batch.column("vector"), width))
        return rows.T @ rows

    moments = summed(different.select("vector"), spread)
    axes = np.eye(width) if moments is None else np.linalg.eigh(moments)[1][:, ::-1]
    blocks = -(-n // (block or int(min(max(32 * n ** 0.5, BLOCK[0]), BLOCK[1])))) or 1

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("block").combine_chunks()
        dealt = table["block"].to_numpy()
        tiles = Tiles(scaled(table["vector"].combine_chunks(), width), axes, cosine)
        links, parent = link_counts(tiles, int((dealt == dealt[0]).sum()), table["copies"].to_numpy())
        counted, joined = np.flatnonzero(links), np.flatnonzero(parent != np.arange(len(parent)))
        node = table["node"].combine_chunks()
        return pa.table({
            "a": pa.concat_arrays([node.take(pa.array(counted)), node.take(pa.array(joined))]),
            "b": pa.concat_arrays([pa.nulls(len(counted), pa.binary()), node.take(pa.array(parent[joined]))]),
            "links": np.r_[links[counted], np.zeros(len(joined), np.int64)]})

    own = F.pmod(F.xxhash64("node"), F.lit(blocks))
    dealt = different.select("node", "vector", "copies", own.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other"))
    pair = F.struct(F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    met = dealt.select(pair.alias("pair"), "node", "vector", "copies", "block")
    return met.groupBy("pair").applyInArrow(compare, "a binary, b binary, links bigint")


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.9, block: int | None = None) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, vector).

    ``n_links`` counts the other rows with at least this cosine, ``component_id``
    is the smallest id that links reach, and the row that has it is kept.
    """
    vectors = vectors.select("vec_id", F.when(
        is_finite(F.col("vector")) & F.exists("vector", lambda c: c != 0), F.col("vector")).alias("vector"))

    def name(batch: pa.RecordBatch) -> list[pa.Array]:
        column = batch.column("vector")
        cells = (None if v is None else np.trim_zeros(np.asarray(v.values, float), "b") + 0.0
                 for v in (x if x.is_valid else None for x in column))
        return [pa.array([None if c is None else blake2b(c.tobytes(), digest_size=16).digest() for c in cells], pa.binary())]

    folder, named = run_dir(vectors.sparkSession, "similar-vectors"), add_columns(vectors, "node binary", name)
    different = stored(named.where("node is not null").groupBy("node").agg(
        F.any_value("vector").alias("vector"), F.count("*").alias("copies"), F.min("vec_id").alias("low")), f"{folder}/different")
    found = stored(cosine_links(different, cosine, block), f"{folder}/links")
    roots = connected_components(found.where("b is not null").select("a", "b"), "similar-vector-links")
    counts = found.where("b is null").groupBy("a").agg(F.sum("links").alias("links"))
    placed = different.drop("vector").join(counts, F.col("node") == F.col("a"), "left").drop("a") \
        .join(roots.withColumnRenamed("node", "a"), F.col("node") == F.col("a"), "left") \
        .select("node", "low", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("root", "node").alias("root"))
    lowest = placed.groupBy("root").agg(F.min("low").alias("component_id"))
    known = placed.join(lowest, "root").select("node", "n_links", "component_id")
    return named.drop("vector").join(known, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")) \
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
