"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.storage import run_dir


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written as a table and read back, which ends its lineage."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _stars(links: DataFrame, large: bool) -> DataFrame:
    """Point the neighbours of each node at the smallest node among them.

    The large step moves larger neighbours, the small step the others. Minima
    are aggregated before they are joined back, so a node with very many
    neighbours is never gathered in one task.
    """
    both = links.union(links.select("b", "a")) if large else links
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    moved = both.join(lowest, "a")
    if large:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    return (moved.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(lowest.select("a", F.col("low").alias("b"))).where("a > b").distinct())


def connected_components(links: DataFrame, name: str = "components") -> DataFrame:
    """(node, root) for every linked node but the roots; a root is its component's smallest node.

    ``links`` has two columns of one orderable type. Null ends and links of a
    node to itself are ignored. Each pass is stored in the shared folder, and
    the passes grow with the logarithm of the number of nodes.
    """
    folder = run_dir(links.sparkSession, name)
    x, y = links.columns
    links = stored(links.select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b"))
                   .where(F.col(x).isNotNull() & F.col(y).isNotNull() & (F.col("a") > F.col("b")))
                   .distinct(), f"{folder}/0")
    before, turn = None, 0
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.toDF("node", "root")
        before, turn = now, turn + 1
        links = stored(_stars(_stars(links, True), False), f"{folder}/{turn}")
