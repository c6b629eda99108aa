"""Newest version of each key in an append-only change table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A row is newer when it was loaded later; rows of one load batch are ordered
# by their broker position. Rows equal on all three are copies of one message.
VERSION_ORDER = ("loaded_at", "kafka_partition", "kafka_offset")


def newest_first(order: tuple[str, ...] = VERSION_ORDER) -> list[Column]:
    return [F.col(c).desc_nulls_last() for c in order]


def latest_per_key(df: DataFrame, keys: list[str] | tuple[str, ...],
                   order: tuple[str, ...] = VERSION_ORDER) -> DataFrame:
    """Keep one row per key: the newest by ``order``. NULL keys form one group.

    Planned as a top-1 window: Spark inserts a partial group limit before the
    shuffle, so a key with many versions is trimmed on the map side.
    """
    w = Window.partitionBy(*keys).orderBy(*newest_first(order))
    return (df.withColumn("_version_rank", F.row_number().over(w))
            .filter(F.col("_version_rank") == 1)
            .drop("_version_rank"))
