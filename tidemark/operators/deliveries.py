"""Which broker messages never reached the raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTITION = ["kafka_topic", "kafka_partition"]
BLOCK = 1_000_000


def missing_offset_ranges(raw_tables: list[DataFrame], waiting: DataFrame, block: int = BLOCK) -> DataFrame:
    """Every unbroken run of offsets between two known ones of a topic partition.

    An offset is known if a raw row has it or a message still ``waiting`` at the
    broker does. ``loaded_before`` is when the message before the run was first
    loaded, NULL if it only waits.

    Neighbours are looked up within blocks of offsets, so that a long partition
    is spread over tasks. Only the first offset of each block is compared across
    blocks.
    """
    known = reduce(DataFrame.unionByName, [t.select(*PARTITION, "kafka_offset", "loaded_at") for t in raw_tables]).unionByName(
        waiting.select(F.col("topic").alias("kafka_topic"), F.col("partition").alias("kafka_partition"),
                       F.col("offset").alias("kafka_offset"), F.lit(None).cast("timestamp_ntz").alias("loaded_at")))
    blocks = [*PARTITION, "block"]
    offsets = known.withColumn("block", F.floor(F.col("kafka_offset") / block)) \
        .groupBy(*blocks, "kafka_offset").agg(F.min("loaded_at").alias("loaded_before"))
    following = F.lead("kafka_offset").over(Window.partitionBy(*blocks).orderBy("kafka_offset"))
    first = offsets.groupBy(*blocks).agg(F.min("kafka_offset").alias("first"))
    later = first.select(*blocks, F.lead("first").over(Window.partitionBy(*PARTITION).orderBy("block")).alias("later"))
    ends = offsets.withColumn("next", following)
    # The last offset of a block is followed by the first one of the next block that has any.
    found = ends.where("next > kafka_offset + 1").unionByName(
        ends.where("next is null").drop("next").join(later.withColumnRenamed("later", "next"), blocks)
        .where("next > kafka_offset + 1"))
    return found.select(*PARTITION, (F.col("kafka_offset") + 1).alias("first_offset"), (F.col("next") - 1).alias("last_offset"),
                        (F.col("next") - F.col("kafka_offset") - 1).alias("messages"), "loaded_before")
