"""A keyed result table maintained from a stream's per-batch updates.

Each micro-batch of an update-mode aggregation carries the new values of the
keys it changed. ``KeyedTable`` stores them merge-on-read: a batch writes only
its changed rows, to a folder named by its batch id, so a write costs the size
of the batch, not of the table. Replaying a batch after a failure overwrites
the same folder with the same rows, so the sink is idempotent by batch id.
Readers take, per key, the row of the highest batch. ``compact`` folds the
batches into a base snapshot; readers then start from the newest base and
read only the batches after it (earlier folders are left in place).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidemark.operators.latest import latest_per_key
from tidemark.sources.tables import RAW_ENVELOPE_SCHEMA
from tidemark.storage import list_dirs, path_exists

PREFIX = "batch="
BASE = "base="
BATCH_COLUMN = "_batch"
# Batches between two base snapshots, which bounds what a reader has to scan.
COMPACT_EVERY = 50


class KeyedTable:
    """Merge-on-read updates of a table keyed by ``keys`` under ``root``."""

    def __init__(self, root: str, keys: list[str]):
        self.root = root.rstrip("/")
        self.keys = keys

    def _complete(self, spark: SparkSession, prefix: str) -> list[int]:
        ids = []
        for name in list_dirs(spark, self.root):
            if name.startswith(prefix) and path_exists(spark, f"{self.root}/{name}/_SUCCESS"):
                ids.append(int(name[len(prefix):]))
        return sorted(ids)

    def _path(self, batch_id: int, prefix: str = PREFIX) -> str:
        return f"{self.root}/{prefix}{batch_id:012d}"

    def merge(self, updates: DataFrame, batch_id: int) -> None:
        """foreachBatch handler: store the batch's changed rows under its id."""
        updates.write.mode("overwrite").parquet(self._path(batch_id))
        if (batch_id + 1) % COMPACT_EVERY == 0:
            self.compact(updates.sparkSession)

    def latest(self, spark: SparkSession) -> DataFrame | None:
        """The current table: each key's row from its most recent batch."""
        bases = self._complete(spark, BASE)
        start = bases[-1] if bases else -1
        paths = [self._path(start, BASE)] if bases else []
        paths += [self._path(i) for i in self._complete(spark, PREFIX) if i > start]
        if not paths:
            return None
        # One scan, however many batches there are; a row's folder names its batch.
        folder = F.regexp_extract(F.col("_metadata.file_path"), r"/(?:base|batch)(?:=|%3D)([0-9]+)/[^/]*$", 1)
        rows = spark.read.option("recursiveFileLookup", "true").parquet(*paths) \
            .withColumn(BATCH_COLUMN, folder.cast("bigint"))
        return latest_per_key(rows, self.keys, order=(BATCH_COLUMN,)).drop(BATCH_COLUMN)

    def compact(self, spark: SparkSession) -> None:
        """Fold everything up to the newest batch into a base snapshot."""
        batches = self._complete(spark, PREFIX)
        bases = self._complete(spark, BASE)
        if not batches or (bases and bases[-1] >= batches[-1]):
            return
        self.latest(spark).write.mode("overwrite").parquet(self._path(batches[-1], BASE))


class OnceTable:
    """Broker messages stored once each, however often and however late they are delivered again.

    A batch leaves out what earlier batches have stored. It looks only at their
    offsets, and only in the blocks of offsets that it touches, so the stream
    itself keeps no state. A batch is stored under its id and only compared with
    lower ones: replayed after a stop, it stores the same messages again in the
    same place.
    """

    MESSAGE = ["kafka_topic", "kafka_partition", "kafka_offset"]

    def __init__(self, root: str, block: int = 1_000_000):
        self.root, self.block = root.rstrip("/"), block

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        """foreachBatch handler: store the messages of a batch that no earlier batch has."""
        spark = rows.sparkSession
        new = rows.withColumn("block", F.floor(F.col("kafka_offset") / self.block)).dropDuplicates(self.MESSAGE)
        if path_exists(spark, self.root):
            low, high = new.agg(F.min("block"), F.max("block")).first()
            # An empty batch has no blocks, and then nothing to compare.
            known = self._stored(spark).where((F.col("batch") < batch_id) & F.col("block").between(low or 0, high or 0))
            new = new.join(known.select(*self.MESSAGE), self.MESSAGE, "left_anti")
        new.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("block") \
            .parquet(f"{self.root}/batch={batch_id}")

    def _stored(self, spark: SparkSession) -> DataFrame:
        schema = StructType([*RAW_ENVELOPE_SCHEMA.fields, StructField("batch", LongType()), StructField("block", LongType())])
        return spark.read.schema(schema).parquet(self.root)

    def read(self, spark: SparkSession) -> DataFrame:
        """All stored messages."""
        return self._stored(spark).drop("batch", "block")
