"""Declared schemas and readers for the inputs.

Reads always pass the declared schema, so no job infers a schema by sampling
files, and Parquet column pruning and filter pushdown apply to every scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

from tidemark.storage import is_dir

# The envelope every landed raw table shares.
RAW_ENVELOPE_SCHEMA = T.StructType([
    T.StructField("record_key", T.StringType()),
    T.StructField("record_value", T.StringType()),
    T.StructField("kafka_topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

# Messages as a broker source delivers them.
TOPIC_MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
])

# Saved HTTP responses of report extraction runs.
API_RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("window_start", T.StringType()),
    T.StructField("window_end", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

CHANGE_TABLES = ("raw_crm_customers", "raw_crm_campaign_responses",
                 "raw_ecom_orders", "raw_ecom_order_items")
REPORT_TABLES = ("raw_ga_sessions", "raw_google_ads", "raw_fb_ads")
RAW_TABLES = CHANGE_TABLES + REPORT_TABLES


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under the folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One landed raw table, with the envelope schema."""
    return spark.read.schema(RAW_ENVELOPE_SCHEMA).parquet(table_path(base, name))


def read_landed(spark: SparkSession, root: str, table: str, since=None) -> DataFrame:
    """One raw table from a landing folder (partitioned by raw table and load date),
    in the shared envelope, payload as JSON text.

    With ``since`` (a timestamp or its text), only rows loaded at or after it
    are read; the condition on the load-date partition prunes whole folders
    before any file is opened.
    """
    rows = spark.read.parquet(root).filter(F.col("raw_table") == table)
    if since is not None:
        start = F.lit(since).cast("timestamp_ntz")
        rows = rows.filter((F.col("load_date") >= F.to_date(start))
                           & (F.col("loaded_at") >= start))
    # Landed payloads are stored parsed; the shared envelope carries JSON text.
    value = F.col("record_value")
    if isinstance(rows.schema["record_value"].dataType, T.VariantType):
        value = F.to_json(value)
    return rows.select(*[value.alias(f.name) if f.name == "record_value" else F.col(f.name)
                         for f in RAW_ENVELOPE_SCHEMA.fields])


def read_messages(spark: SparkSession, base: str) -> DataFrame:
    """Broker messages not yet landed, as a batch."""
    return spark.read.schema(TOPIC_MESSAGE_SCHEMA).parquet(table_path(base, "topic_messages"))


def read_api_responses(spark: SparkSession, base: str) -> DataFrame:
    """Saved report API responses."""
    return spark.read.schema(API_RESPONSE_SCHEMA).parquet(table_path(base, "api_responses"))


def stream_path(spark: SparkSession, path: str) -> str:
    """The path a file stream should watch for a table.

    A table stored as a folder is watched as is (new files in it are new
    input). A table stored as one file is watched through a glob that matches
    exactly that file, since a file stream needs a folder or a pattern.
    """
    if is_dir(spark, path):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def _file_stream(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    """A stream reader that takes all waiting files at once, or a stated number."""
    reader = spark.readStream
    return reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader


def stream_raw(spark: SparkSession, base: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A landed raw table read as a file stream."""
    return (_file_stream(spark, files_per_batch).schema(RAW_ENVELOPE_SCHEMA)
            .parquet(stream_path(spark, table_path(base, name))))


def stream_messages(spark: SparkSession, base: str, files_per_batch: int | None = None) -> DataFrame:
    """Broker messages read as a stream with the broker source's columns."""
    return (_file_stream(spark, files_per_batch).schema(TOPIC_MESSAGE_SCHEMA)
            .parquet(stream_path(spark, table_path(base, "topic_messages"))))


def stream_kafka(spark: SparkSession, bootstrap_servers: str, topics: list[str],
                 starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None
                 ) -> DataFrame:
    """Broker messages from Kafka, with the same columns as ``stream_messages``.

    Needs the Spark Kafka source package on the cluster. Starts at the
    earliest offset by default, as a first landing run should.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(
        "key", "value", "topic", "partition", "offset",
        F.col("timestamp").cast("timestamp_ntz").alias("timestamp"))


def read_database_table(spark: SparkSession, url: str, table: str, properties: dict,
                        partition_column: str | None = None, lower: int | None = None,
                        upper: int | None = None, partitions: int = 1) -> DataFrame:
    """A source database table read in parallel slices of ``partition_column``."""
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                           upperBound=upper, numPartitions=partitions, properties=properties)
