"""Streaming jobs over landed raw tables and broker messages.

Each ``*_stream`` function turns a streaming DataFrame into the streaming
result (no sink attached), so it can be tested, explained or sent to any
sink. ``run_to_table`` attaches the keyed snapshot sink with a checkpoint and
runs it; with ``available_now`` it processes everything present and stops, and
a later call resumes from the checkpoint.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ads import ROI_COLUMNS, roi_metrics, unify
from tidemark.operators.channels import ATTRIBUTION_KEYS, channel_aggregates, channel_metrics
from tidemark.operators.landing import change_messages_per_hour, to_envelope
from tidemark.operators.staging import (CUSTOMER_COLUMNS, customer_versions, stg_fb_ads,
                                        stg_ga_sessions, stg_google_ads)
from tidemark.streaming.sinks import KeyedTable, OnceTable

ORDER = ["loaded_at", "kafka_partition", "kafka_offset"]


def latest_customers_stream(raw_stream: DataFrame) -> DataFrame:
    """Current state per customer: keep the newest row of each key seen so far.

    The state store holds one row per customer; the newest row wins by
    (loaded_at, partition, offset), so arrival order and batch split do not
    matter.
    """
    rows = customer_versions(raw_stream)
    fields = [c for c in CUSTOMER_COLUMNS if c != "customer_id" and c != "loaded_at"]
    newest = F.max(F.struct(*[F.col(c) for c in ORDER], *[F.col(c) for c in fields]))
    agg = rows.groupBy("customer_id").agg(newest.alias("n"))
    return agg.select("customer_id", *[F.col("n." + c).alias(c) for c in fields],
                      F.col("n.loaded_at").alias("loaded_at"))


def channel_sessions_stream(raw_stream: DataFrame) -> DataFrame:
    """Traffic-channel rollup maintained over a stream of analytics rows.

    No watermark: late rows still update their day, and state holds one row
    per day, source, medium and campaign.
    """
    return channel_metrics(channel_aggregates(stg_ga_sessions(raw_stream)))


def campaign_spend_stream(google_stream: DataFrame, fb_stream: DataFrame) -> DataFrame:
    """Campaign return maintained over both ad report streams."""
    rows = unify(stg_google_ads(google_stream), stg_fb_ads(fb_stream), with_ratios=False)
    totals = rows.groupBy("campaign_name", "platform").agg(
        F.min("ad_date").alias("campaign_start"),
        F.max("ad_date").alias("campaign_end"),
        F.sum("cost").cast("decimal(32,2)").alias("total_spend"),
        F.sum("impressions").alias("total_impressions"),
        F.sum("clicks").alias("total_clicks"),
        F.sum("conversions").alias("total_conversions"),
        F.sum("conversion_value").alias("total_conversion_value"))
    return roi_metrics(totals).select(*ROI_COLUMNS)


def change_messages_per_hour_stream(message_stream: DataFrame) -> DataFrame:
    """Running count of change messages per hour of message time."""
    return change_messages_per_hour(message_stream)


KEYS = {
    "latest_customers": ["customer_id"],
    "channel_sessions": ATTRIBUTION_KEYS,
    "campaign_spend": ["campaign_name", "platform"],
    "change_messages_per_hour": ["hour_start"],
}


def run_to_table(result: DataFrame, keys: list[str], table_root: str, checkpoint: str,
                 available_now: bool = True, query_name: str | None = None):
    """Run an update-mode streaming result into a keyed snapshot table.

    Returns the started query (already finished when ``available_now``).
    """
    table = KeyedTable(table_root, keys)
    writer = (result.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(table.merge))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def land_messages(message_stream: DataFrame, raw_root: str, rejected_root: str,
                  checkpoint_root: str, available_now: bool = True,
                  interval: str = "1 second", routes: dict[str, str] | None = None):
    """Land routed JSON messages into raw tables; set aside the rest.

    Two file-sink queries read the same source: landed rows append to
    ``raw_root`` partitioned by raw table and load date (a table's folder is
    created by its first write; readers of recent loads prune to recent date
    folders, see ``tidemark.sources.tables.read_landed``), and unparseable
    values go to ``rejected_root`` with their topic, partition and offset. The file sink commits output and source
    offsets together in its checkpoint, so a restart neither loses nor repeats
    a message. Run continuously, a micro-batch starts every ``interval``; cap
    the batch size on the source (``maxOffsetsPerTrigger`` or
    ``maxFilesPerTrigger``).
    """
    from tidemark.operators.landing import unparseable_messages

    landed = (to_envelope(message_stream, routes=routes)
              .withColumn("load_date", F.to_date("loaded_at")))
    rejected = unparseable_messages(message_stream, routes)
    queries = []
    for df, out, name, parts in ((landed, raw_root, "landed", ["raw_table", "load_date"]),
                                 (rejected, rejected_root, "rejected", [])):
        writer = (df.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", f"{checkpoint_root}/{name}")
                  .option("path", out))
        if parts:
            writer = writer.partitionBy(*parts)
        writer = (writer.trigger(availableNow=True) if available_now
                  else writer.trigger(processingTime=interval))
        queries.append(writer.start())
    if available_now:
        for q in queries:
            q.awaitTermination()
    return queries


def store_once(raw_streams: list[DataFrame], table_root: str, checkpoint: str, available_now: bool = True):
    """Store each broker message of some raw streams once; see ``OnceTable``."""
    rows = reduce(DataFrame.unionByName, raw_streams)
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(OnceTable(table_root).merge)
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query
