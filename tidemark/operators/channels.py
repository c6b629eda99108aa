"""Traffic-channel rollup of analytics sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.metrics import channel_group, guarded_ratio
from tidemark.operators.ads import latest_report_rows
from tidemark.operators.staging import stg_ga_sessions

ATTRIBUTION_KEYS = ["session_date", "source", "medium", "campaign"]
ATTRIBUTION_COLUMNS = ["session_date", "source", "medium", "campaign", "channel_group",
                       "sessions", "users", "new_users", "pageviews", "avg_bounce_rate",
                       "avg_session_duration", "conversions", "conversion_rate",
                       "sessions_per_user", "pages_per_session"]
# Natural key of an analytics report row, as payload field names.
GA_NATURAL_KEY = ("date", "source", "medium", "campaign")


def channel_aggregates(sessions: DataFrame) -> DataFrame:
    """Sums and unweighted means per day, source, medium and campaign."""
    return sessions.groupBy(*ATTRIBUTION_KEYS).agg(
        F.sum("sessions").alias("sessions"),
        F.sum("users").alias("users"),
        F.sum("new_users").alias("new_users"),
        F.sum("pageviews").alias("pageviews"),
        F.avg("bounce_rate").alias("avg_bounce_rate"),
        F.avg("avg_session_duration").alias("avg_session_duration"),
        F.sum("goal_completions").alias("conversions"),
    )


def channel_metrics(aggregates: DataFrame) -> DataFrame:
    """Channel group and conversion ratios over the per-group aggregates.

    The channel group depends only on grouping keys, so it is computed once per
    output row instead of once per session row.
    """
    c = F.col
    return aggregates.select(
        *ATTRIBUTION_KEYS,
        channel_group(c("source"), c("medium")).alias("channel_group"),
        "sessions", "users", "new_users", "pageviews", "avg_bounce_rate",
        "avg_session_duration", "conversions",
        guarded_ratio(c("conversions"), c("sessions"), 4, 100).alias("conversion_rate"),
        guarded_ratio(c("sessions"), c("users"), 2).alias("sessions_per_user"),
        guarded_ratio(c("pageviews"), c("sessions"), 2).alias("pages_per_session"),
    )


def marketing_attribution(raw_sessions: DataFrame) -> DataFrame:
    """Daily traffic-channel rollup over every landed analytics row."""
    return channel_metrics(channel_aggregates(stg_ga_sessions(raw_sessions)))


def marketing_attribution_deduped(raw_sessions: DataFrame) -> DataFrame:
    """The same rollup counting each report row once, from its newest landed copy."""
    latest = latest_report_rows(raw_sessions, GA_NATURAL_KEY)
    return channel_metrics(channel_aggregates(stg_ga_sessions(latest)))


def channel_revenue_attribution(completed: DataFrame, attribution: DataFrame) -> DataFrame:
    """Per day: orders and revenue of each shop channel, and sessions of each channel group.

    ``conversion_share`` is a channel's part of the day's conversions on its own
    side. Both sides are summed to one row a day and channel before the window.
    """
    zero = F.lit(0).cast("bigint")
    shop = completed.groupBy(F.col("order_date").alias("day"), "channel").agg(
        F.count(F.lit(1)).alias("conversions"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(22,2)").alias("revenue")).select(
        "day", F.lit("shop_channel").alias("channel_kind"), "channel",
        F.lit(None).cast("bigint").alias("sessions"), "conversions", "revenue")
    groups = attribution.groupBy(F.col("session_date").alias("day"), F.col("channel_group").alias("channel")).agg(
        F.coalesce(F.sum("sessions"), zero).alias("sessions"),
        F.coalesce(F.sum("conversions"), zero).alias("conversions")).select(
        "day", F.lit("channel_group").alias("channel_kind"), "channel", "sessions", "conversions",
        F.lit(None).cast("decimal(22,2)").alias("revenue"))
    total = F.sum("conversions").over(Window.partitionBy("day", "channel_kind"))
    return shop.unionByName(groups).withColumn("conversion_share", F.when(
        total > 0, F.col("conversions").cast("double") / total).otherwise(F.lit(0.0)))
