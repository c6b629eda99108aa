"""Dashboard figures computed from the marts and the raw change tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.metrics import round_half_away


def headline_kpis(profile: DataFrame, daily: DataFrame, as_of: str = "2024-06-30") -> DataFrame:
    """Customer count, month-to-date ad spend and blended return on ad spend.

    Both inputs feed one aggregation over their union, so the single output row
    comes from one plan without joining two one-row results.
    """
    day = F.lit(as_of).cast("date")
    customers = profile.select(F.col("customer_id"),
                               F.lit(None).cast("date").alias("ad_date"),
                               F.lit(None).cast("decimal(22,2)").alias("cost"),
                               F.lit(None).cast("double").alias("conversion_value"))
    ads = daily.select(F.lit(None).cast("string").alias("customer_id"), "ad_date", "cost",
                       "conversion_value")
    both = customers.unionByName(ads)
    in_month = (F.col("ad_date") >= F.trunc(day, "month")) & (F.col("ad_date") <= day)
    totals = both.agg(
        F.count_distinct("customer_id").alias("customers"),
        F.sum(F.when(in_month, F.col("cost"))).alias("_mtd"),
        F.sum("cost").alias("_cost"),
        F.sum("conversion_value").alias("_value"))
    return totals.select(
        "customers",
        F.coalesce(F.col("_mtd"), F.lit(0)).cast("decimal(22,2)").alias("mtd_spend"),
        F.when(F.col("_cost") > 0, round_half_away(F.col("_value") / F.col("_cost"), 2))
        .otherwise(F.lit(0.0)).alias("blended_roas"))


def cdc_events_per_hour(change_tables: list[DataFrame]) -> DataFrame:
    """Landed change rows per hour of load time across the change tables."""
    times = reduce(DataFrame.unionByName, [t.select("loaded_at") for t in change_tables])
    return (times.groupBy(F.date_trunc("hour", "loaded_at").cast("timestamp_ntz")
                          .alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("change_rows")))
