"""Closed months as they were reported: how late rows and refunds change them afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.latest import VERSION_ORDER


def revenue_as_reported(order_versions: DataFrame, first: str = "2022-08-01", last: str = "2024-07-01") -> DataFrame:
    """Completed orders and revenue per order month, as known at each month start from ``first`` to ``last``.

    Each landed version is first known at the month start after it landed, and
    stands until a newer one is known. Only the newest version of an order in
    each of these months is shuffled, so repeated deliveries cost nothing and no
    order has more rows than there are months.
    """
    start, end = (F.lit(day).cast("date") for day in (first, last))
    known_at = F.greatest(start, F.add_months(F.trunc("loaded_at", "month"), 1))
    newest = order_versions.where(F.col("loaded_at").isNotNull()).withColumn("known_at", known_at) \
        .where(F.col("known_at") <= end).groupBy("order_id", "known_at").agg(
            F.max_by(F.struct("status", "order_date", "total_amount"), F.struct(*VERSION_ORDER)).alias("v"))
    following = F.lead("known_at").over(Window.partitionBy("order_id").orderBy("known_at"))
    until = F.coalesce(F.add_months(following, -1), end)
    stands = newest.withColumn("until", until).where("v.status = 'completed'").select(
        F.explode(F.sequence("known_at", "until", F.expr("interval 1 month"))).alias("known_at"), "v")
    return stands.groupBy("known_at", F.trunc("v.order_date", "month").alias("order_month")).agg(
        F.count("*").alias("orders"),
        F.sum(F.coalesce("v.total_amount", F.lit(0))).cast("decimal(22,2)").alias("revenue"))
