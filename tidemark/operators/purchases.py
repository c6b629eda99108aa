"""Orders beside what was true of the buyer when they were placed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.customers import simple_lower
from tidemark.operators.latest import VERSION_ORDER


def orders_with_customer_at_purchase(completed: DataFrame, customers: DataFrame, versions: DataFrame) -> DataFrame:
    """Each order with each customer of its email, as that customer was on the order's day.

    ``customers`` are the current ones, ``versions`` all rows ever landed. The
    version of a day is the one updated last up to its end, whenever it was
    loaded. Orders of no customer keep one row with NULLs.

    Days on which a customer changed and days on which they ordered are merged
    to one time line for each customer, along which the last change is carried.
    It has at most one row a day of each kind, however many orders share an address.
    """
    orders = completed.select("order_id", "order_date", "total_amount", simple_lower(F.col("customer_email")).alias("email"))
    people = customers.where("customer_id is not null and email is not null").select(
        "customer_id", simple_lower(F.col("email")).alias("email"))
    newest = F.max(F.struct("updated_at", *VERSION_ORDER, "segment", "lifecycle_stage"))
    changes = versions.where("customer_id is not null and updated_at is not null") \
        .groupBy("customer_id", F.to_date("updated_at").alias("day")).agg(newest.alias("version"))
    bought = orders.select("email", "order_date").where("order_date is not null").distinct() \
        .join(people, "email").select("customer_id", F.col("order_date").alias("day")).distinct()
    line = changes.withColumn("asked", F.lit(False)).unionByName(
        bought.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    so_far = Window.partitionBy("customer_id").orderBy("day", "asked").rowsBetween(Window.unboundedPreceding, 0)
    known = line.withColumn("version", F.last("version", ignorenulls=True).over(so_far)).where("asked") \
        .select("customer_id", F.col("day").alias("order_date"), "version")
    return orders.join(people, "email", "left").join(known, ["customer_id", "order_date"], "left").select(
        "order_id", "customer_id", "order_date", "total_amount", F.col("version.updated_at").alias("version_at"),
        "version.segment", "version.lifecycle_stage")
