"""Everything the landed tables hold about each customer, for requests for access to personal data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import payload as P
from tidemark.operators.customers import simple_lower

MESSAGE = ("kafka_topic", "kafka_partition", "kafka_offset")
EXPORT_COLUMNS = ("customer_id", "raw_table", *MESSAGE, "loaded_at", "record_value")


def _with_field(raw: DataFrame, name: str, as_name: str) -> DataFrame:
    return raw.withColumn(as_name, P.read_fields("record_value", [name])[name])


def _address(email: Column) -> Column:
    return simple_lower(F.trim(email))


def _first_copies(messages: DataFrame) -> DataFrame:
    """One row for each customer and message: of its copies, the one that was loaded first."""
    copy = F.struct("loaded_at", "record_value")
    return messages.groupBy("customer_id", "raw_table", *MESSAGE).agg(
        F.min_by(copy, F.struct(F.col("loaded_at").isNull(), copy)).alias("m")) \
        .select("customer_id", "raw_table", *MESSAGE, "m.loaded_at", "m.record_value")


def customer_data_export(raw_customers: DataFrame, raw_responses: DataFrame, raw_orders: DataFrame,
                         raw_items: DataFrame) -> DataFrame:
    """One row for each customer and landed message about them, with the message as it landed.

    Old versions and deletes count too. Orders belong to everybody who ever had
    the email of one of their rows, and order lines follow such orders. Emails
    are compared in lower case without blanks around them.
    """
    profiles = _with_field(raw_customers, "customer_id", "customer_id").where("customer_id is not null")
    customers = profiles.select("customer_id").distinct()
    emails = _with_field(profiles, "email", "email").select("customer_id", _address(F.col("email")).alias("address")) \
        .where("address <> ''").distinct()
    responses = _with_field(raw_responses, "customer_id", "customer_id").join(customers, "customer_id", "left_semi")
    orders = _with_field(raw_orders, "customer_email", "address") \
        .withColumn("address", _address(F.col("address"))).where("address <> ''").join(emails, "address")
    owners = _with_field(orders, "order_id", "order_id").where("order_id is not null") \
        .select("customer_id", "order_id").distinct()
    items = _with_field(raw_items, "order_id", "order_id").where("order_id is not null").join(owners, "order_id")
    parts = {"raw_crm_customers": profiles, "raw_crm_campaign_responses": responses,
             "raw_ecom_orders": orders, "raw_ecom_order_items": items}
    rows = None
    for name, part in parts.items():
        part = part.withColumn("raw_table", F.lit(name)).select(*EXPORT_COLUMNS)
        rows = part if rows is None else rows.unionByName(part)
    return _first_copies(rows)


def write_export(export: DataFrame, path: str, buckets: int = 64) -> DataFrame:
    """Store an export so that one customer's rows are read from one part of one folder.

    ``bucket`` is the customer's hash modulo ``buckets``; files are sorted by
    customer, so a reader that names both skips all other data.
    """
    bucket = F.pmod(F.xxhash64("customer_id"), F.lit(buckets)).cast("int")
    # Rows are dealt out by customer, not by folder: a folder may then have several files, written side by side.
    export.withColumn("bucket", bucket).repartition("bucket", "customer_id") \
        .sortWithinPartitions("bucket", "customer_id").write.partitionBy("bucket").parquet(path)
    return export.sparkSession.read.parquet(path)
