"""Removal of deleted customers' personal data from the landed tables.

Landed tables are append-only, so a customer's old versions outlive the delete.
The rows of a deleted customer go; orders stay for the books, but lose the email.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import payload as P
from tidemark.operators.customers import simple_lower
from tidemark.operators.staging import customer_versions, stg_crm_customers


def _field(name: str) -> Column:
    return P.read_fields("record_value", [name])[name]


def _address(email: Column) -> Column:
    return simple_lower(F.trim(email))


def without_email(value: Column) -> Column:
    """A JSON object as text, with its ``customer_email`` set to null."""
    fields = F.from_json(value, "map<string,variant>")
    return F.to_json(F.to_variant_object(F.transform_values(
        fields, lambda name, v: F.when(name == "customer_email", F.parse_json(F.lit("null"))).otherwise(v))))


def erase_deleted_customers(raw_customers: DataFrame, raw_responses: DataFrame,
                            raw_orders: DataFrame) -> dict[str, DataFrame]:
    """The three raw tables without the data of customers whose newest row is a delete.

    An email that another, present customer has or had is not erased. Applied to
    its own result, this changes nothing.
    """
    versions = customer_versions(raw_customers).select("customer_id", _address(F.col("email")).alias("address"))
    present = stg_crm_customers(raw_customers, apply_deletes=True).select("customer_id")
    erased = versions.select("customer_id").where("customer_id is not null").distinct() \
        .join(present, "customer_id", "left_anti")
    # One row an address: it is erased if only erased customers ever had it.
    addresses = (versions.where("address is not null")
                 .join(erased.withColumn("gone", F.lit(True)), "customer_id", "left")
                 .groupBy("address").agg(F.every(F.coalesce("gone", F.lit(False))).alias("gone"))
                 .where("gone"))

    def others(raw: DataFrame) -> DataFrame:
        return raw.withColumn("customer_id", _field("customer_id")) \
            .join(erased, "customer_id", "left_anti").select(*raw.columns)

    marked = raw_orders.withColumn("address", _address(_field("customer_email"))).join(addresses, "address", "left")
    orders = marked.withColumn("record_value", F.when(F.col("gone"), without_email(F.col("record_value")))
                               .otherwise(F.col("record_value"))).select(*raw_orders.columns)
    return {"raw_crm_customers": others(raw_customers), "raw_crm_campaign_responses": others(raw_responses),
            "raw_ecom_orders": orders}
