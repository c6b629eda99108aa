"""Which customers and email addresses belong to one person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.components import connected_components
from tidemark.operators.customers import simple_lower
from tidemark.operators.staging import customer_versions, order_versions


def _written(email: str) -> Column:
    """An email in lower case; NULL if it is blank."""
    return F.when(F.trim(email) != "", simple_lower(F.col(email)))


def customer_emails(raw_customers: DataFrame) -> DataFrame:
    """(customer_id, email): every email that any version of a customer has."""
    return customer_versions(raw_customers).select("customer_id", _written("email").alias("email")) \
        .where("customer_id is not null and email is not null").distinct()


def order_emails(raw_orders: DataFrame) -> DataFrame:
    """(email): every email that any version of an order has."""
    return order_versions(raw_orders).select(_written("customer_email").alias("email")).where("email is not null").distinct()


def customer_identities(links: DataFrame, emails: DataFrame, customers: DataFrame) -> DataFrame:
    """(member_kind, member, identity_id) of all customers and emails.

    ``links`` (customer_id, email) join customers and emails, through any number
    of steps, to identities. ``emails`` (email) and ``customers`` (customer_id)
    list members that may have no link. An identity is named by its lowest
    customer number, or by its email where it has no customer. An address that
    very many customers share is one node with many links, which are never
    gathered in one task.
    """
    customer = F.concat(F.lit("customer:"), "customer_id")
    email = F.concat(F.lit("email:"), "email")
    roots = connected_components(links.select(customer.alias("a"), email.alias("b")), "customer-identities")
    members = links.select(customer.alias("node")).union(links.select(email)).union(customers.select(customer)) \
        .union(emails.select(email)).where("node is not null").distinct()
    kind, member = F.substring_index("node", ":", 1), F.expr("substr(node, instr(node, ':') + 1)")
    placed = members.join(roots, "node", "left").select(
        F.coalesce("root", "node").alias("root"), kind.alias("member_kind"), member.alias("member"))
    number = F.col("member").try_cast("decimal(38,0)")
    lowest = F.min(F.when(F.col("member_kind") == "customer", F.struct(number.isNull(), number, "member")))
    named = placed.groupBy("root").agg(F.coalesce(lowest["member"], F.min("member")).alias("identity_id"))
    return placed.join(named, "root").select("member_kind", "member", "identity_id")
