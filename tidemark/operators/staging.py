"""Typed current-state views over the landed raw tables.

Change tables (customers, orders, order items) keep the newest version of each
key; deletes are kept as rows unless asked otherwise. Report tables (sessions,
search ads, social ads) keep every landed copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import payload as P
from tidemark.operators.latest import VERSION_ORDER, latest_per_key

CUSTOMER_COLUMNS = ["customer_id", "email", "first_name", "last_name", "company",
                    "industry", "segment", "lifecycle_stage", "lead_source",
                    "created_at", "updated_at", "loaded_at"]
ORDER_COLUMNS = ["order_id", "customer_email", "order_date", "status", "total_amount",
                 "discount_amount", "shipping_amount", "payment_method", "channel",
                 "loaded_at"]
ORDER_ITEM_COLUMNS = ["order_item_id", "order_id", "product_id", "quantity", "unit_price",
                      "discount", "loaded_at", "line_total"]
GA_SESSION_COLUMNS = ["session_date", "source", "medium", "campaign", "sessions", "users",
                      "new_users", "pageviews", "bounce_rate", "avg_session_duration",
                      "goal_completions", "loaded_at"]
GOOGLE_ADS_COLUMNS = ["ad_date", "campaign_id", "campaign_name", "ad_group_id",
                      "ad_group_name", "impressions", "clicks", "cost", "conversions",
                      "conversion_value", "platform", "loaded_at"]
FB_ADS_COLUMNS = ["ad_date", "campaign_id", "campaign_name", "adset_id", "adset_name",
                  "impressions", "clicks", "cost", "conversions", "conversion_value",
                  "reach", "frequency", "platform", "loaded_at"]

ENVELOPE = list(VERSION_ORDER)


def _fields(raw: DataFrame, names: list[str], variant_names: tuple[str, ...] = (),
            keep: list[str] = ENVELOPE) -> DataFrame:
    """Parse each payload once into a struct ``j`` of the named fields."""
    return raw.select(P.read_fields("record_value", names, variant_names).alias("j"), *keep)


def _f(name: str):
    return F.col("j")[name]


def _current(rows: DataFrame, key: str, columns: list[str], apply_deletes: bool) -> DataFrame:
    latest = latest_per_key(rows, [key])
    if apply_deletes:
        latest = latest.filter(~F.coalesce(F.col("_deleted") == "true", F.lit(False)))
    return latest.select(*columns)


# --- CRM customers -----------------------------------------------------------

CUSTOMER_TEXT = ["customer_id", "email", "first_name", "last_name", "company", "industry",
                 "segment", "lifecycle_stage", "lead_source"]


def customer_versions(raw: DataFrame) -> DataFrame:
    """Every landed customer row, typed, with its envelope and delete flag."""
    rows = _fields(raw, CUSTOMER_TEXT + ["created_at", "updated_at", "__deleted"],
                   variant_names=("created_at", "updated_at"))
    return rows.select(
        *[_f(c).alias(c) for c in CUSTOMER_TEXT],
        P.as_timestamp(_f("created_at")).alias("created_at"),
        P.as_timestamp(_f("updated_at")).alias("updated_at"),
        _f("__deleted").alias("_deleted"),
        *ENVELOPE,
    )


def stg_crm_customers(raw: DataFrame, apply_deletes: bool = False) -> DataFrame:
    """Current state of each CRM customer; a deleted customer shows its last row."""
    return _current(customer_versions(raw), "customer_id", CUSTOMER_COLUMNS, apply_deletes)


def current_customers_without_deletes(raw: DataFrame) -> DataFrame:
    """Current CRM customers, dropping keys whose newest row is a delete."""
    return stg_crm_customers(raw, apply_deletes=True)


def customers_as_of(raw: DataFrame, as_of: str = "2024-01-01 00:00:00") -> DataFrame:
    """Current customers as they stood from the rows landed before ``as_of``."""
    cutoff = F.lit(as_of).cast("timestamp_ntz")
    return current_customers_without_deletes(raw.filter(F.col("loaded_at") < cutoff))


# --- Shop orders and order lines ----------------------------------------------

def order_versions(raw: DataFrame) -> DataFrame:
    """Every landed order row, typed; the order date may be text or a day count."""
    names = ["order_id", "customer_email", "order_date", "status", "total_amount",
             "discount_amount", "shipping_amount", "payment_method", "channel", "__deleted"]
    return _fields(raw, names, variant_names=("order_date",)).select(
        _f("order_id").alias("order_id"),
        _f("customer_email").alias("customer_email"),
        P.as_date(_f("order_date")).alias("order_date"),
        _f("status").alias("status"),
        P.as_decimal(_f("total_amount"), 12, 2).alias("total_amount"),
        P.as_decimal(_f("discount_amount"), 12, 2).alias("discount_amount"),
        P.as_decimal(_f("shipping_amount"), 12, 2).alias("shipping_amount"),
        _f("payment_method").alias("payment_method"),
        _f("channel").alias("channel"),
        _f("__deleted").alias("_deleted"),
        *ENVELOPE,
    )


def stg_ecom_orders(raw: DataFrame, apply_deletes: bool = False) -> DataFrame:
    """Current state of each shop order."""
    return _current(order_versions(raw), "order_id", ORDER_COLUMNS, apply_deletes)


def completed_orders(orders: DataFrame) -> DataFrame:
    """Orders whose current status is exactly 'completed' (after picking the newest row)."""
    return orders.filter(F.col("status") == "completed")


def line_total(unit_price, quantity, discount):
    """unit_price × quantity × (1 − discount), exact, then rounded to cents."""
    exact = unit_price * quantity.cast("decimal(20,0)") * (1 - F.coalesce(discount, F.lit(0)))
    return exact.try_cast("decimal(12,2)")


def order_item_versions(raw: DataFrame) -> DataFrame:
    """Every landed order line, typed, with its line total."""
    names = ["order_item_id", "order_id", "product_id", "quantity", "unit_price", "discount",
             "__deleted"]
    rows = _fields(raw, names).select(
        _f("order_item_id").alias("order_item_id"),
        _f("order_id").alias("order_id"),
        _f("product_id").alias("product_id"),
        P.as_long(_f("quantity")).alias("quantity"),
        P.as_decimal(_f("unit_price"), 12, 2).alias("unit_price"),
        P.as_decimal(_f("discount"), 6, 4).alias("discount"),
        _f("__deleted").alias("_deleted"),
        *ENVELOPE,
    )
    return rows.withColumn("line_total",
                           line_total(F.col("unit_price"), F.col("quantity"), F.col("discount")))


def stg_ecom_order_items(raw: DataFrame, apply_deletes: bool = False) -> DataFrame:
    """Current state of each order line, with its line total."""
    return _current(order_item_versions(raw), "order_item_id", ORDER_ITEM_COLUMNS, apply_deletes)


# --- Report topics -------------------------------------------------------------

def stg_ga_sessions(raw: DataFrame) -> DataFrame:
    """Typed analytics session rows; every landed copy is kept."""
    counts = ["sessions", "users", "new_users", "pageviews"]
    names = ["date", "source", "medium", "campaign", *counts, "bounce_rate",
             "avg_session_duration", "goal_completions"]
    return _fields(raw, names, keep=["loaded_at"]).select(
        P.date_from_text(_f("date")).alias("session_date"),
        _f("source").alias("source"),
        _f("medium").alias("medium"),
        _f("campaign").alias("campaign"),
        *[P.as_long(_f(c)).alias(c) for c in counts],
        P.as_double(_f("bounce_rate")).alias("bounce_rate"),
        P.as_double(_f("avg_session_duration")).alias("avg_session_duration"),
        P.as_long(_f("goal_completions")).alias("goal_completions"),
        F.col("loaded_at"),
    )


def micros_to_cost(micros):
    """Micros to currency, rounded half away from zero to cents for each row."""
    return (micros.cast("decimal(20,0)") / F.lit(1_000_000)).try_cast("decimal(12,2)")


def stg_google_ads(raw: DataFrame) -> DataFrame:
    """Typed search-ads daily rows, cost from micros; every copy kept."""
    names = ["date", "campaign_id", "campaign_name", "ad_group_id", "ad_group_name",
             "impressions", "clicks", "cost_micros", "conversions", "conversion_value"]
    return _fields(raw, names, keep=["loaded_at"]).select(
        P.iso_date(_f("date")).alias("ad_date"),
        *[_f(c).alias(c) for c in names[1:5]],
        P.as_long(_f("impressions")).alias("impressions"),
        P.as_long(_f("clicks")).alias("clicks"),
        micros_to_cost(P.as_long(_f("cost_micros"))).alias("cost"),
        P.as_double(_f("conversions")).alias("conversions"),
        P.as_double(_f("conversion_value")).alias("conversion_value"),
        F.lit("google_ads").alias("platform"),
        F.col("loaded_at"),
    )


def stg_fb_ads(raw: DataFrame) -> DataFrame:
    """Typed social-ads daily rows: spend as cost, actions as conversions; every copy kept."""
    names = ["date", "campaign_id", "campaign_name", "adset_id", "adset_name", "impressions",
             "clicks", "spend", "actions", "action_values", "reach", "frequency"]
    return _fields(raw, names, keep=["loaded_at"]).select(
        P.iso_date(_f("date")).alias("ad_date"),
        *[_f(c).alias(c) for c in names[1:5]],
        P.as_long(_f("impressions")).alias("impressions"),
        P.as_long(_f("clicks")).alias("clicks"),
        P.as_decimal(_f("spend"), 12, 2).alias("cost"),
        P.as_long(_f("actions")).alias("conversions"),
        P.as_double(_f("action_values")).alias("conversion_value"),
        P.as_long(_f("reach")).alias("reach"),
        P.as_double(_f("frequency")).alias("frequency"),
        F.lit("facebook_ads").alias("platform"),
        F.col("loaded_at"),
    )
