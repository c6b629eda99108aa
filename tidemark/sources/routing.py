"""Which broker topic lands in which raw table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Topic -> raw table, matched exactly and case-sensitively. Topics not listed
# here are not landed.
TOPIC_TABLES = {
    "crm.public.customers": "raw_crm_customers",
    "crm.public.contacts": "raw_crm_contacts",
    "crm.public.campaigns": "raw_crm_campaigns",
    "crm.public.campaign_responses": "raw_crm_campaign_responses",
    "ecommerce.ecommerce_source.orders": "raw_ecom_orders",
    "ecommerce.ecommerce_source.order_items": "raw_ecom_order_items",
    "ecommerce.ecommerce_source.products": "raw_ecom_products",
    "ecommerce.ecommerce_source.page_views": "raw_ecom_page_views",
    "marketing.ga_sessions": "raw_ga_sessions",
    "marketing.google_ads": "raw_google_ads",
    "marketing.fb_ads": "raw_fb_ads",
}

# Topics of the eight captured database tables (the change topics).
CAPTURED_TOPICS = tuple(t for t in TOPIC_TABLES if not t.startswith("marketing."))


def raw_table_for(topic: Column, routes: dict[str, str] | None = None) -> Column:
    """The raw table a topic lands in, or NULL for an unrouted topic.

    ``routes`` replaces the built-in topic map, e.g. to land only some tables.
    """
    pairs = []
    for name, table in (TOPIC_TABLES if routes is None else routes).items():
        pairs += [F.lit(name), F.lit(table)]
    return F.element_at(F.create_map(*pairs), topic)
