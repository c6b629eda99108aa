"""Customer metrics: order summaries, campaign engagement and the customer profile.

Lineage: completed orders + per-order item totals -> per-email order summary;
raw campaign responses -> per-customer engagement; CRM current state + both ->
the customer profile. Aggregation happens before every join, so joins see one
row per email or customer and never fan out order rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import metrics as M
from tidemark.functions import payload as P

SUMMARY_COLUMNS = ["customer_email", "total_orders", "lifetime_revenue", "avg_order_value",
                   "first_order_date", "last_order_date", "customer_lifespan_days",
                   "total_items_purchased", "total_unique_products", "purchase_channels",
                   "payment_methods"]
PROFILE_COLUMNS = ["customer_id", "email", "first_name", "last_name", "full_name", "company",
                   "industry", "crm_segment", "lifecycle_stage", "lead_source",
                   "customer_since", "tenure_days", "total_orders", "lifetime_revenue",
                   "avg_order_value", "first_order_date", "last_order_date",
                   "customer_lifespan_days", "total_items_purchased", "purchase_channels",
                   "campaign_responses", "campaigns_engaged", "last_campaign_response",
                   "value_tier", "engagement_status", "campaign_engagement_level",
                   "customer_health_score"]


def order_items_agg(items: DataFrame) -> DataFrame:
    """Per-order line totals, line count and distinct products (delete rows count)."""
    return items.groupBy("order_id").agg(
        F.sum("line_total").alias("items_total"),
        F.count(F.lit(1)).alias("item_count"),
        F.count_distinct("product_id").alias("unique_products"),
    )


def simple_lower(text: Column) -> Column:
    """Lower case, one character for each: unlike ``lower``, also for final sigma and dotted I."""
    return F.lower(F.translate(text, "\u03a3\u0130", "\u03c3i"))


def response_rows(raw_responses: DataFrame, keep: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Typed campaign response rows: all landed rows, repeats and deletes included.

    ``keep`` names raw columns that stay beside the typed ones.
    """
    j = F.col("j")
    return raw_responses.select(
        P.read_fields("record_value", ["customer_id", "campaign_id", "responded_at"], ("responded_at",)).alias("j"), *keep
    ).select(j["customer_id"].alias("customer_id"), j["campaign_id"].alias("campaign_id"),
             P.as_timestamp(j["responded_at"]).alias("responded_at"), *keep)


def campaign_response_agg(raw_responses: DataFrame) -> DataFrame:
    """Per-customer response count, distinct campaigns and latest response."""
    return response_rows(raw_responses).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("campaign_responses"),
        F.count_distinct("campaign_id").alias("campaigns_engaged"),
        F.max("responded_at").alias("last_campaign_response"),
    )


def approx_campaigns_engaged(raw_responses: DataFrame) -> DataFrame:
    """Per-customer distinct campaigns for engagement scoring at scale.

    Per-customer cardinalities are small (a few responses per customer on
    average), which is the regime where a HyperLogLog sketch costs most and
    errs most: each customer would ship a fixed multi-kilobyte sketch per map
    partition, and register collisions dominate the error at small counts.
    Counting pre-aggregated distinct (customer, campaign) pairs ships only the
    pairs, so it is the cheaper plan for this shape, and it is exact, which
    meets any error allowance. Sketches are used where groups are few and
    large (``approx_distinct_buyers_by_channel``).
    """
    rows = response_rows(raw_responses)
    pairs = rows.groupBy("customer_id", "campaign_id").agg(F.count(F.lit(1)).alias("_n"))
    return pairs.groupBy("customer_id").agg(
        F.count("campaign_id").alias("campaigns_estimate"),
        F.sum("_n").alias("campaign_responses"))


def _ordered_list(col: str) -> Column:
    """Distinct non-null values sorted by code point, joined by ', '."""
    return F.array_join(F.array_sort(F.collect_set(col)), ", ")


def customer_order_summary(completed: DataFrame, items_agg: DataFrame,
                           normalize_email: bool = False) -> DataFrame:
    """Per-email lifetime purchase metrics from completed orders and their items.

    Emails group exactly as given (case and spaces count, NULL is one group),
    or lower-cased first with ``normalize_email``. Completed orders hold one
    row per order id, so counting ids is a distinct count without the extra
    distinct-aggregation shuffle. A heavy shared address is pre-aggregated on
    the map side before the shuffle.
    """
    orders = completed
    if normalize_email:
        orders = orders.withColumn("customer_email", simple_lower(F.col("customer_email")))
    joined = orders.join(items_agg, "order_id", "left")
    summary = joined.groupBy("customer_email").agg(
        F.count("order_id").alias("total_orders"),
        F.sum("total_amount").alias("lifetime_revenue"),
        (F.sum("total_amount").cast("double") / F.count("total_amount")).alias("avg_order_value"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.sum("item_count").alias("total_items_purchased"),
        F.sum("unique_products").alias("total_unique_products"),
        _ordered_list("channel").alias("purchase_channels"),
        _ordered_list("payment_method").alias("payment_methods"),
    )
    return summary.select(
        *SUMMARY_COLUMNS[:6],
        M.calendar_days(F.col("first_order_date"), F.col("last_order_date"))
        .alias("customer_lifespan_days"),
        *SUMMARY_COLUMNS[7:])


def customer_360(customers: DataFrame, summary: DataFrame, responses_agg: DataFrame,
                 as_of: str = "2024-07-01", summary_is_lowercase: bool = False) -> DataFrame:
    """The unified customer profile with labels and a health score.

    ``customers`` is the CRM current state (deletes kept); ``summary`` the
    per-email order summary, matched on lower-cased, untrimmed email. A CRM
    customer matching several email spellings gets one row per match, unless
    the summary was built with lower-cased emails.
    """
    day = F.lit(as_of).cast("date")
    summary_email = F.col("customer_email") if summary_is_lowercase else simple_lower(F.col("customer_email"))
    s = summary.select(summary_email.alias("_email_key"), *SUMMARY_COLUMNS[1:])
    # Engagement joins first: both sides are already partitioned by
    # customer_id (newest-version window, per-customer aggregate), so that
    # join needs no shuffle; only the email match re-partitions.
    c = (customers.join(responses_agg, "customer_id", "left")
         .withColumn("_email_key", simple_lower(F.col("email"))))
    joined = c.join(s, "_email_key", "left")
    orders = F.coalesce(F.col("total_orders"), F.lit(0))
    revenue = F.coalesce(F.col("lifetime_revenue"), F.lit(0).cast("decimal(22,2)"))
    responses = F.coalesce(F.col("campaign_responses"), F.lit(0))
    status = M.engagement_status(F.col("last_order_date"), day)
    return joined.select(
        "customer_id", "email", "first_name", "last_name",
        M.full_name(F.col("first_name"), F.col("last_name")).alias("full_name"),
        "company", "industry", F.col("segment").alias("crm_segment"), "lifecycle_stage",
        "lead_source", F.col("created_at").alias("customer_since"),
        M.calendar_days(F.col("created_at"), day).alias("tenure_days"),
        orders.alias("total_orders"),
        revenue.cast("decimal(22,2)").alias("lifetime_revenue"),
        F.coalesce(F.col("avg_order_value"), F.lit(0.0)).alias("avg_order_value"),
        "first_order_date", "last_order_date", "customer_lifespan_days",
        "total_items_purchased", "purchase_channels",
        responses.alias("campaign_responses"),
        F.coalesce(F.col("campaigns_engaged"), F.lit(0)).alias("campaigns_engaged"),
        "last_campaign_response",
        M.value_tier(revenue).alias("value_tier"),
        status.alias("engagement_status"),
        M.engagement_level(responses).alias("campaign_engagement_level"),
        M.health_score(orders, revenue, responses, status == "active")
        .alias("customer_health_score"),
    )


def unmatched_shop_buyers(completed: DataFrame, customers: DataFrame) -> DataFrame:
    """Buyers whose lower-cased email matches no CRM email.

    Orders are summarized per email before the anti join, so a shared checkout
    address is one pre-aggregated row by the time it meets the join.
    """
    buyers = (completed.filter(F.col("customer_email").isNotNull())
              .groupBy(simple_lower(F.col("customer_email")).alias("email_lower"))
              .agg(F.count("order_id").alias("orders"),
                   F.sum("total_amount").alias("revenue"),
                   F.min("order_date").alias("first_order_date"),
                   F.max("order_date").alias("last_order_date")))
    # Distinct CRM emails: a shared address is reduced map-side before the join.
    crm = customers.select(simple_lower(F.col("email")).alias("email_lower")).distinct()
    return buyers.join(crm, "email_lower", "left_anti").select(
        "email_lower", "orders", F.col("revenue").cast("decimal(22,2)").alias("revenue"),
        "first_order_date", "last_order_date")


def ambiguous_email_matches(customers: DataFrame, completed: DataFrame) -> DataFrame:
    """CRM customers whose email matches several distinct shop spellings."""
    spellings = (completed.filter(F.col("customer_email").isNotNull())
                 .groupBy(simple_lower(F.col("customer_email")).alias("_email_key"))
                 .agg(F.count_distinct("customer_email").alias("spellings"))
                 .filter(F.col("spellings") > 1))
    crm = customers.select("customer_id", simple_lower(F.col("email")).alias("_email_key"))
    return crm.join(spellings, "_email_key").select("customer_id", "spellings")


def approx_distinct_buyers_by_channel(completed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct lower-cased buyers per channel and order month."""
    return (completed.groupBy("channel", F.trunc("order_date", "month").alias("order_month"))
            .agg(F.approx_count_distinct(simple_lower(F.col("customer_email")), rsd).alias("buyers_estimate"),
                 F.count(F.lit(1)).alias("orders")))


def value_tier_breakdown(profile: DataFrame) -> DataFrame:
    """Customers and mean health score per value tier present in the profile."""
    return profile.groupBy("value_tier").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("customer_health_score").cast("double").alias("avg_health_score"))


def product_revenue_mix(completed: DataFrame, items: DataFrame) -> DataFrame:
    """Revenue, lines and buyers per product over completed orders' current lines.

    ``items`` are the lines to count, without deleted ones.

    ``revenue_share`` is the product's share of all line revenue (guarded, 6
    places). The total is one scalar aggregate, so no row is ever gathered into
    a single task; a product on a tenth of all lines is pre-aggregated map-side.
    """
    lines = items.join(completed.select("order_id", "customer_email"), "order_id")
    per_product = lines.groupBy("product_id").agg(
        F.sum("line_total").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.count_distinct("order_id").alias("orders"))
    total = lines.agg(F.sum("line_total").cast("decimal(38,2)")).scalar()
    return per_product.select(
        "product_id", F.col("revenue").cast("decimal(22,2)").alias("revenue"), "lines", "units",
        "orders",
        M.guarded_ratio(F.col("revenue").cast("double"), total.cast("double"), 6)
        .alias("revenue_share"))


def retention_cohorts(completed: DataFrame) -> DataFrame:
    """Monthly retention of buyers by the month of their first completed order.

    Buyers are lower-cased emails (NULL excluded). For each cohort month and
    each later month with activity: the cohort's size, how many of its buyers
    ordered in that month, and the share (4 places).
    """
    orders = (completed.filter(F.col("customer_email").isNotNull()
                               & F.col("order_date").isNotNull())
              .select(simple_lower(F.col("customer_email")).alias("buyer"),
                      F.trunc("order_date", "month").alias("month"))
              .distinct())
    first = orders.groupBy("buyer").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (orders.join(first, "buyer")
              .groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active_buyers")))
    return active.join(sizes, "cohort_month").select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "cohort_size", "active_buyers",
        M.guarded_ratio(F.col("active_buyers"), F.col("cohort_size"), 4).alias("retention"))


def campaign_response_conversion(raw_responses: DataFrame, customers: DataFrame,
                                 completed: DataFrame, within_days: int = 30) -> DataFrame:
    """Per campaign: customers who responded, and those who then bought within ``within_days``.

    A response converts when the customer's lower-cased CRM email has a
    completed order dated from the response day to ``within_days`` after it.
    Instead of pairing every response with every order of its buyer, order
    days and response days of one email are merged into one time line and a
    running window carries the next order day back to each response. Both
    sides are first cut to distinct days, so a buyer's time line is bounded by
    the calendar, not by how many rows the buyer has.
    """
    resp = (response_rows(raw_responses)
            .select("customer_id", "campaign_id", F.to_date("responded_at").alias("day"))
            .distinct())
    crm = (customers.filter(F.col("email").isNotNull() & F.col("customer_id").isNotNull())
           .select("customer_id", simple_lower(F.col("email")).alias("email_key")))
    # Who has no CRM email still responded; their own key keeps them out of every order's time line.
    responses = resp.join(crm, "customer_id", "left").withColumn(
        "email_key", F.coalesce("email_key", F.concat(F.lit("\x00"), "customer_id"))).select(
        "email_key", "day", F.lit(0).alias("kind"), "customer_id", "campaign_id",
        F.lit(None).cast("date").alias("order_day"))
    orders = (completed.filter(F.col("customer_email").isNotNull() & F.col("order_date").isNotNull())
              .select(simple_lower(F.col("customer_email")).alias("email_key"), F.col("order_date").alias("day"))
              .distinct()
              .select("email_key", "day", F.lit(1).alias("kind"),
                      F.lit(None).cast("string").alias("customer_id"),
                      F.lit(None).cast("string").alias("campaign_id"),
                      F.col("day").alias("order_day")))
    # Newest day first; on one day the order precedes the response, so the
    # running "last order seen" is the earliest order on or after the response.
    timeline = Window.partitionBy("email_key").orderBy(
        F.col("day").desc_nulls_last(), F.col("kind").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    next_order = F.last("order_day", ignorenulls=True).over(timeline)
    marked = (responses.unionByName(orders).withColumn("next_order", next_order)
              .filter(F.col("kind") == 0))
    converted = F.coalesce(F.col("next_order") <= F.date_add("day", within_days), F.lit(False))
    per_customer = marked.groupBy("campaign_id", "customer_id").agg(
        F.max(converted.cast("int")).alias("converted"))
    totals = per_customer.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("responders"), F.sum("converted").cast("bigint").alias("converters"))
    return totals.withColumn(
        "conversion_rate", M.guarded_ratio(F.col("converters"), F.col("responders"), 4))
