"""What buyers do: products they take together, campaigns before a purchase, repeat orders."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import payload as P
from tidemark.operators.customers import simple_lower
from tidemark.operators.latest import VERSION_ORDER, latest_per_key


def products_bought_together(completed: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of products in the same completed order, with their lift.

    ``items`` are the current lines, without deleted ones. A product counts
    once per order. Pairs are formed within one order only, so their number
    follows the sizes of the orders, not how common a product is.
    """
    held = (items.where("product_id is not null").select("order_id", "product_id").distinct()
            .join(completed.select("order_id"), "order_id"))
    per_product = held.groupBy("product_id").agg(F.count("*").alias("orders"))
    n = held.agg(F.count_distinct("order_id")).scalar()
    pairs = (held.withColumnRenamed("product_id", "product_a")
             .join(held.withColumnRenamed("product_id", "product_b"), "order_id")
             .where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count("*").alias("orders_both")))
    lift = F.col("orders_both").cast("double") * n / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (pairs.join(per_product.toDF("product_a", "orders_a"), "product_a")
            .join(per_product.toDF("product_b", "orders_b"), "product_b")
            .select("product_a", "product_b", "orders_both", "orders_a", "orders_b", lift.alias("lift")))


def current_responses(raw_responses: DataFrame) -> DataFrame:
    """The newest row of each campaign response, without deleted ones and those of no campaign."""
    j = F.col("j")
    rows = raw_responses.select(
        P.read_fields("record_value", ["response_id", "customer_id", "campaign_id", "responded_at",
                                       "__deleted"], ("responded_at",)).alias("j"), *VERSION_ORDER
    ).select("j.response_id", "j.customer_id", "j.campaign_id",
             P.as_timestamp(j["responded_at"]).alias("responded_at"),
             j["__deleted"].alias("_deleted"), *VERSION_ORDER)
    return (latest_per_key(rows, ["response_id"])
            .where("campaign_id is not null and not coalesce(_deleted = 'true', false)")
            .select("response_id", "customer_id", "campaign_id", "responded_at"))


def campaign_revenue_attribution(completed: DataFrame, customers: DataFrame, responses: DataFrame,
                                 window_days: int = 30) -> DataFrame:
    """Revenue of completed orders credited to the campaigns the buyer responded to before.

    A response touches the orders of the same email, lower-cased, that are
    dated up to ``window_days`` after it. An order's amount is credited whole to
    its last touch, and in equal parts to all touches. Orders without a touch
    form the row with a NULL campaign.

    Orders of one email and day have the same touches, and so are summed first;
    responses are summed by email, day and campaign. The join then meets at most
    one row a day on either side, however many orders or responses a buyer has.
    """
    email = simple_lower(F.col("customer_email"))
    days = completed.groupBy(email.alias("email"), "order_date").agg(
        F.count("*").alias("orders"),
        F.sum(F.coalesce("total_amount", F.lit(0).cast("decimal(12,2)"))).alias("amount"))
    people = customers.where("customer_id is not null and email is not null").select(
        "customer_id", simple_lower(F.col("email")).alias("email"))
    touch = F.struct("responded_at", F.col("response_id").try_cast("decimal(38,0)").alias("number"), "response_id")
    touches = (responses.join(people, "customer_id")
               .groupBy("email", F.to_date("responded_at").alias("day"), "campaign_id")
               .agg(F.count("*").alias("touches"), F.max(touch).alias("last"))
               .withColumn("order_date", F.explode(F.sequence("day", F.date_add("day", window_days))))
               .groupBy("email", "order_date", "campaign_id")
               .agg(F.sum("touches").alias("touches"), F.max("last").alias("last")))
    one_day = Window.partitionBy("email", "order_date")
    shares = touches.select(
        "email", "order_date", "campaign_id",
        (F.col("touches") / F.sum("touches").over(one_day)).alias("share"),
        (F.col("last") == F.max("last").over(one_day)).alias("is_last"))
    # An order without touches credits the row without a campaign in full.
    credited = days.join(shares, ["email", "order_date"], "left")
    return credited.groupBy("campaign_id").agg(
        F.sum("orders").alias("orders"),
        F.sum(F.when(F.coalesce("is_last", F.lit(True)), F.col("amount")).otherwise(0))
        .cast("decimal(22,2)").alias("last_touch_revenue"),
        F.sum(F.col("amount").cast("double") * F.coalesce("share", F.lit(1.0))).alias("linear_revenue"))


def repurchase_scores(completed: DataFrame, cutoff: str = "2024-04-01", days: int = 90) -> DataFrame:
    """Each known buyer's chance of ordering again in the ``days`` from ``cutoff`` on.

    Buyers are classed by how many orders they have placed, in steps that grow
    with the number. The score is the share of the same class that ordered again
    in the ``days`` just before ``cutoff``, judged by the orders before those. A
    small class is drawn towards the share of all buyers, and the highest class
    also takes those with more orders than anybody had then. So scores depend on
    nothing dated ``cutoff`` or later. Without earlier buyers every score is 0.
    """
    orders = completed.where("customer_email is not null and order_date is not null").select(
        simple_lower(F.col("customer_email")).alias("customer_email"), "order_date")
    end = F.to_date(F.lit(cutoff))

    def buyers(start):
        """Those who ordered before ``start``, and whether they did in the days after."""
        before = F.col("order_date") < start
        after = ~before & (F.col("order_date") < F.date_add(start, days))
        return (orders.groupBy("customer_email")
                .agg(F.count_if(before).alias("orders_before"), F.max(after).alias("bought_again"))
                .where("orders_before > 0")
                .withColumn("class", F.floor(2 * F.log2("orders_before"))))

    weight = 20
    past = buyers(F.date_sub(end, days))
    overall = F.coalesce(past.agg(F.avg(F.col("bought_again").cast("double"))).scalar(), F.lit(0.0))
    classes = past.groupBy("class").agg(F.count("*").alias("n"), F.count_if("bought_again").alias("again"))
    score = (F.coalesce("again", F.lit(0)) + weight * overall) / (F.coalesce("n", F.lit(0)) + weight)
    top = classes.agg(F.max("class")).scalar()
    return buyers(end).withColumn("class", F.least("class", top)).join(classes, "class", "left").select(
        "customer_email", "orders_before", "bought_again", score.alias("score"))


SKETCH_BITS = 14


def daily_buyers(completed: DataFrame) -> DataFrame:
    """(order_date, orders, buyers): for each day, its orders and a mergeable sketch of who placed them."""
    return completed.where("order_date is not null").groupBy("order_date").agg(
        F.count("*").alias("orders"), F.hll_sketch_agg(simple_lower(F.col("customer_email")), SKETCH_BITS).alias("buyers"))


def active_buyers(daily: DataFrame, window_days: tuple[int, ...] = (1, 7, 30, 90)) -> DataFrame:
    """Distinct buyers and orders of the ``window_days`` up to each day, from ``daily_buyers`` alone.

    The standard error of an estimate is 0.8%. There is one row a day, however
    many orders it has, so a single task can slide over all days.
    """
    day = F.datediff("order_date", F.lit("1970-01-01").cast("date"))
    parts = []
    for days in window_days:
        window = Window.orderBy(day).rangeBetween(1 - days, 0)
        parts.append(daily.select(
            "order_date", F.lit(days).alias("window_days"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers").over(window)).alias("buyers_estimate"),
            F.sum("orders").over(window).alias("orders")))
    return reduce(DataFrame.union, parts)
