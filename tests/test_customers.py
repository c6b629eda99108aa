"""Customer order summary and profile, on a worked example and email edge cases."""

from decimal import Decimal

from tidemark.operators import customers as C
from tidemark.operators import staging as S
from tests.conftest import envelope

LOAD = "2024-06-25 00:00:00"


def worked_example(spark):
    # Made-up CRM customer with a mixed-case email and shop orders in lower case.
    crm = envelope(spark, [({"customer_id": 1, "email": "Ann@x.test", "first_name": "Ann",
                             "last_name": "Lee", "created_at": "2020-01-01T00:00:00"},
                            0, 1, LOAD)])
    orders = envelope(spark, [
        ({"order_id": "o1", "customer_email": "ann@x.test", "order_date": "2024-06-10",
          "status": "completed", "total_amount": 200.00, "channel": "web"}, 0, 1, LOAD),
        ({"order_id": "o2", "customer_email": "ann@x.test", "order_date": "2024-05-01",
          "status": "completed", "total_amount": 150.00, "channel": "app"}, 0, 2, LOAD),
        ({"order_id": "o3", "customer_email": "ann@x.test", "order_date": "2024-06-20",
          "status": "completed", "total_amount": 999.00, "channel": "web"}, 0, 3, LOAD),
        ({"order_id": "o3", "customer_email": "ann@x.test", "order_date": "2024-06-20",
          "status": "refunded", "total_amount": 999.00, "channel": "web"}, 0, 4,
         "2024-06-26 00:00:00"),
    ])
    items = envelope(spark, [
        ({"order_item_id": 1, "order_id": "o1", "product_id": "p1", "quantity": 3,
          "unit_price": 19.99, "discount": 0.15}, 0, 1, LOAD),
        ({"order_item_id": 2, "order_id": "o1", "product_id": "p2", "quantity": 1,
          "unit_price": 10.00, "discount": None}, 0, 2, LOAD),
        ({"order_item_id": 3, "order_id": "o2", "product_id": "p1", "quantity": 1,
          "unit_price": 19.99, "discount": 0}, 0, 3, LOAD),
    ])
    responses = envelope(spark, [
        ({"customer_id": 1, "campaign_id": "c1", "responded_at": "2024-06-01T00:00:00"}, 0, 1,
         LOAD),
        ({"customer_id": 1, "campaign_id": "c1", "responded_at": "2024-06-02T00:00:00"}, 0, 2,
         LOAD)])
    return crm, orders, items, responses


def test_worked_customer(spark):
    crm, orders, items, responses = worked_example(spark)
    completed = S.completed_orders(S.stg_ecom_orders(orders))
    summary = C.customer_order_summary(completed, C.order_items_agg(S.stg_ecom_order_items(items)))
    s = summary.first()
    assert (s.total_orders, s.lifetime_revenue, s.avg_order_value) == (2, Decimal("350.00"), 175.0)
    assert (s.customer_lifespan_days, s.total_items_purchased, s.total_unique_products) == (40, 3, 3)
    assert s.purchase_channels == "app, web" and s.payment_methods == ""
    profile = C.customer_360(S.stg_crm_customers(crm), summary,
                             C.campaign_response_agg(responses), as_of="2024-06-30")
    p = profile.first()
    assert profile.count() == 1
    assert (p.value_tier, p.engagement_status, p.campaign_engagement_level) == \
        ("silver", "active", "engaged")
    assert p.customer_health_score == 40
    assert (p.campaign_responses, p.campaigns_engaged, p.full_name) == (2, 1, "Ann Lee")


def test_email_spellings_split_or_merge(spark):
    orders = envelope(spark, [
        ({"order_id": 1, "customer_email": "A@x.test", "status": "completed",
          "total_amount": 1}, 0, 1, LOAD),
        ({"order_id": 2, "customer_email": "a@x.test", "status": "completed",
          "total_amount": 2}, 0, 2, LOAD),
        ({"order_id": 3, "customer_email": None, "status": "completed", "total_amount": 4},
         0, 3, LOAD),
        ({"order_id": 4, "customer_email": "guest@x.test", "status": "completed",
          "total_amount": 8}, 0, 4, LOAD)])
    crm = S.stg_crm_customers(envelope(spark, [({"customer_id": 1, "email": "a@X.test"}, 0, 1,
                                                LOAD)]))
    completed = S.completed_orders(S.stg_ecom_orders(orders))
    no_items = C.order_items_agg(S.stg_ecom_order_items(envelope(spark, [])))
    exact = C.customer_order_summary(completed, no_items)
    merged = C.customer_order_summary(completed, no_items, normalize_email=True)
    assert exact.count() == 4 and merged.count() == 3
    resp = C.campaign_response_agg(envelope(spark, []))
    assert C.customer_360(crm, exact, resp).count() == 2
    assert C.customer_360(crm, merged, resp, summary_is_lowercase=True).count() == 1
    assert [tuple(r) for r in C.ambiguous_email_matches(crm, completed).collect()] == [("1", 2)]
    unmatched = {r.email_lower: r.orders for r in C.unmatched_shop_buyers(completed, crm).collect()}
    assert unmatched == {"guest@x.test": 1}
    summary_null = [r for r in exact.collect() if r.customer_email is None][0]
    assert summary_null.total_items_purchased is None and summary_null.purchase_channels == ""


def test_approximate_counts_within_bounds(spark, data_dir):
    from tidemark.plans import queries as q
    base = f"{data_dir}/sf0.01"
    exact = {r.customer_id: r.campaigns_engaged for r in q.campaign_response_agg(spark, base).collect()}
    for r in q.approx_campaigns_engaged(spark, base).collect():
        assert abs(r.campaigns_estimate - exact[r.customer_id]) <= max(1, 0.05 * exact[r.customer_id])
    from pyspark.sql import functions as F
    completed = q.completed_orders(spark, base)
    truth = {(r.channel, r.m): r.n for r in completed.groupBy(
        "channel", F.trunc("order_date", "month").alias("m")).agg(
        F.count_distinct(F.lower("customer_email")).alias("n")).collect()}
    for r in q.approx_distinct_buyers_by_channel(spark, base).collect():
        n = truth[(r.channel, r.order_month)]
        assert abs(r.buyers_estimate - n) <= max(2, 0.03 * n)


def test_response_conversion_window_edges(spark):
    # Made-up customers, responses and orders around the 30-day window.
    crm = S.stg_crm_customers(envelope(spark, [
        ({"customer_id": c, "email": f"C{c}@x.test"}, 0, c, LOAD) for c in range(1, 6)]))
    responses = envelope(spark, [
        ({"customer_id": c, "campaign_id": "spring", "responded_at": "2024-03-01T10:00:00"}, 0, c,
         LOAD) for c in range(1, 6)] + [
        ({"customer_id": 1, "campaign_id": "spring", "responded_at": "2024-03-01T11:00:00"}, 0, 9,
         LOAD)])
    orders = envelope(spark, [
        ({"order_id": 1, "customer_email": "c1@x.test", "order_date": "2024-03-01",
          "status": "completed"}, 0, 1, LOAD),                      # same day: converts
        ({"order_id": 2, "customer_email": "c2@X.test", "order_date": "2024-03-31",
          "status": "completed"}, 0, 2, LOAD),                      # day 30: converts
        ({"order_id": 3, "customer_email": "c3@x.test", "order_date": "2024-04-01",
          "status": "completed"}, 0, 3, LOAD),                      # day 31: too late
        ({"order_id": 4, "customer_email": "c4@x.test", "order_date": "2024-02-29",
          "status": "completed"}, 0, 4, LOAD),                      # before: no
        ({"order_id": 5, "customer_email": "c5@x.test", "order_date": "2024-03-10",
          "status": "cancelled"}, 0, 5, LOAD)])                     # not completed
    completed = S.completed_orders(S.stg_ecom_orders(orders))
    r = C.campaign_response_conversion(responses, crm, completed).first()
    assert (r.campaign_id, r.responders, r.converters, r.conversion_rate) == ("spring", 5, 2, 0.4)
