"""Product pairs, campaign credit and repeat orders on small made-up tables."""

from datetime import date
from decimal import Decimal

import pytest

from tidemark.operators import buying as B

ORDER = "order_id string, customer_email string, order_date date, total_amount decimal(12,2)"


def orders(spark, rows):
    return spark.createDataFrame(
        [(i, e, d and date.fromisoformat(d), a and Decimal(a)) for i, e, d, a in rows], ORDER)


def test_pairs_count_each_product_once_an_order(spark):
    completed = orders(spark, [(k, None, None, None) for k in ("1", "2", "3", "4")])
    items = spark.createDataFrame(
        [("1", "a"), ("1", "a"), ("1", "b"), ("2", "a"), ("2", "b"), ("3", "a"), ("4", None), ("9", "b")],
        "order_id string, product_id string")
    row, = B.products_bought_together(completed, items).collect()
    assert tuple(row) == ("a", "b", 2, 3, 2, pytest.approx(2 * 3 / (3 * 2)))


def test_revenue_goes_to_the_last_touch_and_in_equal_parts(spark):
    completed = orders(spark, [("1", "A@x.test", "2024-03-31", "90"), ("2", "a@x.test", "2024-03-31", "10"),
                               ("3", "a@x.test", "2024-05-30", "7"), ("4", None, None, "5"), ("5", None, None, None)])
    people = spark.createDataFrame([("7", "a@X.test"), ("8", None)], "customer_id string, email string")
    responses = spark.createDataFrame(
        [("9", "7", "old", "2024-03-01 10:00:00"), ("10", "7", "new", "2024-03-31 23:00:00"),
         ("8", "7", "old", "2024-03-31 23:00:00"), ("11", "7", "old", "2024-02-29 00:00:00"),
         ("12", "8", "other", "2024-03-30 00:00:00"), ("13", "7", "new", None)],
        "response_id string, customer_id string, campaign_id string, responded_at string") \
        .selectExpr("response_id", "customer_id", "campaign_id", "cast(responded_at as timestamp_ntz) as responded_at")
    found = {r.campaign_id: tuple(r)[1:] for r in B.campaign_revenue_attribution(completed, people, responses).collect()}
    assert found == {"new": (2, Decimal("100.00"), pytest.approx(100 / 3)),
                     "old": (2, Decimal("0.00"), pytest.approx(200 / 3)),
                     None: (3, Decimal("12.00"), pytest.approx(12.0))}


def test_scores_ignore_orders_from_the_cutoff_on(spark):
    # Made-up buyers: those with many orders keep buying, the others stop.
    rows = [(f"{k}-{m}", f"{k}@x.test", f"2023-{m:02d}-15", "1") for k in range(60)
            for m in range(1, 13 if k % 2 else 3)]
    later = [("l1", "1@x.test", "2024-01-01", "1"), ("l2", "3@x.test", "2024-03-30", "1"),
             ("l3", "5@x.test", "2024-03-31", "1"), ("l4", "new@x.test", "2024-02-01", "1")]
    scored = {r.customer_email: r for r in B.repurchase_scores(orders(spark, rows + later), "2024-01-01").collect()}
    assert len(scored) == 60 and scored["1@x.test"].orders_before == 12
    assert [scored[f"{k}@x.test"].bought_again for k in (1, 3, 5)] == [True, True, False]
    assert scored["1@x.test"].score > 0.7 > 0.3 > scored["2@x.test"].score
    alone = B.repurchase_scores(orders(spark, rows), "2024-01-01").collect()
    assert {r.customer_email: r.score for r in alone} == {k: pytest.approx(r.score) for k, r in scored.items()}
    first = B.repurchase_scores(orders(spark, [("1", "a", "2023-12-31", "1")]), "2024-01-01").first()
    assert (first.score, first.bought_again) == (0.0, False)
