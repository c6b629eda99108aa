"""The customer at purchase, and distinct buyers over time. All rows are made up for the test."""

import random
from datetime import date, timedelta

from tidemark.operators.buying import active_buyers, daily_buyers
from tidemark.operators.purchases import orders_with_customer_at_purchase
from tests.conftest import ts

ORDER = "order_id string, order_date date, total_amount decimal(12,2), customer_email string"
VERSION = ("customer_id string, updated_at timestamp_ntz, loaded_at timestamp_ntz, kafka_partition int, kafka_offset bigint, "
           "segment string, lifecycle_stage string")


def joined(spark, orders, people, versions):
    out = orders_with_customer_at_purchase(
        spark.createDataFrame(orders, ORDER), spark.createDataFrame(people, "customer_id string, email string"),
        spark.createDataFrame(versions, VERSION))
    return sorted(((r.order_id, r.customer_id, r.version_at and str(r.version_at), r.segment) for r in out.collect()), key=str)


def test_version_of_the_day(spark):
    late = ts("2024-09-01 00:00:00")  # versions count whenever they were loaded
    versions = [("1", ts("2024-01-05 23:59:59"), late, 0, 1, "new", "a"), ("1", ts("2024-02-01 08:00:00"), late, 0, 2, "old copy", "b"),
                ("1", ts("2024-02-01 08:00:00"), late, 0, 3, "grown", "b"), ("1", None, late, 0, 4, "unknown", "c"),
                ("2", ts("2025-01-01 00:00:00"), late, 0, 5, "future", "d")]
    orders = [("before", date(2024, 1, 4), None, "A@x"), ("same day", date(2024, 1, 5), None, "a@x"), ("between", date(2024, 1, 31), None, "a@X"),
              ("open", date(2030, 1, 1), None, "a@x"), ("undated", None, None, "a@x"), ("guest", date(2024, 1, 5), None, "g"),
              ("no email", date(2024, 1, 5), None, None)]
    got = joined(spark, orders, [("1", "a@x"), (None, "g")], versions)
    assert got == sorted([
        ("before", "1", None, None), ("same day", "1", "2024-01-05 23:59:59", "new"), ("between", "1", "2024-01-05 23:59:59", "new"),
        ("open", "1", "2024-02-01 08:00:00", "grown"), ("undated", "1", None, None), ("guest", None, None, None),
        ("no email", None, None, None)], key=str)


def test_random_time_lines_equal_a_lookup(spark):
    rng, start = random.Random(8), ts("2024-01-01 00:00:00")
    versions = [(str(rng.randint(0, 9)), start + timedelta(hours=rng.randint(0, 900)), start, 0, k, f"s{k}", "") for k in range(80)]
    people = [(str(c), f"e{c // 2}") for c in range(10)]  # two customers share each address
    orders = [(str(k), (start + timedelta(days=rng.randint(0, 40))).date(), None, f"e{rng.randint(0, 5)}") for k in range(200)]
    expected = []
    for order, day, _, email in orders:
        for customer in [c for c, e in people if e == email] or [None]:
            known = [(v[1], v[4], v[5]) for v in versions if v[0] == customer and v[1].date() <= day]
            at, _, segment = max(known, default=(None, None, None))
            expected.append((order, customer, at and str(at), segment))
    assert joined(spark, orders, people, versions) == sorted(expected, key=str)


def test_buyers_of_any_window(spark):
    rng = random.Random(9)
    days = [date(2024, 1, 1) + timedelta(days=d) for d in (0, 1, 5, 6, 40, 41, 200)]
    orders = [(str(k), rng.choice(days), None, rng.choice([None, "guest", f"B{rng.randint(0, 900)}", f"b{rng.randint(0, 900)}"]))
              for k in range(3000)] + [("x", None, None, "b")]
    daily = daily_buyers(spark.createDataFrame(orders, ORDER))
    got = {(r.order_date, r.window_days): (r.buyers_estimate, r.orders) for r in active_buyers(daily, (1, 7, 90)).collect()}
    assert len(got) == 3 * len(days)
    for (end, width), (estimate, n) in got.items():
        inside = [o[3] for o in orders if o[1] and end - timedelta(days=width) < o[1] <= end]
        exact = len({e.lower() for e in inside if e})
        assert n == len(inside) and abs(estimate - exact) <= max(2, 0.04 * exact)
