"""Revenue as known at each month end against a search of all rows for each of them."""

import random
from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal

from tests.conftest import envelope
from tidemark.operators.restatements import revenue_as_reported
from tidemark.operators.staging import order_versions


def test_equals_the_newest_rows_before_each_month(spark):
    rng = random.Random(4)
    rows = []
    for offset in range(300):
        order = {"order_id": rng.choice([None, *map(str, range(60))]), "status": rng.choice(["completed"] * 3 + ["refunded"]),
                 "order_date": rng.choice(["2022-07-03", "2022-09-30", None]),
                 "total_amount": rng.choice(["10.50", "3", None])}
        loaded = f"2022-{rng.randint(6, 12):02d}-{rng.choice([1, 15, 28]):02d} {rng.choice(['00:00:00', '12:30:00'])}"
        rows.append((order, rng.randint(0, 2), offset, loaded))
    rows += rows[:20]
    expected = defaultdict(lambda: [0, Decimal(0)])
    for month in (8, 9, 10, 11, 12):
        newest = {}
        for order, partition, offset, loaded in rows:
            place = (datetime.fromisoformat(loaded), partition, offset)
            if place[0] < datetime(2022, month, 1):
                newest[order["order_id"]] = max(newest.get(order["order_id"], (place, order)), (place, order),
                                                key=lambda v: v[0])
        for _, order in newest.values():
            if order["status"] == "completed":
                of = order["order_date"] and date.fromisoformat(order["order_date"]).replace(day=1)
                total = expected[date(2022, month, 1), of]
                total[0] += 1
                total[1] += Decimal(order["total_amount"] or 0)
    versions = order_versions(envelope(spark, rows))
    found = revenue_as_reported(versions, "2022-08-01", "2022-12-01").collect()
    assert {(r.known_at, r.order_month): [r.orders, r.revenue] for r in found} == expected
    assert len(found) == len(expected)
