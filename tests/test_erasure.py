"""Erasure of deleted customers from the landed tables, on made-up people."""

import json

from tidemark.operators.erasure import erase_deleted_customers
from tests.conftest import envelope

EARLY, LATE = "2024-01-01 00:00:00", "2024-02-01 00:00:00"


def test_deleted_customers_leave_no_trace(spark):
    people = envelope(spark, [
        ({"customer_id": 1, "email": "old@x.test"}, 0, 1, EARLY),
        ({"customer_id": 1, "email": "gone@x.test", "__deleted": "true"}, 0, 2, LATE),
        ({"customer_id": 2, "email": "stays@x.test"}, 0, 3, EARLY),
        ({"customer_id": 3, "email": "STAYS@x.test", "__deleted": "true"}, 0, 4, EARLY),
        ({"customer_id": 4, "email": "back@x.test", "__deleted": "true"}, 0, 5, EARLY),
        ({"customer_id": 4, "email": "back@x.test"}, 0, 6, LATE)])
    responses = envelope(spark, [({"response_id": k, "customer_id": k}, 0, k, EARLY) for k in (1, 2, 3, 4)]
                         + [({"response_id": 9}, 0, 9, EARLY)])
    emails = [" Old@x.test ", "gone@x.test", "stays@x.test", "back@x.test", None]
    orders = envelope(spark, [({"order_id": k, "customer_email": e, "total_amount": 1.25, "more": {"a": [1, None]}},
                               0, k, EARLY) for k, e in enumerate(emails)])
    result = erase_deleted_customers(people, responses, orders)

    def values(tables, name):
        return sorted((json.loads(r.record_value) for r in tables[name].collect()), key=json.dumps)
    assert {v["customer_id"] for v in values(result, "raw_crm_customers")} == {2, 4}
    assert [v.get("customer_id") for v in values(result, "raw_crm_campaign_responses")] == [2, 4, None]
    kept = sorted(values(result, "raw_ecom_orders"), key=lambda v: v["order_id"])
    assert kept == [{"order_id": k, "customer_email": e if k > 1 else None, "total_amount": 1.25,
                     "more": {"a": [1, None]}} for k, e in enumerate(emails)]
    again = erase_deleted_customers(*result.values())
    assert all(values(again, name) == values(result, name) for name in result)
