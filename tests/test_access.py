"""Personal data export on a few made-up customers."""

from tests.conftest import envelope
from tidemark.operators.access import customer_data_export, write_export


def test_each_customer_gets_every_message_about_them(spark, tmp_path):
    day, later = "2024-01-01 00:00:00", "2024-01-02 00:00:00"
    customers = envelope(spark, [({"customer_id": "1", "email": " Old@x.test"}, 0, 0, later),
                                 ({"customer_id": "1", "email": " Old@x.test"}, 0, 0, day),
                                 ({"customer_id": 1, "email": "new@x.test", "__deleted": "true"}, 0, 1, later),
                                 ({"customer_id": "2", "email": "NEW@x.test "}, 0, 2, day),
                                 ({"customer_id": "3", "email": "  "}, 0, 3, day),
                                 ({"customer_id": None, "email": "old@x.test"}, 0, 4, day)], "crm")
    responses = envelope(spark, [({"customer_id": "1"}, 0, 0, day), ({"customer_id": "9"}, 0, 1, day)], "responses")
    orders = envelope(spark, [({"order_id": "a", "customer_email": "old@x.test"}, 0, 0, day),
                              ({"order_id": "a", "customer_email": None}, 0, 1, day),
                              ({"order_id": "b", "customer_email": "new@x.test"}, 0, 2, day),
                              ({"order_id": "c", "customer_email": ""}, 0, 3, day)], "orders")
    items = envelope(spark, [({"order_id": "a"}, 0, 0, day), ({"order_id": "b"}, 0, 1, day),
                             ({"order_id": "c"}, 0, 2, day), ({"order_id": None}, 0, 3, day)], "items")
    stored = write_export(customer_data_export(customers, responses, orders, items), str(tmp_path / "export"), 4)
    found = sorted((r.customer_id, r.kafka_topic, r.kafka_offset) for r in stored.collect())
    assert found == [("1", "crm", 0), ("1", "crm", 1), ("1", "items", 0), ("1", "items", 1), ("1", "orders", 0),
                     ("1", "orders", 2), ("1", "responses", 0), ("2", "crm", 2), ("2", "items", 1),
                     ("2", "orders", 2), ("3", "crm", 3)]
    first = stored.where("customer_id = '1' and kafka_topic = 'crm' and kafka_offset = 0").first()
    assert str(first.loaded_at) == day and "Old@x.test" in first.record_value
    # The rows of a customer lie in one folder.
    assert stored.groupBy("customer_id").agg({"bucket": "count"}).count() == \
        stored.select("customer_id", "bucket").distinct().count()
