"""Routing, unparseable values, duplicates, field drift and record validation."""

import json
from datetime import datetime
from tidemark.sources.tables import TOPIC_MESSAGE_SCHEMA

T0 = datetime(2024, 7, 1, 1, 0, 0)


def messages(spark):
    rows = [
        (b'{"order_id": 1}', b'{"order_id": 1, "status": "completed"}',
         "ecommerce.ecommerce_source.orders", 0, 1, T0),
        (None, b'{"date": "2024-07-01"}', "marketing.google_ads", 0, 2, T0),
        (b'{"order_id": 2}', None, "ecommerce.ecommerce_source.orders", 0, 3, T0),  # tombstone
        (b'k', b'{"x": 1}', "crm.public.unrouted", 0, 4, T0),                       # other topic
        # Made-up registry-framed binary value: magic byte, schema id, Avro bytes.
        (b'k', b'\x00\x00\x00\x00\x07\x02\xff\xfe', "crm.public.customers", 1, 5, T0),
        (b'k', b'not json', "crm.public.contacts", 1, 6, T0),
        (b'k', b'{"id": 3}', "Crm.Public.Customers", 1, 7, T0),                     # case differs
        (b'k', b'{"id": 4} x', "crm.public.customers", 1, 8, T0),                    # trailing text
        (b'k', b'{"id": 5}{"id": 6}', "crm.public.customers", 1, 9, T0),             # two values
        (b'k', b'{"id": 7, "id": 8}', "crm.public.customers", 1, 10, T0),            # repeated key
        (b'k', b' null ', "crm.public.customers", 1, 11, T0),                         # JSON null
        (b'k', b'[1, 2]', "crm.public.customers", 1, 12, T0),                         # an array
    ]
    return spark.createDataFrame(rows, TOPIC_MESSAGE_SCHEMA)


def test_extraction_window_default_is_eight_days():
    from tidemark.sources.reports import extraction_window
    assert extraction_window("2024-06-05") == ("2024-05-28", "2024-06-04")
