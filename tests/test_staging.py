"""Staging views: newest version per key, typing rules and odd rows."""

from decimal import Decimal
from datetime import date, datetime

from tidemark.operators import staging as S
from tests.conftest import envelope


def test_newest_version_wins_and_ties_break_by_offset(spark):
    raw = envelope(spark, [
        ({"customer_id": 1, "email": "a@x.test", "updated_at": "2024-01-01T00:00:00"}, 0, 5,
         "2024-01-01 00:00:10"),
        ({"customer_id": 1, "email": "b@x.test", "updated_at": "2024-01-02T00:00:00"}, 0, 9,
         "2024-01-01 00:00:10"),
        ({"customer_id": 1, "email": "old@x.test", "updated_at": "2023-01-01T00:00:00"}, 0, 1,
         "2023-01-01 00:00:00"),
        # The same message delivered twice.
        ({"customer_id": "2", "email": None}, 1, 3, "2024-02-01 00:00:00"),
        ({"customer_id": "2", "email": None}, 1, 3, "2024-02-01 00:00:00"),
    ])
    rows = {r.customer_id: r for r in S.stg_crm_customers(raw).collect()}
    assert rows["1"].email == "b@x.test"
    assert rows["2"].email is None
    assert len(rows) == 2


def test_deletes_kept_by_default_and_dropped_on_request(spark):
    raw = envelope(spark, [
        ({"customer_id": 7, "email": "k@x.test", "__deleted": "false"}, 0, 1, "2024-01-01 00:00:00"),
        ({"customer_id": 7, "email": "k@x.test", "__deleted": "true"}, 0, 2, "2024-01-02 00:00:00"),
        ({"customer_id": 8, "__deleted": "true"}, 0, 3, "2024-01-01 00:00:00"),
        ({"customer_id": 8, "__deleted": "false"}, 0, 4, "2024-01-03 00:00:00"),
    ])
    assert {r.customer_id for r in S.stg_crm_customers(raw).collect()} == {"7", "8"}
    assert {r.customer_id for r in S.current_customers_without_deletes(raw).collect()} == {"8"}
    assert S.customers_as_of(raw, "2024-01-02 00:00:00").count() == 1


def test_timestamp_forms(spark):
    raw = envelope(spark, [
        ({"customer_id": 1, "created_at": "2023-04-05T06:07:08.123456",
          "updated_at": 1681000000000000}, 0, 1, "2024-01-01 00:00:00"),
        ({"customer_id": 2, "created_at": "not a time", "updated_at": None}, 0, 2,
         "2024-01-01 00:00:00"),
    ])
    rows = {r.customer_id: r for r in S.stg_crm_customers(raw).collect()}
    assert rows["1"].created_at == datetime(2023, 4, 5, 6, 7, 8, 123456)
    assert rows["1"].updated_at == datetime(2023, 4, 9, 0, 26, 40)
    assert rows["2"].created_at is None and rows["2"].updated_at is None


def test_order_dates_amounts_and_status(spark):
    raw = envelope(spark, [
        ({"order_id": 1, "order_date": "2024-01-15", "total_amount": 10.005, "status": "completed"},
         0, 1, "2024-01-15 00:00:00"),
        ({"order_id": 2, "order_date": "20240115", "total_amount": "-3.10", "status": "Completed"},
         0, 2, "2024-01-15 00:00:00"),
        ({"order_id": 3, "order_date": 19737, "total_amount": None, "status": "completed"},
         0, 3, "2024-01-15 00:00:00"),
        ({"order_id": 4, "order_date": "15/01/2024", "total_amount": "n/a"}, 0, 4,
         "2024-01-15 00:00:00"),
    ])
    rows = {r.order_id: r for r in S.stg_ecom_orders(raw).collect()}
    assert rows["1"].order_date == date(2024, 1, 15) and rows["1"].total_amount == Decimal("10.01")
    assert rows["2"].order_date == date(2024, 1, 15) and rows["2"].total_amount == Decimal("-3.10")
    assert rows["3"].order_date == date(2024, 1, 15) and rows["3"].total_amount is None
    assert rows["4"].order_date is None and rows["4"].total_amount is None
    completed = {r.order_id for r in S.completed_orders(S.stg_ecom_orders(raw)).collect()}
    assert completed == {"1", "3"}


def test_line_total(spark):
    raw = envelope(spark, [
        ({"order_item_id": 1, "quantity": 3, "unit_price": 19.99, "discount": 0.15}, 0, 1,
         "2024-01-01 00:00:00"),
        ({"order_item_id": 2, "quantity": 1, "unit_price": 10.00, "discount": None}, 0, 2,
         "2024-01-01 00:00:00"),
        ({"order_item_id": 3, "quantity": None, "unit_price": 10.00}, 0, 3, "2024-01-01 00:00:00"),
    ])
    rows = {r.order_item_id: r.line_total for r in S.stg_ecom_order_items(raw).collect()}
    assert rows == {"1": Decimal("50.97"), "2": Decimal("10.00"), "3": None}


def test_report_rows_keep_copies_and_convert_micros(spark):
    row = {"date": "2024-01-01", "campaign_id": "7", "ad_group_id": "8", "impressions": "10",
           "clicks": 1, "cost_micros": "1005000", "conversions": 0.5, "conversion_value": 1.0}
    raw = envelope(spark, [(row, 0, 1, "2024-01-02 00:00:00"), (row, 0, 2, "2024-01-03 00:00:00"),
                           ({**row, "cost_micros": None}, 0, 3, "2024-01-03 00:00:00")])
    rows = S.stg_google_ads(raw).collect()
    assert len(rows) == 3
    assert sorted(str(r.cost) for r in rows) == ["1.01", "1.01", "None"]
    assert all(r.impressions == 10 and r.platform == "google_ads" for r in rows)


def test_sessions_text_metric_is_null(spark):
    raw = envelope(spark, [({"date": "20240109", "source": "Google", "medium": "CPC",
                             "campaign": None, "sessions": "n/a", "users": 3}, 0, 1,
                            "2024-01-10 00:00:00")])
    r = S.stg_ga_sessions(raw).first()
    assert r.session_date == date(2024, 1, 9) and r.sessions is None and r.users == 3
    assert r.campaign is None and r.source == "Google"


def test_staging_views_registered_for_sql(spark, data_dir):
    from tidemark.plans.marts import register_staging_views
    names = register_staging_views(spark, f"{data_dir}/sf0.001")
    assert "stg_crm_customers" in names
    n = spark.sql("select count(*) as n from stg_crm_customers").first().n
    assert n == spark.sql("select count(distinct customer_id) as n from stg_crm_customers").first().n
