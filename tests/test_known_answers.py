"""Dashboard and landing figures worked out by hand. All rows are made up for the test."""

import json
from datetime import date
from decimal import Decimal

import pytest

from tidemark.operators import quality, summaries
from tests.conftest import envelope, ts


def test_headline_figures(spark):
    people = spark.createDataFrame([("1",), ("1",), ("2",), (None,)], "customer_id string")
    days = [(date(2024, 5, 31), Decimal("100.00"), 50.0), (date(2024, 6, 1), Decimal("20.00"), 250.0),
            (date(2024, 6, 30), Decimal("0.50"), None), (date(2024, 7, 1), Decimal("79.50"), 0.0), (None, None, 1.0)]
    daily = spark.createDataFrame(days, "ad_date date, cost decimal(12,2), conversion_value double")
    # 301 of value for 200 spent; June has 20.50 of spend up to its last day.
    assert tuple(summaries.headline_kpis(people, daily).first()) == (2, Decimal("20.50"), 1.51)
    assert tuple(summaries.headline_kpis(people.limit(0), daily.limit(0)).first()) == (0, Decimal("0.00"), 0.0)


@pytest.mark.parametrize("newest, minutes, status", [
    ("2024-06-30 23:00:00", 60, "pass"), ("2024-06-30 22:59:59", 60, "warn"), ("2024-06-30 18:00:00", 360, "warn"),
    ("2024-06-30 17:59:59", 360, "error"), ("2024-07-01 00:00:00", 0, "pass")])
def test_freshness_limits(spark, newest, minutes, status):
    raw = envelope(spark, [("{}", 0, 1, "2024-01-01 00:00:00"), ("{}", 0, 2, newest)])
    assert tuple(quality.source_freshness(raw).first()) == (ts(newest), minutes, status)


def test_an_empty_source_is_stale(spark):
    assert tuple(quality.source_freshness(envelope(spark, [])).first()) == (None, None, "error")


def test_changes_per_hour(spark):
    times = ["2024-01-01 09:59:59", "2024-01-01 10:00:00", "2024-01-01 10:00:00", "2024-01-01 10:59:59", "2024-01-02 10:30:00"]
    raw = envelope(spark, [("{}", 0, 1, t) for t in times])
    one = {ts("2024-01-01 09:00:00"): 1, ts("2024-01-01 10:00:00"): 3, ts("2024-01-02 10:00:00"): 1}
    assert dict(map(tuple, summaries.cdc_events_per_hour([raw]).collect())) == one
    assert dict(map(tuple, summaries.cdc_events_per_hour([raw, raw]).collect())) == {hour: 2 * n for hour, n in one.items()}
