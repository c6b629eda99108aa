"""Small known answers for conversions that are easy to get wrong."""

from decimal import Decimal

from pyspark.sql import functions as F

from tidemark.functions import payload as P
from tidemark.operators import ads as A
from tidemark.functions.metrics import health_score
from tidemark.operators.customers import simple_lower
from tidemark.streaming.sinks import KeyedTable


def test_dates_come_from_text_or_whole_days(spark):
    rows = [("true",), ("19000.7",), ("19000",), ('"2024-01-02"',), ('"20240102"',), ("null",)]
    found = spark.createDataFrame(rows, "j string").select(P.as_date(F.parse_json("j"))).collect()
    assert [str(r[0]) for r in found] == ["None", "None", "2022-01-08", "2024-01-02", "2024-01-02", "None"]


def test_numbers_have_no_type_suffix(spark):
    found = spark.createDataFrame([("1d",), ("1.5",), ("2e3",), ("x",)], "s string").select(P.as_double(F.col("s"))).collect()
    assert [r[0] for r in found] == [None, 1.5, 2000.0, None]


def test_lower_case_keeps_one_character_for_each(spark):
    found = spark.createDataFrame([("ΑΣ",), ("İx",), ("ÉA",)], "s string").select(simple_lower(F.col("s"))).collect()
    assert [r[0] for r in found] == ["ασ", "ix", "éa"]


def test_cost_per_click_of_very_many_clicks(spark):
    totals = spark.createDataFrame(
        [("c", "p", None, None, Decimal("15000.00"), 1, 3_000_001, 1, 1.0)],
        "campaign_name string, platform string, campaign_start date, campaign_end date, total_spend decimal(32,2),"
        " total_impressions long, total_clicks long, total_conversions long, total_conversion_value double")
    assert A.roi_metrics(totals).first().cost_per_click == 0.0


def test_keyed_table_after_hundreds_of_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tidemark.streaming.sinks.COMPACT_EVERY", 40)
    table = KeyedTable(str(tmp_path / "t"), ["k"])
    for i in range(130):
        table.merge(spark.range(1).select((F.lit(i) % 7).alias("k"), F.lit(i).alias("v")).coalesce(1), i)
    assert {r.k: r.v for r in table.latest(spark).collect()} == {i % 7: i for i in range(123, 130)}


def test_timestamps_have_no_zone_and_only_numbers_are_microseconds(spark):
    rows = ['"2024-01-01T10:00:00.5"', '"2024-01-01T10:00:00+02:00"', '"2024-01-01T10:00:00Z"', '"2023"', "1704103200000000",
            '"1704103200000000"', "null", "true", "1.5", '"2024-01-01"']
    found = spark.createDataFrame([(r,) for r in rows], "j string").select(P.as_timestamp(F.parse_json("j"))).collect()
    assert [r[0] and str(r[0]) for r in found] == [
        "2024-01-01 10:00:00.500000", None, None, None, "2024-01-01 10:00:00", None, None, None, None, "2024-01-01 00:00:00"]


def test_whole_numbers_may_have_a_zero_fraction(spark):
    found = spark.createDataFrame([("12",), ("12.0",), ("-3.00",), ("12.5",), ("x.0",), (None,)], "s string")
    assert [r[0] for r in found.select(P.as_long(F.col("s"))).collect()] == [12, 12, -3, None, None, None]


def test_health_scores_round_half_up(spark):
    rows = [(0, Decimal("-550.00"), 0, False), (0, Decimal("-650.00"), 0, False), (1, Decimal("50.00"), 0, False),
            (30, Decimal("9000.00"), 9, True), (None, None, None, None)]
    found = spark.createDataFrame(rows, "orders int, revenue decimal(12,2), responses int, active boolean")
    scores = found.select(health_score(*map(F.col, ("orders", "revenue", "responses", "active")))).collect()
    assert [r[0] for r in scores] == [-5, -6, 6, 100, 0]
