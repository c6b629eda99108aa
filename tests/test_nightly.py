"""Two incremental nightly runs equal a build over everything landed by the second."""

import pytest
from pyspark.sql import functions as F

from tidemark.operators import history as H
from tidemark.operators import staging as S
from tidemark.plans import nightly
from tidemark.sources.tables import RAW_TABLES, read_raw
from tests.compare import same_rows
from tests.conftest import write_tables

FIRST, SECOND = "2024-04-01 00:00:00", "2024-07-01 00:00:00"


def test_two_nights_match_a_full_build(spark, data_dir, tmp_path):
    full = f"{data_dir}/sf0.01"
    early = write_tables(spark, tmp_path / "early", {
        t: read_raw(spark, full, t).filter(F.col("loaded_at") < F.lit(FIRST).cast("timestamp_ntz"))
        for t in RAW_TABLES})
    warehouse = str(tmp_path / "warehouse")
    first = nightly.nightly_refresh(spark, early, warehouse, FIRST, "2024-04-01")
    assert first.count() == 10
    second = nightly.nightly_refresh(spark, full, warehouse, SECOND)
    second_rows = sorted(map(tuple, second.collect()))
    assert len(second_rows) == 10

    def same(a, b):
        assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)

    cutoff = F.col("loaded_at") < F.lit(SECOND).cast("timestamp_ntz")
    same(nightly.stored_state(spark, warehouse, "crm_customers"),
         S.stg_crm_customers(read_raw(spark, full, "raw_crm_customers").filter(cutoff)))
    same(nightly.stored_state(spark, warehouse, "ecom_order_items"),
         S.stg_ecom_order_items(read_raw(spark, full, "raw_ecom_order_items").filter(cutoff)))
    from tidemark.operators import customers as C
    orders_raw = read_raw(spark, full, "raw_ecom_orders").filter(cutoff)
    items_raw = read_raw(spark, full, "raw_ecom_order_items").filter(cutoff)
    full_summary = C.customer_order_summary(S.completed_orders(S.stg_ecom_orders(orders_raw)),
                                            C.order_items_agg(S.stg_ecom_order_items(items_raw)))
    same(nightly.stored_summary(spark, warehouse), full_summary)
    same(nightly.engagement_from_state(spark.read.parquet(
        nightly.newest_complete(spark, f"{warehouse}/state/campaign_responses", "run="))),
         C.campaign_response_agg(read_raw(spark, full, "raw_crm_campaign_responses").filter(cutoff)))
    from tidemark.operators import ads as A
    from tidemark.operators.incremental import read_daily

    def unified(rows_filter):
        return A.unify(S.stg_google_ads(read_raw(spark, full, "raw_google_ads").filter(rows_filter)),
                       S.stg_fb_ads(read_raw(spark, full, "raw_fb_ads").filter(rows_filter)),
                       with_ratios=False)
    # Late and restated report rows reach the days that were stored before.
    same(read_daily(spark, f"{warehouse}/ad_performance_daily"),
         A.daily_rollup(unified(cutoff)).select(*A.DAILY_COLUMNS))
    raw = read_raw(spark, full, "raw_crm_customers")
    hist = None
    for t in (FIRST, SECOND):
        hist = H.snapshot_run(hist, S.customers_as_of(raw, t), t)
    same(nightly.stored_history(spark, warehouse).drop("scd_id"), hist.drop("scd_id"))
    # Rerunning a night with the same tag reproduces it.
    again = nightly.nightly_refresh(spark, full, warehouse, SECOND)
    assert sorted(map(tuple, again.collect())) == second_rows
    same(nightly.stored_history(spark, warehouse).drop("scd_id"), hist.drop("scd_id"))


def test_nights_that_break_off_lose_nothing(spark, data_dir, tmp_path, monkeypatch):
    """Each night ends at a later step than the one before it; the last one succeeds."""
    base, warehouse = f"{data_dir}/sf0.001", str(tmp_path / "warehouse")
    nightly.nightly_refresh(spark, base, warehouse, "2024-01-10 00:00:00")
    steps = [(nightly, "refresh_order_summary"), (nightly.incremental, "read_daily"), (nightly.quality, "data_tests_run")]
    for day, (module, step) in enumerate(steps):
        with monkeypatch.context() as broken:
            broken.setattr(module, step, lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                nightly.nightly_refresh(spark, base, warehouse, f"2024-0{2 + day}-10 00:00:00")
    nightly.nightly_refresh(spark, base, warehouse, SECOND)
    once = str(tmp_path / "once")
    nightly.nightly_refresh(spark, base, once, SECOND)
    tag = f"run={nightly.run_tag(SECOND)}"
    for table in ("state/crm_customers", "state/ecom_orders", "state/ecom_order_items", "customer_order_summary", "customer_360",
                  "campaign_roi", "marketing_attribution", "data_tests"):
        got, expected = ([tuple(r) for r in spark.read.parquet(f"{w}/{table}/{tag}").collect()] for w in (warehouse, once))
        assert same_rows(got, expected) == (True, ""), table
    daily = [[tuple(r) for r in nightly.incremental.read_daily(spark, f"{w}/ad_performance_daily").collect()] for w in (warehouse, once)]
    assert same_rows(*daily) == (True, "")
