"""Plan shape: marts stay JVM-side, never multiply rows, and push work to the scan."""

from tidemark.plans.marts import Inputs


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_marts_have_no_python_udf_or_cartesian_product(spark, data_dir):
    src = Inputs(spark, f"{data_dir}/sf0.001")
    for df in (src.profile(), src.daily(), src.attribution(), src.order_summary()):
        text = plan(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                    "BroadcastNestedLoopJoin"):
            assert bad not in text


def test_scans_read_only_needed_columns(spark, data_dir):
    src = Inputs(spark, f"{data_dir}/sf0.001")
    text = plan(src.responses())
    assert "ReadSchema: struct<record_value:string>" in text


def test_latest_version_trims_before_the_shuffle(spark, data_dir):
    text = plan(Inputs(spark, f"{data_dir}/sf0.001").customers())
    assert "WindowGroupLimit" in text and "Partial" in text


def test_aggregations_are_partial_before_the_shuffle(spark, data_dir):
    src = Inputs(spark, f"{data_dir}/sf0.001")
    text = plan(src.order_summary())
    assert "partial_sum" in text and "partial_collect_set" in text


def test_spend_agrees_across_unified_daily_and_campaigns(spark, data_dir):
    from pyspark.sql import functions as F
    from tidemark.operators import ads
    src = Inputs(spark, f"{data_dir}/sf0.01")
    unified = ads.unified_ad_performance(src.raw("raw_google_ads"), src.raw("raw_fb_ads"))
    daily = src.daily()
    roi = ads.campaign_roi(daily)
    a = unified.agg(F.sum("cost")).first()[0]
    b = daily.agg(F.sum("cost")).first()[0]
    c = roi.agg(F.sum("total_spend")).first()[0]
    assert a == b == c


def test_tier_counts_sum_to_profile_rows(spark, data_dir):
    from pyspark.sql import functions as F
    from tidemark.operators.customers import value_tier_breakdown
    profile = Inputs(spark, f"{data_dir}/sf0.01").profile()
    tiers = value_tier_breakdown(profile)
    assert tiers.agg(F.sum("customers")).first()[0] == profile.count()
