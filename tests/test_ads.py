"""Ad fact, campaign return, dedup and report hygiene on small made-up rows."""

from decimal import Decimal

from tidemark.operators import ads as A
from tidemark.operators import staging as S
from tests.conftest import envelope


def google_row(day, campaign="7", group="8", name="Brand", micros="1000000000", conv=1.0,
               value=10.0, impressions="100", clicks="10", extracted="2024-01-02T06:00:00+00:00"):
    return {"date": day, "campaign_id": campaign, "campaign_name": name, "ad_group_id": group,
            "ad_group_name": "G", "impressions": impressions, "clicks": clicks,
            "cost_micros": micros, "conversions": conv, "conversion_value": value,
            "extracted_at": extracted}


def fb_row(day, campaign="2", adset="3", name="Brand", spend=5.0, actions=1, value=25.0):
    return {"date": day, "campaign_id": campaign, "campaign_name": name, "adset_id": adset,
            "adset_name": "S", "impressions": 50, "clicks": 5, "spend": spend,
            "actions": actions, "action_values": value, "reach": 40, "frequency": 1.25,
            "extracted_at": "2024-01-02T06:00:00+00:00"}


def test_daily_rollup_and_campaign_roi(spark):
    g = envelope(spark, [(google_row("2024-01-01"), 0, 1, "2024-01-02 06:00:00"),
                         (google_row("2024-01-01", conv=2.0), 0, 2, "2024-01-03 06:00:00"),
                         (google_row("2024-01-03"), 0, 3, "2024-01-04 06:00:00")])
    f = envelope(spark, [(fb_row("2024-01-01"), 0, 1, "2024-01-02 06:00:00"),
                         (fb_row("2024-01-02", name=None), 0, 2, "2024-01-03 06:00:00")])
    daily = A.ad_performance_daily(g, f)
    rows = {(r.platform, str(r.ad_date)): r for r in daily.collect()}
    g1 = rows[("google_ads", "2024-01-01")]
    assert (g1.impressions, g1.cost, g1.conversions, g1.reach) == (200, Decimal("2000.00"), 3.0, None)
    assert rows[("facebook_ads", "2024-01-01")].reach == 40
    roi = {(r.campaign_name, r.platform): r for r in A.campaign_roi(daily).collect()}
    brand = roi[("Brand", "google_ads")]
    assert (brand.campaign_days, brand.total_spend) == (3, Decimal("3000.00"))
    assert brand.daily_spend == 1000.0 and brand.performance_tier == "underperforming"
    assert roi[(None, "facebook_ads")].performance_tier == "excellent"
    deduped = A.ad_performance_daily_deduped(g, f)
    d1 = [r for r in deduped.collect() if r.platform == "google_ads" and str(r.ad_date) == "2024-01-01"][0]
    assert (d1.impressions, d1.conversions) == (100, 2.0)
    top = A.top_campaigns(A.campaign_roi(daily), k=2).collect()
    # Equal ROAS: names ascending, NULL name last.
    assert [(r.rank, r.campaign_name) for r in top] == [(1, "Brand"), (2, None)]


def test_key_duplicates_and_restatements(spark):
    g = envelope(spark, [(google_row("2024-01-01", name="A"), 0, 1, "2024-01-02 06:00:00"),
                         (google_row("2024-01-01", name="B", conv=3.0,
                                     extracted="2024-01-03T06:00:00+00:00"), 0, 2,
                          "2024-01-03 06:00:00")])
    f = envelope(spark, [])
    dup = A.ad_daily_key_duplicates(A.ad_performance_daily(g, f)).collect()
    assert [(r.rows, r.names) for r in dup] == [(2, 2)]
    restated = A.restated_report_rows(g, f).collect()
    assert [(r.fetches, r.versions, r.min_conversions, r.max_conversions) for r in restated] == \
        [(2, 2, 1.0, 3.0)]


def test_unified_shape(spark):
    g = envelope(spark, [(google_row("2024-01-01", clicks="0"), 0, 1, "2024-01-02 06:00:00")])
    f = envelope(spark, [(fb_row("2024-01-01"), 0, 1, "2024-01-02 06:00:00")])
    u = A.unified_ad_performance(g, f)
    assert u.columns == A.UNIFIED_COLUMNS
    rows = {r.platform: r for r in u.collect()}
    assert rows["google_ads"].cpc == 0.0 and rows["google_ads"].frequency is None
    assert rows["facebook_ads"].conversions == 1.0 and rows["facebook_ads"].roas == 5.0
    assert S.stg_fb_ads(f).first().conversions == 1


def test_micros_round_per_row_before_summing(spark):
    g = envelope(spark, [(google_row("2024-01-01", micros="1005000"), 0, i, "2024-01-02 06:00:00")
                         for i in (1, 2)])
    daily = A.ad_performance_daily(g, envelope(spark, [])).first()
    assert daily.cost == Decimal("2.02")


def test_channel_means_are_unweighted(spark):
    from tidemark.operators.channels import marketing_attribution
    rows = [({"date": "20240101", "source": "google", "medium": "cpc", "campaign": None,
              "sessions": s, "users": s, "pageviews": 2 * s, "bounce_rate": b,
              "goal_completions": 1}, 0, i, "2024-01-02 06:00:00")
            for i, (s, b) in enumerate([(1, 0.25), (99, 0.75)])]
    r = marketing_attribution(envelope(spark, rows)).first()
    assert (r.avg_bounce_rate, r.sessions, r.channel_group) == (0.5, 100, "paid_search")
    assert (r.conversion_rate, r.sessions_per_user, r.pages_per_session) == (2.0, 1.0, 2.0)
